"""Build, test and report on a shop's data.

The exit status is 0 on success, 1 on an error, 2 if the run could not start and 3 if a data test
failed.
"""

import argparse
import dataclasses
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from tillbook.incremental.daily import backfill_daily_pnl
from tillbook.jobs import JOBS
from tillbook.plans import runs
from tillbook.plans.build import Build, get_results_journal
from tillbook.plans.database import build_in_database
from tillbook.plans.models import MODELS, TABLES, with_dependents
from tillbook.runtime import clearing_scratch, get_cli_session
from tillbook.settings import DEFAULT_SETTINGS, InvalidSettingsError, Settings
from tillbook.sources.catalog import MissingSourceError, Sources
from tillbook.sources.database import Database
from tillbook.sources.dumps import RawZone, load_dump_files
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.warehouse import MissingTableError, Warehouse
from tillbook.staging.readability import MalformedValuesError
from tillbook.streaming.sinks import TriggerConfig

SUCCESS, CANNOT_START, TESTS_FAILED = 0, 2, 3

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _create_parser().parse_args(argv)
    try:
        return options.command(options)
    except (
        InvalidSettingsError,
        MissingSourceError,
        MissingTableError,
        MalformedValuesError,
    ) as error:
        log.error("%s", error)
        return CANNOT_START


def _list_jobs(_: argparse.Namespace) -> int:
    """List the jobs that `run` accepts."""
    for name, job in JOBS.items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
    return SUCCESS


def _build(options: argparse.Namespace) -> int:
    """Publish the staging views, replace the report tables and test them."""
    model_names = (
        with_dependents(*options.select) if options.with_dependents else options.select
    )
    return _summarize(_create_build(options).run(model_names, options.gated))


def _resume_build(options: argparse.Namespace) -> int:
    """Resume an interrupted build with its original settings."""
    return _summarize(
        Build(
            get_cli_session(), _create_sources(options), _create_warehouse(options)
        ).resume()
    )


def _run_data_tests(options: argparse.Namespace) -> int:
    """Run the data tests without rebuilding the models."""
    build = Build(
        get_cli_session(), _create_sources(options), _create_warehouse(options)
    ).test()
    runs.get_rule_results(build).show(truncate=False)
    return _get_exit_code(build)


def _backfill(options: argparse.Namespace) -> int:
    """Backfill a date range in the daily P&L table, then rebuild the monthly table."""
    build = _create_build(options)
    date_range = (options.first, options.last)
    backfill_daily_pnl(
        build.spark, build.sources, build.warehouse, *date_range, build.settings
    )
    return _summarize(build.run(["monthly_pnl"]).test(["daily_pnl"]))


def _build_database_reports(options: argparse.Namespace) -> int:
    """Build report tables using the database at TILLBOOK_JDBC_URL as both source and target."""
    database = dataclasses.replace(
        Database.from_environment(get_cli_session()),
        raw_schema=options.raw_schema,
        raw_names=dict(options.raw_name),
        connections=options.connections,
    )
    with clearing_scratch(database.spark):
        build = build_in_database(
            database,
            _create_sources(options),
            options.select,
            _create_settings(options),
        )
        runs.get_rule_results(build).show(truncate=False)
    return _get_exit_code(build)


def _list_stale_versions(options: argparse.Namespace) -> int:
    """List the directories of stale table versions, which can be deleted when no job is running."""
    for path in Warehouse(get_cli_session(), options.target).stale_folders():
        print(path)
    return SUCCESS


def _load(options: argparse.Namespace) -> int:
    """Load new JSON Lines dumps into raw tables, quarantining malformed records."""
    load_dump_files(get_cli_session(), options.dumps, options.raw_zone).show(
        truncate=False
    )
    return SUCCESS


def _run_job(options: argparse.Namespace) -> int:
    """Run one job and write its output or preview the first rows."""
    job, spark = JOBS[options.job], get_cli_session()
    with clearing_scratch(spark):
        warehouse = _create_warehouse(options)
        journal = get_results_journal(warehouse)
        previous_build_count, _ = journal.latest()

        output_df = job(
            spark, _create_sources(options), **_job_arguments(job, warehouse, options)
        )
        if options.output:
            output_df.write.save(options.output, options.format, header=True)
        else:
            output_df.show(truncate=40)

        build_count, latest_result = journal.latest()
        return (
            TESTS_FAILED
            if build_count > previous_build_count and not latest_result["passed"]
            else SUCCESS
        )


def _job_arguments(
    job: Callable, warehouse: Warehouse, options: argparse.Namespace
) -> dict:
    """Return the keyword arguments that the job's signature accepts, omitting None values."""
    available_kwargs = {
        "target": warehouse,
        "settings": _create_settings(options),
        "schema": options.catalog_schema,
        "tax_rate": options.tax_rate,
        "cut_off": options.cut_off,
        "pace": TriggerConfig(every=options.every),
    }
    job_params = inspect.signature(job).parameters
    return {
        name: value
        for name, value in available_kwargs.items()
        if name in job_params and value is not None
    }


def _summarize(build: Build) -> int:
    runs.summarize_build(build).show(truncate=False)
    return _get_exit_code(build)


def _get_exit_code(build: Build) -> int:
    return SUCCESS if build.passed else TESTS_FAILED


def _create_sources(options: argparse.Namespace) -> Sources:
    sources = Sources(get_cli_session(), options.source)
    if options.raw_zone:
        sources = RawZone(get_cli_session(), options.raw_zone).sources(sources)
    return sources.replacing(**dict(options.table))


def _create_warehouse(options: argparse.Namespace) -> Warehouse:
    if options.target is None:
        return Warehouse.of(get_cli_session(), None)
    return Warehouse(get_cli_session(), options.target, options.catalog_schema)


def _create_settings(options: argparse.Namespace) -> Settings:
    return Settings(options.tax_rate, options.run_date, strict=options.strict)


def _create_build(options: argparse.Namespace) -> Build:
    return Build(
        get_cli_session(),
        _create_sources(options),
        _create_warehouse(options),
        _create_settings(options),
    )


def _parse_tax_rate(text: str) -> Decimal:
    if not re.fullmatch(r"0(\.\d+)?", text):
        raise argparse.ArgumentTypeError("expected a fraction such as 0.16")
    return Decimal(text)


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PLACE, with one of {', '.join(SCHEMAS)}"
        )
    return name, location


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", help="folder with one <table>.parquet per source table"
    )
    parser.add_argument(
        "--raw-zone", help="take the connector tables from what `load` stored here"
    )
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_table_location,
        metavar="NAME=PLACE",
        help="take one table from a Parquet path or from table:<name in the catalog>",
    )


def _add_target_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--target", required=required, help="folder for the stored tables"
    )
    parser.add_argument(
        "--catalog-schema", help="keep a view of each model in this schema"
    )


def _add_setting_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--tax-rate", type=_parse_tax_rate, default=DEFAULT_SETTINGS.tax_rate
    )
    parser.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    parser.add_argument(
        "--strict", action="store_true", help="core models stop on a bad value"
    )


def _create_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, *option_sets) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    build = add_command(
        "build", _build, _add_source_options, _add_target_options, _add_setting_options
    )
    build.add_argument(
        "--select", nargs="+", choices=MODELS, default=MODELS, metavar="MODEL"
    )
    build.add_argument(
        "--with-dependents", action="store_true", help="also what is built on them"
    )
    build.add_argument(
        "--gated", action="store_true", help="skip what depends on a failed model"
    )

    add_command("resume", _resume_build, _add_source_options, _add_target_options)
    add_command("test", _run_data_tests, _add_source_options, _add_target_options)

    backfill = add_command(
        "backfill",
        _backfill,
        _add_source_options,
        _add_target_options,
        _add_setting_options,
    )
    backfill.add_argument("first", type=date.fromisoformat)
    backfill.add_argument("last", type=date.fromisoformat)

    database = add_command(
        "database", _build_database_reports, _add_source_options, _add_setting_options
    )
    database.add_argument(
        "--select", nargs="+", choices=TABLES, default=TABLES, metavar="TABLE"
    )
    database.add_argument("--connections", type=int, default=Database.connections)
    database.add_argument("--raw-schema", default=Database.raw_schema)
    database.add_argument(
        "--raw-name",
        action="append",
        default=[],
        type=_parse_table_location,
        metavar="NAME=TABLE",
        help="the connector's own name for a raw table",
    )

    load = add_command("load", _load)
    load.add_argument(
        "--dumps", required=True, help="folder with one subfolder per table"
    )
    load.add_argument("--raw-zone", required=True, help="folder for the raw tables")

    run = add_command("run", _run_job, _add_source_options, _add_setting_options)
    _add_target_options(run, required=False)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--cut-off", type=date.fromisoformat, help="a model learns up to this date"
    )
    run.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, as '5 minutes'"
    )
    run.add_argument("--output", help="a new folder for the rows")
    run.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")

    add_command("stale", _list_stale_versions).add_argument("--target", required=True)
    add_command("list", _list_jobs)
    return parser
