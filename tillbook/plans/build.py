"""Publish models to a warehouse, run their data tests and record each run."""

import logging
from collections import ChainMap
from collections.abc import Collection, Iterable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.descriptions import add_column_comments, dictionary
from tillbook.plans.models import (
    MODELS,
    TABLES,
    ModelInputs,
    resolve_build_order,
    get_required_columns,
)
from tillbook.quality.rules import Rule, count_failures
from tillbook.runtime import job_pool, map_concurrently
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.catalog import MissingSourceError, Source, Sources
from tillbook.sources.folders import Journal
from tillbook.sources.views import create_view
from tillbook.sources.warehouse import Target, Warehouse
from tillbook.staging.catalog_views import build_view_query
from tillbook.staging.readability import report_malformed_values

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

DICTIONARY = "data_dictionary"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """A model's status and the number of failing rows for each of its rules."""

    status: str
    failures: Mapping[Rule, int] = field(default_factory=dict)


def validate_sources(sources: Sources, names: Iterable[str], strict: bool) -> None:
    """Raise if a required source column is missing or, in strict mode, has malformed values."""
    required_columns = get_required_columns(names)
    sources.require(required_columns)
    if strict:
        report_malformed_values(sources, required_columns, strict)


def run_data_tests(name: str, df: DataFrame) -> ModelResult:
    """Test a built model, registering each rule's failing rows as temp view `failures_<rule>`."""
    failures = count_failures(name, df)
    for rule, count in failures.items():
        rule.offending_rows(df).createOrReplaceTempView(f"failures_{rule.name}")
        if count:
            log.warning("data test %s fails on %d rows", rule.name, count)
    return ModelResult(FAILED if any(failures.values()) else PASSED, failures)


def get_results_journal(warehouse: Warehouse) -> Journal:
    """Return the journal that records each build's `passed` flag and per-test `failures`."""
    return Journal(warehouse.spark, f"{warehouse.folder}/_results")


class Build:
    """Builds models from one set of sources into one warehouse.

    Each published model is registered as a temp view under its own name for use in SQL. If the
    warehouse has a catalog schema, a persistent view is also created there.

    Attributes:
        outcomes: The result of each model processed by this build.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        target: Target = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.spark = spark
        self.sources = Sources.of(spark, source)
        self.settings = settings
        self.outcomes: dict[str, ModelResult] = {}
        self._views: dict[str, DataFrame] = {}
        self._target = target

    @cached_property
    def warehouse(self) -> Warehouse:
        """The target warehouse, opened lazily so that view-only builds need no storage."""
        return Warehouse.of(self.spark, self._target)

    @cached_property
    def _runs(self) -> Journal:
        return Journal(self.spark, f"{self.warehouse.folder}/_runs")

    @property
    def passed(self) -> bool:
        """Whether no data test has failed."""
        return all(result.status == PASSED for result in self.outcomes.values())

    @property
    def failures(self) -> dict[Rule, int]:
        """The number of failing rows for each data test that has run."""
        return dict(ChainMap(*(result.failures for result in self.outcomes.values())))

    def run(self, names: Iterable[str] = MODELS, gated: bool = False) -> "Build":
        """Build and test the named models. Nothing is written if a source is missing.

        Malformed source values for the named views are counted and logged.

        Args:
            gated: Skip a model if an upstream model failed a test or was skipped.
        """
        names = resolve_build_order(names)
        validate_sources(self.sources, names, self.settings.strict)
        if any(name in TABLES for name in names):
            run_id = self._runs.latest()[0] + 1
            request = {
                "models": names,
                "gated": gated,
                "settings": self.settings.to_record(),
            }
            self._runs.add(run_id, request | {"first_run": run_id})
        return self._build(names, gated)

    def resume(self) -> "Build":
        """Resume the latest run with its original settings, without rebuilding completed tables."""
        run_id, request = self._runs.latest()
        if not request:
            return self.run()
        self.settings = Settings.from_record(request["settings"])
        validate_sources(self.sources, request["models"], self.settings.strict)
        self._runs.add(run_id + 1, request)
        tables = (*TABLES, DICTIONARY)
        finished = [
            name
            for name in tables
            if self.finished_in_run(name) >= request["first_run"]
        ]
        return self._build(request["models"], request["gated"], finished)

    def test(self, names: Iterable[str] = MODELS) -> "Build":
        """Run data tests on existing models without rebuilding them."""
        names = resolve_build_order(names)
        results = map_concurrently(
            self.spark, lambda name: run_data_tests(name, self.read(name)), names
        )
        self.outcomes.update(zip(names, results))
        return self._conclude()

    def read(self, name: str) -> DataFrame:
        """Read a staging view or a stored report table."""
        if name in TABLES:
            return self.warehouse[name].read()
        if name not in self._views:
            self._views[name] = self._rows(name)
        return self._views[name]

    def relations(self) -> dict[str, DataFrame]:
        """Return all models and the sources they read, keyed by name."""
        sources = {name: self.sources[name] for name in get_required_columns(MODELS)}
        return sources | {name: self.read(name) for name in MODELS}

    def store_dictionary(self, entries: DataFrame) -> DataFrame:
        """Overwrite the data dictionary describing the `relations` and return the stored table."""
        self._store(DICTIONARY, entries, "What each column means")
        return self.warehouse[DICTIONARY].read()

    def finished_in_run(self, table: str) -> int:
        """Return the id of the run that last wrote a table, or 0 if none has."""
        return self.warehouse[table].note("run", 0)

    def _build(
        self, names: list[str], gated: bool, finished: Collection[str] = ()
    ) -> "Build":
        """Build each model once its dependencies finish. An error stops only downstream models."""

        def build_model(upstream: list[Future], name: str) -> ModelResult:
            statuses = {future.result().status for future in upstream}
            if gated and statuses - {PASSED}:
                log.warning(
                    "%s is skipped: a model that it depends on did not pass", name
                )
                return ModelResult(SKIPPED)
            return run_data_tests(name, self._publish(name, name in finished))

        futures: dict[str, Future] = {}
        with job_pool(self.spark) as submit:
            for name in names:
                upstream = [
                    futures[dep] for dep in MODELS[name].depends_on if dep in futures
                ]
                futures[name] = submit(build_model, upstream, name)
            self._log_unreadable(name for name in names if name not in TABLES)
        self.outcomes |= {name: future.result() for name, future in futures.items()}

        built = [name for name in names if self.outcomes[name].status != SKIPPED]
        if built == list(MODELS) and DICTIONARY not in finished:
            self.store_dictionary(dictionary(self.spark, self.relations()))
        return self._conclude()

    def _publish(self, name: str, is_finished: bool) -> DataFrame:
        if is_finished:
            self.warehouse[name].expose()
        elif name in TABLES:
            self._store(name, self._rows(name), MODELS[name].description)
        elif isinstance(self._target, Warehouse) and self._target.catalog_schema:
            self._expose_view(name)
        df = self.read(name)
        df.createOrReplaceTempView(name)
        return df

    def _expose_view(self, name: str) -> None:
        try:
            query = build_view_query(name, self.sources)
        except MissingSourceError as error:
            log.warning("%s is a view of this session only: %s", name, error)
            return
        view = f"{self.warehouse.catalog_schema}.{name}"
        schema = self.read(name).schema
        create_view(self.spark, view, schema, query, MODELS[name].description)

    def _log_unreadable(self, views: Iterable[str]) -> None:
        # In strict mode, source validation would already have raised on malformed values.
        if not self.settings.strict:
            report_malformed_values(
                self.sources, get_required_columns(views), strict=False
            )

    def _store(self, name: str, df: DataFrame, description: str) -> None:
        run_id = self._runs.latest()[0]
        tax_rate = str(self.settings.tax_rate)
        self.warehouse[name].replace(
            df, run=run_id, tax_rate=tax_rate, description=description
        )

    def _rows(self, name: str) -> DataFrame:
        return add_column_comments(
            name, MODELS[name].rows(ModelInputs(self.sources, self.settings, self.read))
        )

    def _conclude(self) -> "Build":
        failed = [
            name for name, result in self.outcomes.items() if result.status == FAILED
        ]
        if failed:
            log.error(
                "data tests FAILED for %s", ", ".join(resolve_build_order(failed))
            )
        if self.outcomes.keys() & TABLES:
            journal = get_results_journal(self.warehouse)
            failures = {rule.name: count for rule, count in self.failures.items()}
            record = {
                "run": self._runs.latest()[0],
                "passed": self.passed,
                "failures": failures,
            }
            journal.add(journal.latest()[0] + 1, record)
        return self
