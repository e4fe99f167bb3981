"""Test the CLI end to end, from argument parsing to exit codes."""

import json
from pathlib import Path

import pytest

from tests.comparing import collect_rows
from tests.rows import make_order
from tillbook.cli import CANNOT_START, SUCCESS, TESTS_FAILED, main
from tillbook.jobs import JOBS
from tillbook.sources.schemas import SYNC_KEYS
from tillbook.sources.warehouse import Warehouse


def test_every_job_is_listed_and_documented_in_readme(capsys):
    assert main(["list"]) == SUCCESS
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_backfill_after_selective_build_updates_monthly_pnl(spark, tables, target):
    source_dir = tables(
        raw_order_updates=[make_order(1, 1, 110)], raw_orders=[make_order(2, 2, 220)]
    )
    common_args = ["--source", source_dir, "--target", target, "--tax-rate", "0.1"]
    select_args = ["--select", "daily_pnl", "--with-dependents"]
    override_args = ["--table", "raw_orders=raw_order_updates.parquet"]
    assert main(["build", *common_args, *select_args, *override_args]) == SUCCESS
    assert main(["backfill", "2024-01-02", "2024-01-03", *common_args]) == SUCCESS
    monthly_df = Warehouse(spark, target)["monthly_pnl"].read()
    assert collect_rows(monthly_df, "iva_collected") == [(30,), (30,)]


def test_failed_data_tests_set_exit_code(spark, tables, target):
    path_args = ["--source", tables(raw_orders=[make_order(None)]), "--target", target]
    for command in ("build", "resume", "test", "run data_tests"):
        assert main([*command.split(), *path_args]) == TESTS_FAILED
    assert main(["run", "source_gaps", *path_args]) == SUCCESS


def test_startup_failure_logs_reason(spark, tables, target, caplog):
    # The subtotal is deliberately unparseable.
    source_dir = tables(raw_orders=[make_order(1, subtotal="N/A")])
    assert (
        main(["build", "--source", source_dir, "--target", target, "--strict"])
        == CANNOT_START
    )
    assert main(["build", "--target", target]) == CANNOT_START
    assert main(["stale", "--target", ""]) == CANNOT_START
    assert (
        "1 in raw_orders.subtotal_price" in caplog.text
        and "no place is given" in caplog.text
    )


@pytest.mark.parametrize("job", ["order_margin", "stream_paid_revenue"])
def test_job_fails_to_start_if_source_is_missing(spark, tmp_path, caplog, job):
    assert main(["run", job, "--source", str(tmp_path)]) == CANNOT_START
    assert "raw_orders cannot be read" in caplog.text


def test_rejects_tax_rate_given_as_percentage(capsys):
    with pytest.raises(SystemExit, match=str(CANNOT_START)):
        main(["run", "daily_pnl", "--tax-rate", "16"])
    assert "such as 0.16" in capsys.readouterr().err


def test_stale_command_lists_old_versions_without_deleting_them(spark, target, capsys):
    for row_count in (1, 2):
        Warehouse(spark, target)["numbers"].replace(spark.range(row_count))
    assert main(["stale", "--target", target]) == SUCCESS
    assert spark.read.parquet(*capsys.readouterr().out.split()).count() == 1


def test_job_runs_on_loaded_dumps_and_writes_output(spark, tmp_path):
    dumps_dir, raw_zone_dir, output_dir = (
        tmp_path / name for name in ("dumps", "raw", "output")
    )
    for table in SYNC_KEYS:
        (dumps_dir / table).mkdir(parents=True)
    pending_order_json = json.dumps(make_order(1, status="pending"), default=str)
    (dumps_dir / "raw_orders" / "sync.jsonl").write_text(pending_order_json)

    assert (
        main(["load", "--dumps", str(dumps_dir), "--raw-zone", str(raw_zone_dir)])
        == SUCCESS
    )
    path_args = ["--raw-zone", str(raw_zone_dir), "--output", str(output_dir)]
    assert (
        main(["run", "unpaid_order_aging", *path_args, "--run-date", "2024-01-05"])
        == SUCCESS
    )
    assert collect_rows(spark.read.parquet(str(output_dir))) == [("pending", 3, 1, 100)]
