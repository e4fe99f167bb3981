"""Test source table resolution, dump ingestion and atomic table writes."""

import gzip
import json
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.rows import make_named_entity, make_order
from tillbook import runtime
from tillbook.quality import quarantine
from tillbook.sources.catalog import Sources
from tillbook.sources.dumps import RawZone, load_dump_files
from tillbook.sources.folders import Journal
from tillbook.sources.schemas import SCHEMAS, SYNC_KEYS
from tillbook.sources.warehouse import MissingTableError, Warehouse
from tillbook.staging.readability import CHECKS, report_malformed_values


def test_sources_accept_paths_catalog_tables_and_dataframes(spark, tables):
    source_dir = tables(
        raw_order_updates=[make_order(1)], raw_campaigns=[make_named_entity("c")]
    )
    spark.sql("SELECT 7 AS id, 'x' AS unknown").createOrReplaceTempView("connector_ads")
    sources = Sources(spark, source_dir).replacing(
        raw_orders="raw_order_updates.parquet",
        raw_creatives=f"{source_dir}/raw_campaigns.parquet",
        raw_ads="table:connector_ads",
        raw_refunds=spark.range(1),
    )
    expected_ids = {
        "raw_orders": 1,
        "raw_creatives": "c",
        "raw_ads": "7",
        "raw_refunds": 0,
    }
    assert {name: sources[name].first().id for name in expected_ids} == expected_ids
    assert all(sources[name].columns == SCHEMAS[name].names for name in expected_ids)
    with pytest.raises(ValueError, match="raw_order"):
        sources.replacing(raw_order="x")


def test_failed_write_leaves_table_unchanged(spark, target):
    table = Warehouse(spark, target)["numbers"]
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(spark.range(2), step=1)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()), step=2
        )
    reopened = Warehouse(spark, target)["numbers"]
    assert (collect_rows(reopened.read()), reopened.note("step")) == ([(0,), (1,)], 1)


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, target):
    table = Warehouse(spark, target)["numbers"]
    parity = F.col("id") % 2
    table.replace(spark.range(4), parity)
    odd_partition_files = table.read(["1"]).inputFiles()
    table.replace_partitions(["0"], spark.range(8, 9), parity)
    assert collect_rows(table.read()) == [(1,), (3,), (8,)]
    assert table.read(["1"]).inputFiles() == odd_partition_files


def test_run_deletes_own_stale_versions_and_only_lists_those_of_other_runs(
    spark, target
):
    first_writer, second_writer = (
        Warehouse(spark, target)["numbers"] for _ in range(2)
    )
    first_writer.replace(spark.range(1))
    (first_version_dir,) = first_writer.paths()
    for size in (2, 3, 4):
        second_writer.replace(spark.range(size))
    assert {path.name[:2] for path in Path(target, "numbers").glob("v*")} == {
        "v1",
        "v3",
        "v4",
    }
    assert first_version_dir in second_writer.stale_folders()


def test_two_writers_cannot_commit_same_version(spark, target):
    Journal(spark, target).add(1, {"by": "first"})
    with pytest.raises(FileExistsError):
        Journal(spark, target).add(1, {"by": "second"})
    assert Journal(spark, target).latest() == (1, {"by": "first"})


def test_catalog_view_stays_in_sync_with_stored_table(spark, target):
    spark.sql("CREATE SCHEMA IF NOT EXISTS reports")
    table = Warehouse(spark, target, catalog_schema="reports")["numbers"]
    df = spark.range(3).withMetadata("id", {"comment": "The shop's \\ number"})
    table.replace(df, F.col("id") % 2, description="Some numbers")
    assert collect_rows(spark.table("reports.numbers")) == [(0,), (1,), (2,)]
    assert spark.catalog.getTable("reports.numbers").description == "Some numbers"
    assert (
        spark.catalog.listColumns("reports.numbers")[0].description
        == "The shop's \\ number"
    )
    table.replace(df.limit(0), F.col("id") % 2)
    assert spark.table("reports.numbers").isEmpty()


def test_dumps_load_unchanged_exactly_once_and_quarantine_malformed_lines(
    spark, awkward, tmp_path
):
    sources = Sources(spark, awkward)
    dump_dir = tmp_path / "dumps"
    raw_dir = tmp_path / "raw"
    for table in SYNC_KEYS:
        lines = [
            json.dumps(row.asDict(), default=str) for row in sources[table].collect()
        ]
        (dump_dir / table).mkdir(parents=True)
        (dump_dir / table / "first.jsonl").write_text("\n".join(lines))
    raw_zone = RawZone(spark, raw_dir)
    raw_zone.load(str(dump_dir))

    # Synthetic data: a truncated record, an id of the wrong type and a missing extraction timestamp.
    malformed_lines = [
        '{"id": 1, "financial_st',
        json.dumps(make_order("x"), default=str),
        '{"id": 2}',
    ]
    # Synthetic data: missing newlines between two records and before a truncated record.
    record = json.dumps(make_order(3), default=str)
    malformed_lines += [
        record + record,
        record + '{"id": 4, "fina',
        f"{record},{record}",
        record + "] x",
    ]
    (dump_dir / "raw_orders" / "second.jsonl").write_text("\n".join(malformed_lines))
    profile_df = load_dump_files(spark, str(dump_dir), raw_dir)

    assert all(
        collect_rows(raw_zone.table(table)) == collect_rows(sources[table])
        for table in SYNC_KEYS
    )
    assert collect_rows(raw_zone.quarantine(), "text") == [
        (line,) for line in sorted(malformed_lines)
    ]
    assert collect_rows(profile_df.filter("lines_rejected > 0"), "source") == [
        ("raw_orders",)
    ]


@pytest.fixture
def gzipped_orders(tmp_path):
    # Synthetic data: a truncated record followed by three valid records, including one duplicate.
    lines = [
        '{"id": 9, "fina',
        *(json.dumps(make_order(order_id), default=str) for order_id in (1, 2, 2)),
    ]
    orders_dir = tmp_path / "dumps" / "raw_orders"
    orders_dir.mkdir(parents=True)
    (orders_dir / "sync.jsonl.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    return str(orders_dir.parent)


def test_gzipped_dumps_load_idempotently_into_zstd_parquet(
    spark, gzipped_orders, target
):
    raw_zone = RawZone(spark, target, ["raw_orders"])
    for _ in range(2):
        raw_zone.load(gzipped_orders)
    assert collect_rows(raw_zone.table("raw_orders"), "id") == [(1,), (2,), (2,)]
    assert collect_rows(raw_zone.quarantine(), "source", "text") == [
        ("raw_orders", '{"id": 9, "fina')
    ]
    footers = map(pq.read_metadata, Path(target).rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_load_writes_lines_without_sorting(spark, gzipped_orders, target):
    original_conf = spark.conf.getAll
    RawZone(spark, target, ["raw_orders"]).load(gzipped_orders)
    # The sink log lists a task's files in the order they were opened; a sort would put `loaded` first.
    _, *log_entries = (
        Path(target, "raw_orders", "_spark_metadata", "0").read_text().splitlines()
    )
    partition_order = [
        Path(json.loads(entry)["path"]).parent.name for entry in log_entries
    ]
    assert partition_order == ["outcome=rejected", "outcome=loaded"]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("own", [{}, {"spark.sql.maxConcurrentOutputFileWriters": "7"}])
def test_failed_load_leaves_session_conf_unchanged(spark, tmp_path, target, own):
    session = spark.newSession()
    for name, value in own.items():
        session.conf.set(name, value)
    original_conf = session.conf.getAll
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        RawZone(session, target, ["raw_orders"]).load(str(tmp_path / "absent"))
    assert session.conf.getAll == original_conf


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward, target):
    quarantine.raw_value_quarantine(spark, awkward, target)
    clean_sources = quarantine.load_clean_sources(spark, awkward, target)
    for table in CHECKS:
        quarantined_df = quarantine.read_quarantined_rows(spark, target, table)
        assert quarantined_df.agg(F.min(F.size("bad_columns"))).first()[0] >= 1
        combined_df = clean_sources[table].union(quarantined_df.drop("bad_columns"))
        assert collect_rows(combined_df) == collect_rows(Sources(spark, awkward)[table])
    report_malformed_values(clean_sources, CHECKS, strict=True)


def test_materialize_writes_to_checkpoint_dir_and_cleanup_is_scoped(spark):
    checkpoint_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR_SETTING))
    runtime.materialize(spark.range(3), "outside")
    with runtime.clearing_scratch(spark):
        runtime.materialize(spark.range(3), "inside")
        assert any(checkpoint_dir.glob("*-inside-*"))
    assert any(checkpoint_dir.glob("*-outside-*")) and not any(
        checkpoint_dir.glob("*-inside-*")
    )


def test_only_materialized_dataframes_can_be_released(spark):
    checkpoint_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR_SETTING))
    materialized_df = runtime.materialize(spark.range(3), "passing")
    with pytest.raises(KeyError):
        runtime.release_materialized(spark.read.parquet(*materialized_df.inputFiles()))
    runtime.release_materialized(materialized_df)
    assert not any(checkpoint_dir.glob("*-passing-*"))


def test_materialize_with_cleanup_deletes_only_its_own_intermediates(spark):
    def compute():
        concurrent_dfs.extend(
            runtime.run_concurrently(
                spark, lambda: runtime.materialize(spark.range(2), "other")
            )
        )
        return runtime.materialize(spark.range(9), "on-the-way").filter("id < 3")

    checkpoint_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR_SETTING))
    concurrent_dfs = []
    assert runtime.materialize_with_cleanup(compute, "result").count() == 3
    assert concurrent_dfs[0].count() == 2 and not any(
        checkpoint_dir.glob("*-on-the-way-*")
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_SETTING):
        runtime.shared_folder(cluster_session)
