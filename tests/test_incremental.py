"""Test merges, refreshes and backfills for late-arriving data, idempotency and crash recovery."""

from datetime import date, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches_sql, collect_rows
from tests.faults import SimulatedCrash, stopping_at
from tests.rows import (
    day,
    make_insight,
    local_noon_utc,
    make_order,
    make_refund,
    make_shipment,
)
from tillbook.incremental import merging, plain_sql, syncs
from tillbook.incremental.batches import pending_batches
from tillbook.incremental.daily import backfill_daily_pnl, daily_pnl_incremental_refresh
from tillbook.incremental.history import order_status_history
from tillbook.marts.plain_sql import DAILY_PNL
from tillbook.operators.versions import newest
from tillbook.plans.publish import daily_pnl
from tillbook.settings import InvalidSettingsError, Settings
from tillbook.sources.catalog import Sources
from tillbook.sources.schemas import EXTRACTED_AT
from tillbook.sources.warehouse import Warehouse


def test_pending_batches_include_only_ingestion_dates_with_new_rows(
    spark, tables, target
):
    table = Warehouse(spark, target)["seen"]

    def ingest(orders: list[dict]) -> list[list[tuple]]:
        orders_df = Sources(spark, tables(raw_orders=orders))["raw_orders"]
        batches = pending_batches(orders_df, "orders", table, count=2)
        for batch in batches:
            table.append(batch.rows, **batch.progress)
        return [collect_rows(batch.rows, "id") for batch in batches]

    initial_orders = [make_order(n, version=n) for n in (1, 2, 3)]
    assert ingest(initial_orders) == [[(1,), (2,)], [(3,)]]
    assert ingest(initial_orders) == []
    new_orders = [
        make_order(11, version=1),
        make_order(4, version=4),
        make_order(5, version=5),
    ]
    assert ingest(initial_orders + new_orders) == [[(1,), (4,), (11,)], [(5,)]]


def test_merge_resumes_after_crash_and_is_idempotent(spark, awkward, target):
    with stopping_at("current_orders", write=3), pytest.raises(SimulatedCrash):
        syncs.orders_sync_merge(spark, awkward, target)
    merged_df = syncs.orders_sync_merge(spark, awkward, target)
    assert_matches_sql(merged_df, awkward, plain_sql.ORDERS_SYNC_MERGE)
    assert (
        syncs.orders_sync_merge(spark, awkward, target).inputFiles()
        == merged_df.inputFiles()
    )

    null_key_sql = (
        "FROM (FROM raw_orders UNION ALL FROM raw_order_updates) WHERE id IS NULL"
    )
    assert_matches_sql(
        Warehouse(spark, target)["orders_set_aside"].read(), awkward, null_key_sql
    )


def test_out_of_order_reports_are_merged_or_quarantined_exactly_once(
    spark, awkward, target
):
    sources = Sources(spark, awkward)
    reports_df = sources["raw_market_shipments"]
    partial_sources = sources.replacing(
        raw_market_shipments=reports_df.filter(F.xxhash64("*") % 2 == 0)
    )
    syncs.marketplace_sync_merge(spark, partial_sources, target, batches=1)
    merged_df = syncs.marketplace_sync_merge(spark, sources, target, batches=2)
    assert_matches_sql(merged_df, awkward, plain_sql.MARKETPLACE_SYNC_MERGE)

    quarantined_df = Warehouse(spark, target)["shipments_set_aside"].read()
    assert collect_rows(quarantined_df, *reports_df.columns) == collect_rows(
        reports_df.filter("amazon_order_id IS NULL")
    )


def test_stale_row_does_not_overwrite_tombstone(spark, tables, target):
    tombstone = make_insight("a", spend=None, version=2)
    stale_row = make_insight("a", version=1)
    syncs.insights_restatement_merge(spark, tables(raw_insights=[tombstone]), target)
    assert syncs.insights_restatement_merge(
        spark, tables(raw_insights=[stale_row]), target
    ).isEmpty()


def test_merge_handles_min_and_max_sentinel_dates(spark, tables, target):
    shipments = [
        make_shipment(
            timestamp, price=version, version=version, purchase_date=timestamp
        )
        for timestamp in ("0001-01-01T00:00:00", "9999-12-31T23:59:59")
        for version in (1, 2)
    ]
    merged_df = syncs.marketplace_sync_merge(
        spark, tables(raw_market_shipments=shipments), target
    )
    assert collect_rows(merged_df, "gross_revenue") == [(2,), (2,)]


def test_merge_rewrites_only_old_and_new_partitions_of_updated_order(
    spark, tables, target
):
    source_dir = tables(
        raw_orders=[
            make_order(1, on=1),
            make_order(2, on=2, version=5),
            make_order(3, on=1),
            make_order(4, on=3),
        ],
        raw_order_updates=[
            make_order(1, on=4, version=1),
            make_order(2, on=5, version=4),
            make_order(4, on=3),
        ],
    )
    sources = Sources(spark, source_dir)
    orders = syncs.merged_orders(Warehouse(spark, target)["orders"])
    orders.merge(sources["raw_orders"])
    unaffected_partitions = [str(day(2)), str(day(3))]
    original_paths = orders.table.paths(unaffected_partitions)
    compared_ids = set()

    def spy_on_newest(df, *args, **aggregates):
        compared_ids.update(row.id for row in df.collect())
        return newest(df, *args, **aggregates)

    with patch.object(merging, "newest", spy_on_newest):
        orders.merge(sources["raw_order_updates"])

    assert sorted(orders.days_changed_since(1)) == [str(day(1)), str(day(4))]
    assert orders.table.paths(unaffected_partitions) == original_paths != []
    assert collect_rows(orders.table.read(), "created_at") == [
        (local_noon_utc(n),) for n in (1, 2, 3, 4)
    ]
    assert compared_ids == {1, 2, 4}


def test_initial_load_skips_intermediate_materialization(spark, tables, target):
    rows = [
        make_order(1, on=1),
        *[make_order(1, on=2, version=1)] * 2,
        make_order(2, on=None),
        make_order(None, on=3),
    ]
    orders = syncs.merged_orders(Warehouse(spark, target)["orders"])
    with patch.object(
        merging, "materialize", side_effect=AssertionError("stored twice")
    ):
        orders.merge(Sources(spark, tables(raw_orders=rows))["raw_orders"])
    assert collect_rows(orders.table.read(), "id", "created_at") == [
        (1, local_noon_utc(2)),
        (2, None),
    ]
    assert sorted(orders.days_changed_since(0)) == [str(day(2)), "undated"]


def test_partitions_that_gain_rows_or_become_empty_are_marked_changed(
    spark, tables, target
):
    orders = syncs.merged_orders(Warehouse(spark, target)["orders"])
    initial_orders = [make_order(n, on=n) for n in (1, 2, 3)]
    for batch in (
        [],
        initial_orders,
        [make_order(1, on=4, version=1)],
        [make_order(5, on=2)],
        [],
    ):
        orders.merge(Sources(spark, tables(raw_orders=batch))["raw_orders"])
    for version, days in {1: (1, 2, 3, 4), 2: (1, 2, 4), 3: (2,), 4: ()}.items():
        assert sorted(orders.days_changed_since(version)) == [str(day(n)) for n in days]


def test_merge_compares_different_versions_without_reading_stored_json(
    spark, tables, target
):
    source_dir = tables(
        raw_orders=[make_order(1)],
        raw_order_updates=[make_order(1, on=2, version=1), make_order(2)],
    )
    sources = Sources(spark, source_dir)
    orders = syncs.merged_orders(Warehouse(spark, target)["orders"])
    orders.merge(sources["raw_orders"])
    with patch.object(merging, "lookup_join", wraps=merging.lookup_join) as join_spy:
        orders.merge(sources["raw_order_updates"])
    (existing_df,) = [
        call.args[0] for call in join_spy.call_args_list if call.args[3] == "semi"
    ]
    assert "line_items" not in existing_df.columns
    assert collect_rows(orders.table.read(), "id", "created_at") == [
        (1, local_noon_utc(2)),
        (2, local_noon_utc(1)),
    ]


def test_merge_keeps_greatest_row_when_updated_at_is_tied_or_null(
    spark, tables, target
):
    null_timestamp = {"updated_at": None}
    sparse_row = {
        "id": 6,
        "updated_at": local_noon_utc(400),
        EXTRACTED_AT: local_noon_utc(401),
    }
    existing_rows = [make_order(n, on=2) for n in (1, 2, 3, 5, 6, 7)] + [
        make_order(4, on=None, **null_timestamp)
    ]
    tied_rows = [
        make_order(1, on=3),
        make_order(2, on=1),
        make_order(3, on=2),
        make_order(4, on=4, **null_timestamp),
        sparse_row,
    ]
    other_rows = [
        make_order(5, on=5, version=9, **null_timestamp),
        make_order(7, on=1, version=1),
        make_order(None),
    ]
    orders = syncs.merged_orders(Warehouse(spark, target)["orders"])
    for batch in (existing_rows, (tied_rows + other_rows) * 2):
        orders.merge(Sources(spark, tables(raw_orders=batch))["raw_orders"])
    expected_days = {1: 3, 2: 2, 3: 2, 4: 4, 5: 2, 6: 2, 7: 1}
    assert collect_rows(orders.table.read(), "id", "created_at") == [
        (n, local_noon_utc(expected_days[n])) for n in expected_days
    ]


def test_replayed_rows_do_not_rewrite_files(spark, tables, target):
    current_rows = [make_order(1, version=2), make_order(2, version=2)]
    replayed_rows = [
        make_order(1, status="pending", version=1)
        | {EXTRACTED_AT: local_noon_utc(600)},
        current_rows[1],
    ]
    for job, updates in [
        (syncs.orders_sync_merge, replayed_rows),
        (order_status_history, current_rows),
    ]:
        files = job(spark, tables(raw_orders=current_rows), target).inputFiles()
        assert (
            job(spark, tables(raw_order_updates=updates), target).inputFiles() == files
        )


def test_late_arriving_version_splits_existing_validity_interval(spark, tables, target):
    initial_orders = [make_order(1, status="pending", version=n) for n in (0, 60)] + [
        make_order(2)
    ]
    order_status_history(spark, tables(raw_orders=initial_orders), target)
    late_update = make_order(1, version=30) | {EXTRACTED_AT: local_noon_utc(600)}
    history_df = order_status_history(
        spark, tables(raw_order_updates=[late_update]), target
    )
    assert collect_rows(history_df.drop("is_cancelled")) == [
        (1, local_noon_utc(400), local_noon_utc(430), "pending"),
        (1, local_noon_utc(430), local_noon_utc(460), "paid"),
        (1, local_noon_utc(460), None, "pending"),
        (2, local_noon_utc(400), None, "paid"),
    ]


def test_refresh_applies_date_changes_deletes_and_inserts_after_crash(
    spark, tables, target
):
    source_dir = tables(
        raw_orders=[
            make_order(1, on=1),
            make_order(2, on=2),
            make_order(3, on=3, status="pending"),
        ],
        raw_order_updates=[
            make_order(1, on=45, version=1),
            make_order(2, on=2, version=1, cancelled_at=local_noon_utc(9)),
            make_order(3, on=3, version=1),
        ],
        raw_refunds=[make_refund(1, 1, on=3, amount=7)],
        raw_insights=[make_insight("a", on=3, spend=8)],
        raw_market_shipments=[make_shipment("m", on=2)],
    )
    with stopping_at("current_daily_pnl", write=2), pytest.raises(SimulatedCrash):
        daily_pnl_incremental_refresh(spark, source_dir, target)
    daily_df = daily_pnl_incremental_refresh(spark, source_dir, target)
    assert collect_rows(daily_df, "date", "platform", "returns", "meta_ad_spend") == [
        (day(2), "amazon", 0, 0),
        (day(3), "shopify", 7, 8),
        (day(45), "shopify", 0, 0),
    ]


def test_refresh_ingests_new_rows_from_all_sources(spark, tables, target):
    all_rows = generate_edge_case_tables(seed=4, share=0.4)
    initial_rows = {
        table: records[:-40] or records for table, records in all_rows.items()
    }
    daily_pnl_incremental_refresh(spark, tables(**initial_rows), target)
    source_dir = tables(**all_rows)
    daily_df = daily_pnl_incremental_refresh(spark, source_dir, target)
    assert_matches_sql(daily_df, source_dir, plain_sql.DAILY_PNL_INCREMENTAL_REFRESH)
    assert (
        daily_pnl_incremental_refresh(spark, source_dir, target).inputFiles()
        == daily_df.inputFiles()
    )


def test_stored_table_never_mixes_tax_rates(spark, tables, target):
    source_dir = tables(raw_orders=[make_order(1, subtotal=108)])
    low_tax_settings = Settings(tax_rate="0.08")
    daily_pnl_incremental_refresh(spark, source_dir, target)
    assert (
        daily_pnl_incremental_refresh(spark, source_dir, target, low_tax_settings)
        .first()
        .iva_collected
        == 8
    )

    daily_pnl(spark, source_dir, target)
    with pytest.raises(InvalidSettingsError, match="0.16"):
        backfill_daily_pnl(spark, source_dir, target, day(1), day(2), low_tax_settings)


def test_backfill_overwrites_only_requested_business_dates(spark, tables, target):
    daily_pnl(
        spark,
        tables(raw_orders=[make_order(1, n, 1) for n in (1, 2, 3, 5, None)]),
        target,
    )
    boundary_order = make_order(
        2,
        subtotal=2,
        created_at=local_noon_utc(5) - timedelta(hours=12, microseconds=1),
    )
    source_dir = tables(
        raw_orders=[*(make_order(1, n, 2) for n in (1, 2, 5, 6, None)), boundary_order]
    )
    with stopping_at("daily_pnl"), pytest.raises(SimulatedCrash):
        backfill_daily_pnl(spark, source_dir, target, day(2), day(4))
    daily_df = backfill_daily_pnl(spark, source_dir, target, day(2), day(4))
    expected = [(None, 1), (day(1), 1), (day(2), 2), (day(4), 2), (day(5), 1)]
    assert collect_rows(daily_df, "date", "gross_revenue") == expected
    assert collect_rows(spark.table("daily_pnl")) == collect_rows(daily_df)


def test_backfill_includes_all_rows_in_range_regardless_of_date_format(
    spark, awkward, empty, target
):
    daily_pnl(spark, empty, target)
    start_date = date(2024, 12, 20)
    end_date = date(2025, 1, 31)
    expected_sql = (
        f"FROM ({DAILY_PNL}) WHERE date BETWEEN '{start_date}' AND '{end_date}'"
    )
    assert assert_matches_sql(
        backfill_daily_pnl(spark, awkward, target, start_date, end_date),
        awkward,
        expected_sql,
    )
