"""Test that streaming results match batch results regardless of file order or crashes."""

import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches_sql, collect_rows
from tests.faults import stopping_at
from tests.rows import (
    day,
    make_insight,
    local_noon_utc,
    make_order,
    make_refund,
    make_shipment,
    write_file,
)
from tillbook.marts.plain_sql import DAILY_PNL
from tillbook.runtime import job_pool
from tillbook.sources.schemas import SCHEMAS
from tillbook.streaming import ads, plain_sql, refunds, sales
from tillbook.streaming.sinks import TriggerConfig

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

STREAMS = {
    "live_daily_pnl": (sales.stream_daily_pnl, DAILY_PNL),
    "paid_revenue": (sales.stream_paid_revenue, plain_sql.PAID_REVENUE),
    "marketplace_hourly": (
        sales.stream_marketplace_hourly,
        plain_sql.MARKETPLACE_HOURLY,
    ),
    "ad_totals": (ads.stream_ad_totals, plain_sql.AD_TOTALS),
    "wasted_spend_alerts": (
        ads.stream_wasted_spend_alerts,
        plain_sql.WASTED_SPEND_ALERTS,
    ),
    "refund_matches": (refunds.stream_refund_order_match, plain_sql.REFUND_MATCHES),
}


@pytest.fixture
def inbox(tmp_path):
    """Create a landing directory with one subdirectory per source table."""
    for table in SCHEMAS:
        (tmp_path / "inbox" / f"{table}.parquet").mkdir(parents=True)
    return tmp_path / "inbox"


def write_landing_files(landing_dir: Path, **rows_by_table: list[dict]) -> None:
    for table, records in rows_by_table.items():
        table_dir = landing_dir / f"{table}.parquet"
        write_file(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet", table, records
        )


@pytest.mark.parametrize("table", STREAMS)
def test_crashes_before_and_after_commit_do_not_lose_or_duplicate_rows(
    spark, tables, inbox, target, table
):
    job, sql = STREAMS[table]
    rows_by_table = generate_edge_case_tables(seed=2)
    for part in range(3):
        write_landing_files(
            inbox, **{name: records[part::3] for name, records in rows_by_table.items()}
        )

    for write_number, after_commit in [(2, False), (1, True)]:
        with stopping_at(table, write_number, after_commit), pytest.raises(
            StreamingQueryException
        ):
            job(spark, inbox, target, pace=ONE_FILE_PER_BATCH)
    assert assert_matches_sql(
        job(spark, inbox, target, pace=ONE_FILE_PER_BATCH), tables(**rows_by_table), sql
    )


def test_running_stream_ingests_new_files(spark, inbox, target):
    write_landing_files(inbox, raw_market_shipments=[make_shipment("m")])
    with job_pool(spark) as submit:
        future = submit(
            sales.stream_marketplace_hourly,
            spark,
            inbox,
            target,
            TriggerConfig(every="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                write_landing_files(
                    inbox,
                    raw_market_shipments=[
                        make_shipment("m", version=1),
                        make_shipment("m", price=5),
                    ],
                )
                query.processAllAvailable()
            finally:
                query.stop()
    assert collect_rows(future.result()) == [(local_noon_utc(1), 2, 105, 0)]


def test_refund_is_deferred_until_its_date_has_an_order(spark, inbox, target):
    write_landing_files(inbox, raw_refunds=[make_refund(1, 9, amount=30)])
    assert sales.stream_daily_pnl(spark, inbox, target).isEmpty()
    write_landing_files(inbox, raw_orders=[make_order(1)])
    assert collect_rows(
        sales.stream_daily_pnl(spark, inbox, target), "net_revenue"
    ) == [(70,)]


def test_refunded_order_is_retracted_and_stale_update_is_ignored(spark, inbox, target):
    assert sales.stream_paid_revenue(spark, inbox, target).isEmpty()
    write_landing_files(
        inbox, raw_orders=[make_order(1, on=1), make_order(2, on=40, version=2)]
    )
    assert sales.stream_paid_revenue(spark, inbox, target).count() == 2
    write_landing_files(
        inbox,
        raw_order_updates=[make_order(n, status="refunded", version=1) for n in (1, 2)],
    )
    assert collect_rows(sales.stream_paid_revenue(spark, inbox, target)) == [
        (day(40), 1, 100, 0)
    ]


def test_late_data_triggers_cross_month_alert_and_purchase_clears_it(
    spark, inbox, target
):
    write_landing_files(
        inbox, raw_insights=[make_insight("a", day_num) for day_num in (29, 30, 32, 33)]
    )
    write_landing_files(inbox, raw_insights=[make_insight("a", 31)])
    alerts_df = ads.stream_wasted_spend_alerts(
        spark, inbox, target, pace=ONE_FILE_PER_BATCH
    )
    assert collect_rows(alerts_df) == [("a", day(29), day(33), 5, 50)]
    write_landing_files(
        inbox, raw_insights=[make_insight("a", 33, purchases=1, version=1)]
    )
    assert ads.stream_wasted_spend_alerts(spark, inbox, target).isEmpty()


def test_refund_is_matched_to_late_arriving_order(spark, inbox, target):
    write_landing_files(
        inbox,
        raw_refunds=[make_refund(day_num, 1, day_num) for day_num in (9, 10, 40, 41)],
    )
    unmatched_df = refunds.stream_refund_order_match(spark, inbox, target)
    assert collect_rows(unmatched_df, "ordered_at") == [(None,)] * 4
    write_landing_files(inbox, raw_orders=[make_order(1, on=10)])
    matches_df = refunds.stream_refund_order_match(spark, inbox, target)
    expected_delays = {9: None, 10: 0, 40: 720 * 3600, 41: None}
    assert (
        dict(collect_rows(matches_df, "refund_id", "delay_seconds")) == expected_delays
    )
