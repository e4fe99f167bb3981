"""Check physical plans for scalability problems that results on small datasets cannot reveal."""

import re

import pytest

from tests.rows import day
from tillbook.incremental.daily import prune_to_date_ranges
from tillbook.jobs import JOBS
from tillbook.marts import pnl
from tillbook.operators.skew import broadcast_if_small
from tillbook.sources.catalog import Sources
from tillbook.staging import social, storefront


@pytest.fixture
def plan(capsys, no_broadcast, setting):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast disabled."""
    setting("spark.sql.maxMetadataStringLength", "2000")

    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def sources(spark, awkward):
    return Sources(spark, awkward)


def scanned_columns(plan_text: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan_text)))
    )


def test_daily_pnl_shuffles_only_partial_aggregates(plan, sources):
    plan_text = plan(pnl.build_daily_pnl(sources))
    assert re.findall(r"Exchange hashpartitioning.*\n\W+(\w+)", plan_text) == [
        "HashAggregate"
    ]
    assert not {"actions", "landing_site", "note"} & scanned_columns(plan_text)


def test_order_filter_is_pushed_down_to_scan(plan, sources):
    plan_text = plan(storefront.orders(sources["raw_orders"]))
    assert re.search(
        r"PushedFilters: \[IsNull\(cancelled_at\), In\(financial_status", plan_text
    )
    assert "line_items" not in scanned_columns(plan_text)


def test_purchases_are_summed_without_a_shuffle(plan, sources):
    assert "Exchange" not in plan(social.stage_insights(sources["raw_insights"]))


def test_backfill_pushes_date_range_down_to_every_raw_scan(plan, sources):
    plan_text = plan(
        pnl.build_daily_pnl(
            prune_to_date_ranges(sources, (day(1), day(2)), (day(90), day(90)))
        )
    )
    raw_scans = [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and "/raw_" in line
    ]
    assert raw_scans and all("LessThanOrEqual(" in scan for scan in raw_scans)


def test_broadcast_if_small_respects_limit(plan, sources):
    shipments_df = sources["raw_market_shipments"]
    costs_df = sources["sku_costs"]
    assert "BroadcastExchange" in plan(
        shipments_df.join(broadcast_if_small(costs_df), "sku")
    )
    assert "BroadcastExchange" not in plan(
        shipments_df.join(broadcast_if_small(costs_df, limit=10), "sku")
    )


def test_order_deduplication_does_not_scan_line_items(spark, plan, sources):
    plan_text = plan(JOBS["refund_rate_by_order_month"](spark, sources))
    assert "partial_max" in plan_text and "line_items" not in scanned_columns(plan_text)


def test_top_creatives_weekly_uses_partial_window_group_limit(spark, plan, sources):
    assert "10, Partial" in plan(JOBS["top_creatives_weekly"](spark, sources))


@pytest.mark.parametrize(
    "job",
    [
        "order_margin",
        "product_return_rates",
        "creative_totals",
        "creative_spend_ranking",
        "customer_cohort_payback",
        "halo_by_campaign",
        "settlement_reconciliation",
        "source_sync_audit",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, plan, sources, job
):
    plan_text = plan(JOBS[job](spark, sources))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan_text)
