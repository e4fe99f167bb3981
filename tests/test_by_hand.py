"""Test reports against hand-computed results on small inputs, and check that totals reconcile."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.rows import (
    make_ad,
    make_sku_cost,
    day,
    make_insight,
    line,
    local_noon_utc,
    make_order,
    make_settlement,
    make_shipment,
    sponsored,
)
from tillbook.advertising import ads, creatives
from tillbook.customers import cohorts, retention
from tillbook.finance import audits, margins
from tillbook.halo import breakdowns
from tillbook.plans.build import Build
from tillbook.products import bridge
from tillbook.quality import sync_audit
from tillbook.settings import Settings
from tillbook.sources.catalog import Sources
from tillbook.sources.schemas import EXTRACTED_AT, LEDGER_SOURCES


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_leakage_reconciles_daily_pnl_with_staging_totals(spark, awkward):
    build = Build(spark, awkward).run(["daily_pnl"])
    leakage_df = audits.pnl_leakage_audit(spark, awkward)
    for measure, view, column in [
        ("returns", "stg_refunds", "refund_amount"),
        ("cogs", "stg_line_items", "line_cogs"),
        ("meta_ad_spend", "stg_insights", "spend"),
    ]:
        lost_amount = total(
            leakage_df.filter(F.col("measure") == measure), "lost_amount"
        )
        assert (
            total(build.read(view), column) - total(build.read("daily_pnl"), measure)
            == lost_amount
        )


def test_misstated_spend_reconciles_creative_performance_with_staging(spark, awkward):
    build = Build(spark, awkward).run(["creative_performance"])
    reported_spend, staged_spend = (
        total(build.read(model), "spend")
        for model in ("creative_performance", "stg_insights")
    )
    assert (
        total(creatives.creative_spend_audit(spark, awkward), "misstated")
        == reported_spend - staged_spend
        != 0
    )


def test_duplicating_rows_doubles_reported_but_not_deduplicated_totals(spark, awkward):
    original = Sources(spark, awkward)
    duplicated = original.replacing(
        **{table: original[table].union(original[table]) for table in LEDGER_SOURCES}
    )
    before, after = (
        collect_rows(audits.pnl_duplicate_impact(spark, sources))
        for sources in (original, duplicated)
    )
    assert [row[3::2] for row in after] == [row[3::2] for row in before]
    assert [row[2::2] for row in after] == [
        tuple(2 * n for n in row[2::2]) for row in before
    ]


def test_marketplace_margin_deducts_refunds_fees_cogs_and_sponsored_ads(spark, tables):
    posted = {"posted_date": "2024-01-20"}
    source_dir = tables(
        raw_orders=[make_order(1, subtotal=232, lines=[line("tea", 2)])],
        raw_insights=[make_insight("a", spend=30)],
        raw_market_shipments=[
            make_shipment("m", price=464, sku="tea", quantity_shipped="3")
        ],
        raw_settlements=[
            make_settlement("m", -116) | posted | {"transaction_type": "Refund"},
            make_settlement("m", -40, "ItemFees") | posted,
            make_settlement("m", -999, "ItemFees"),
        ],
        raw_sponsored_reports=[sponsored(1, 7)],
        sku_costs=[make_sku_cost("tea", 10)],
    )
    assert collect_rows(margins.contribution_margin_monthly(spark, source_dir)) == [
        (day(1), "amazon", 348, 30, 40, 7, 300 - 77),
        (day(1), "shopify", 232, 20, 0, 30, 200 - 50),
    ]


def test_cohort_payback_uses_acquisition_month_ad_spend(spark, tables):
    purchases = [(1, 1, 100), (2, 9, 50), (1, 65, 150), (3, 66, 80), (None, 1, 999)]
    source_dir = tables(
        raw_orders=[
            make_order(day_number, day_number, subtotal, customer_id=customer_id)
            for customer_id, day_number, subtotal in purchases
        ],
        raw_insights=[make_insight("a", 20, 200)],
    )
    assert collect_rows(cohorts.customer_cohort_payback(spark, source_dir)) == [
        (day(1), 0, 2, 2, 150, 150, 100, 0.75),
        (day(1), 2, 2, 1, 150, 300, 100, 1.5),
        (date(2024, 3, 1), 0, 1, 1, 80, 80, 0, None),
    ]


def test_sync_audit_distinguishes_duplicate_and_conflicting_keys(spark, tables):
    redelivered_row = make_ad("b") | {EXTRACTED_AT: local_noon_utc(2)}
    rows = [
        make_ad("a"),
        make_ad("a"),
        make_ad("b"),
        redelivered_row,
        make_ad("c", "x"),
        make_ad("c", "y"),
        make_ad("d"),
        make_ad(None),
    ]
    audit_df = sync_audit.source_sync_audit(spark, tables(raw_ads=rows))
    assert collect_rows(audit_df.filter("total_rows > 0")) == [
        ("raw_ads", 8, 1, 1, 4, 3, 1, local_noon_utc(2))
    ]


def test_attribution_gap_compares_reported_revenue_with_utm_attributed_orders(
    spark, tables
):
    landing_pages = [
        "/?utm_content=a",
        "/p?x=1&utm_content=a#top",
        "/?my_utm_content=a",
        "/?utm_content=b",
    ]
    source_dir = tables(
        raw_orders=[
            make_order(n, subtotal=50, landing_site=page)
            for n, page in enumerate(landing_pages)
        ],
        raw_insights=[make_insight("a", spend=30, purchases=3, value=170)],
    )
    assert collect_rows(ads.ad_attribution_gap(spark, source_dir)) == [
        ("a", 30, 3, 170, 2, 100, 70, Decimal("3.33")),
        ("b", 0, 0, 0, 1, 50, -50, 0),
    ]


def test_halo_by_product_detects_positive_and_negative_correlation(spark, tables):
    spend = dict(enumerate([3, 1, 4, 1, 5, 9, 2, 6, 5, 3], 1))
    correlated_rows = [
        make_shipment("m", day_number + 3, 2 * spend[day_number], sku="up")
        for day_number in spend
    ]
    anticorrelated_rows = [
        make_shipment("m", day_number + 3, 9 - spend[day_number], sku="down")
        for day_number in spend
        if spend[day_number] < 9
    ]
    source_dir = tables(
        raw_insights=[
            make_insight("a", day_number, spend[day_number]) for day_number in spend
        ],
        raw_market_shipments=correlated_rows + anticorrelated_rows,
    )
    expected = [("down", 3, 10, 9, -1.0, -1.0), ("up", 3, 10, 10, 1.0, 2.0)]
    assert_same_rows(breakdowns.halo_by_product(spark, source_dir).collect(), expected)


def test_halo_pairs_measures_outlier_influence_on_correlation(spark, tables):
    source_dir = tables(
        raw_insights=[
            make_insight("a", day_number, day_number) for day_number in (1, 2, 3, 4)
        ],
        raw_market_shipments=[
            make_shipment("m", day_number, price)
            for day_number, price in enumerate([3, 6, 9, 2], 4)
        ],
    )
    assert collect_rows(breakdowns.halo_pairs(spark, source_dir, [3]))[-1][
        -1
    ] == pytest.approx(-1)


def test_repeat_purchase_within_90_days_counts_for_each_first_day_sku(spark, tables):
    def make_customer_order(order_id, customer_id, day_number, *skus):
        return make_order(
            order_id, day_number, lines=map(line, skus), customer_id=customer_id
        )

    source_dir = tables(
        raw_orders=[
            make_customer_order(1, 1, 1, "tea", "cup"),
            make_customer_order(2, 2, 1, "tea"),
            make_customer_order(3, 2, 92, "pot"),
        ],
        raw_order_updates=[
            make_customer_order(4, 1, 91, "pot"),
            make_customer_order(5, 3, 700, "tea"),
        ],
    )
    retention_df = retention.first_product_retention(spark, source_dir)
    assert collect_rows(retention_df) == [("cup", 1, 1, 1, 90), ("tea", 2, 1, 0.5, 90)]


def test_revenue_bridge_reports_decline_in_month_without_sales(spark, tables):
    source_dir = tables(
        raw_orders=[
            make_order(day_number, day_number, lines=[line("tea", 2)])
            for day_number in (1, 61)
        ]
    )
    bridge_df = bridge.revenue_bridge_monthly(spark, source_dir).drop(
        "volume_effect", "price_effect"
    )
    expected = [
        (day(1), 0, 20, 0, 20),
        (day(32), 20, 0, -20, 0),
        (day(61), 0, 20, 0, 20),
    ]
    assert collect_rows(bridge_df) == expected


def test_aging_report_excludes_order_once_payment_is_synced(spark, tables):
    source_dir = tables(
        raw_orders=[make_order(1, 400, 10, "pending")],
        raw_order_updates=[
            make_order(1, 400, 10, version=5),
            make_order(2, 404, 20, "pending", version=5),
        ],
    )
    before, after = (
        collect_rows(
            audits.unpaid_order_aging(
                spark, source_dir, Settings(run_date=day(run_day))
            )
        )
        for run_day in (405, 406)
    )
    assert (before, after) == ([("pending", 3, 1, 10)], [("pending", 0, 1, 20)])
