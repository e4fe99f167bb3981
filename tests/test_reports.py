"""Test report thresholds and tie-breaking rules with boundary values."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.rows import (
    make_ad,
    make_sku_cost,
    day,
    make_insight,
    line,
    make_named_entity,
    make_order,
    make_refund,
    make_settlement,
    make_shipment,
)
from tillbook.advertising import ads, campaigns, creatives, lineage
from tillbook.customers import cohorts, retention
from tillbook.finance import audits, margins, marketplace, refunds, trends
from tillbook.halo import breakdowns, response, robustness
from tillbook.products import bridge, kits, performance
from tillbook.quality import timeliness
from tillbook.settings import Settings
from tillbook.sources.schemas import EXTRACTED_AT


def test_rolling_totals_exclude_spend_before_first_sale(spark, tables):
    source_dir = tables(
        raw_orders=[make_order(1, on=5), make_order(2, on=7)],
        raw_insights=[
            make_insight("a", day_num, spend)
            for day_num, spend in [(4, 1000), (6, 10), (8, 1000)]
        ],
    )
    trends_df = trends.pnl_rolling_trends(spark, source_dir)
    assert collect_rows(trends_df, "date", "net_7d", "spend_28d", "efficiency_28d") == [
        (day(5), 100, 0, None),
        (day(6), 100, 10, 10),
        (day(7), 200, 10, 20),
    ]


def test_monthly_growth_is_null_after_missing_month(spark, tables):
    source_dir = tables(
        raw_orders=[
            make_order(1, 1, -100),
            make_order(2, 32, 50),
            make_order(3, 92, 70),
        ]
    )
    growth_df = trends.monthly_growth(spark, source_dir).filter("platform = 'shopify'")
    assert [row[1] for row in collect_rows(growth_df, "month", "mom_growth")] == [
        None,
        1.5,
        None,
    ]


def test_revenue_exactly_at_anomaly_threshold_is_not_flagged(spark, tables):
    baseline_sales = list(zip((1, 8, 15, 22), ("99.9", "99.9", "100.1", "100.1")))
    source_dir = tables(
        raw_orders=[make_order(1, *sale) for sale in [*baseline_sales, (29, "100.5")]],
        raw_market_shipments=[
            make_shipment("m", *sale) for sale in [*baseline_sales, (29, "99.4999")]
        ],
    )
    anomalies_df = trends.daily_revenue_anomalies(spark, source_dir)
    assert_same_rows(
        collect_rows(anomalies_df, "platform", "expected", "score"),
        [("amazon", 100.0, -5.001)],
    )


def test_row_extracted_exactly_at_month_close_is_late(spark, tables):
    close_time = datetime(2024, 2, 4)
    on_time_order = make_order(1, 31, 1) | {
        EXTRACTED_AT: close_time - timedelta(microseconds=1)
    }
    source_dir = tables(
        raw_orders=[on_time_order, make_order(2, 31, 2) | {EXTRACTED_AT: close_time}]
    )
    audit_df = audits.month_close_late_revenue(spark, source_dir)
    assert collect_rows(audit_df, "gross_at_close", "late_gross") == [(1, 2)]


def test_order_margin_deducts_refunds_cogs_and_allocated_ad_spend(spark, tables):
    refunded_order = make_order(1, 1, 348, lines=[line("tea", 2)])
    source_dir = tables(
        raw_orders=[refunded_order, make_order(2, 1, 116), make_order(3, None, 116)],
        raw_refunds=[make_refund(1, 1, on=90, amount=116)] * 2,
        raw_insights=[make_insight("a", on=1, spend=50)],
        sku_costs=[make_sku_cost("tea", 30)],
    )
    order_margins = collect_rows(
        margins.order_margin(spark, source_dir), "order_id", "margin"
    )
    assert_same_rows(order_margins, [(1, 115.0), (2, 75.0), (3, 100.0)])


def test_refund_windows_include_seventh_and_thirtieth_day(spark, tables):
    refunds_by_day = {9: 1, 17: 10, 18: 100, 40: 1000, 41: 10_000, None: 100_000}
    source_dir = tables(
        raw_orders=[make_order(1, on=10, status="refunded"), make_order(2, on=10)],
        raw_refunds=[
            make_refund(amount, 1, day_num, amount)
            for day_num, amount in refunds_by_day.items()
        ],
    )
    rates_df = refunds.refund_rate_by_order_month(spark, source_dir)
    assert collect_rows(rates_df) == [(day(1), 2, 1, 0.5, 11, 1111, 111_111)]


def test_settlement_matches_within_one_cent_tolerance(spark, tables):
    source_dir = tables(
        raw_market_shipments=[
            make_shipment(name) for name in ("matched", "differs", "unsettled")
        ],
        raw_settlements=[
            make_settlement("matched", "99.99"),
            make_settlement("differs", "100.0101"),
            make_settlement("unshipped", 5),
            make_settlement("only fees", -5, "ItemFees"),
        ],
    )
    outcomes = collect_rows(
        marketplace.settlement_reconciliation(spark, source_dir), "order_id", "outcome"
    )
    assert outcomes == [
        (name, name) for name in ("differs", "matched", "unsettled", "unshipped")
    ]


def test_order_fees_are_allocated_by_revenue_or_evenly_when_revenue_is_zero(
    spark, tables
):
    lines = [
        ("paid", "tea", 300),
        ("paid", "oat", 100),
        ("free", "tea", 0),
        ("free", "oat", 0),
    ]
    source_dir = tables(
        raw_market_shipments=[
            make_shipment(order_id, 1, price, sku, sku=sku)
            for order_id, sku, price in lines
        ],
        raw_settlements=[
            make_settlement("paid", -40, "ItemFees"),
            make_settlement("free", -2, "ItemFees"),
        ],
    )
    margin_df = marketplace.marketplace_product_margin(spark, source_dir)
    assert collect_rows(margin_df, "sku", "fees") == [("oat", 11), ("tea", 31)]


def test_revenue_bridge_reconciles_consecutive_months(spark, tables):
    january = make_order(1, on=1, lines=[line("tea", 10, 5), line("old", 1, 7)])
    february = make_order(2, on=32, lines=[line("tea", 12, 6), line("new", 1, 9)])
    bridge_df = bridge.revenue_bridge_monthly(
        spark, tables(raw_orders=[january, february])
    )
    assert collect_rows(bridge_df) == [
        (day(1), 0, 0, 0, 57, 0, 57),
        (day(32), 57, 10, 12, 9, -7, 81),
    ]


def test_return_is_attributed_to_first_line_item_with_matching_id(spark, tables):
    lines = [line("first", 4, id=7), line("second", 1, id=7), line("unnamed", 1)]
    returns_json = json.dumps([{"line_item_id": "7", "quantity": 1}, {"quantity": 1}])
    source_dir = tables(
        raw_orders=[make_order(1, lines=lines)],
        raw_refunds=[make_refund(1, 1, refund_line_items=returns_json)],
    )
    rates = collect_rows(
        performance.product_return_rates(spark, source_dir), "sku", "return_rate"
    )
    assert rates == [("first", 0.25), ("second", 0), ("unnamed", 0)]


def test_nested_kits_are_expanded_recursively(spark, tables):
    nested_kits = [
        make_sku_cost(f"box{n}", holds=[(f"box{n + 1}", 2)]) for n in range(9)
    ]
    source_dir = tables(
        raw_orders=[make_order(1, lines=[line("box0", 3), line("box9", 5)])],
        sku_costs=[*nested_kits, make_sku_cost("box9", 10)],
    )
    assert collect_rows(kits.kit_component_demand(spark, source_dir)) == [
        (day(1), "box9", 5, 1536, 15_410)
    ]


def test_discount_codes_are_normalized_and_deduplicated_per_order(spark, tables):
    codes_json = json.dumps([{"code": "größe"}, {"code": " GRÖSSE "}, {"code": " "}])
    source_dir = tables(
        raw_orders=[
            make_order(1, discount_codes=codes_json),
            make_order(2, discount_codes="[]"),
        ]
    )
    by_code_df = cohorts.discount_code_performance(spark, source_dir)
    assert collect_rows(by_code_df, "code", "orders") == [(None, 1), ("GRÖSSE", 1)]


def test_customer_segment_changes_one_day_after_each_threshold(spark, tables):
    order_ages_by_segment = {
        "new": [90],
        "one_off": [91, 91],
        "regular": [30, 20],
        "slipping": [31, 21],
        "lost": [366],
    }
    orders = [
        make_order(10 * customer_id + n, on=400 - days_ago, customer_id=customer_id)
        for customer_id, order_ages in enumerate(order_ages_by_segment.values())
        for n, days_ago in enumerate(order_ages)
    ]
    settings = Settings(run_date=day(400))
    segments_df = retention.customer_segments(
        spark, tables(raw_orders=orders), settings
    )
    assert collect_rows(segments_df, "customer_id", "segment") == list(
        enumerate(order_ages_by_segment)
    )


def test_ad_is_fatigued_only_below_70_percent_of_initial_ctr(spark, tables):
    insights = [
        make_insight(
            ad_id, on=2 * n, impressions=300, clicks=100 if n < 7 else recent_clicks
        )
        for ad_id, recent_clicks, active_days in [
            ("at", 70, 14),
            ("below", 69, 14),
            ("young", 1, 13),
        ]
        for n in range(active_days)
    ]
    fatigue_df = ads.ad_fatigue(spark, tables(raw_insights=insights))
    assert collect_rows(fatigue_df, "ad_id", "fatigued") == [
        ("at", False),
        ("below", True),
    ]


def test_roas_ties_are_broken_by_spend_then_id(spark, tables):
    metrics = {
        "b": (600, 200),
        "a": (600, 200),
        "c": (900, 300),
        "d": (500, 1),
        "e": (499, 9000),
    }
    source_dir = tables(
        raw_ads=[make_ad(ad_id, ad_id) for ad_id in metrics],
        raw_insights=[
            make_insight(ad_id, 7, spend, 1, revenue)
            for ad_id, (spend, revenue) in metrics.items()
        ],
    )
    ranking = collect_rows(creatives.top_creatives_weekly(spark, source_dir))
    assert [row[:3] for row in ranking] == [
        (day(1), *rank_and_id) for rank_and_id in enumerate("cabd", 1)
    ]


def test_spend_equal_to_budget_is_not_over_budget(spark, tables):
    spend = {1: 100, 2: 150, 3: 0}
    source_dir = tables(
        raw_insights=[
            make_insight("a", day_num, amount, campaign_id="c")
            for day_num, amount in spend.items()
        ],
        raw_campaigns=[make_named_entity("c", daily_budget="100")],
    )
    pacing_df = campaigns.campaign_budget_pacing(spark, source_dir)
    assert collect_rows(pacing_df, "active_days", "days_over_budget", "pacing") == [
        (2, 1, 1.25)
    ]


def test_creative_families_link_by_thumbnail_or_body_ignoring_placeholder(
    spark, tables
):
    assets = {
        "a": ("one", "x"),
        "b": ("one", "y"),
        "c": ("two", "y"),
        "d": ("/default.png", "two"),
        "e": ("/default.png", "Y"),
    }
    rows = [
        make_named_entity(creative_id, thumbnail_url=url, body=body)
        for creative_id, (url, body) in assets.items()
    ]
    families_df = lineage.creative_families(spark, tables(raw_creatives=rows))
    assert collect_rows(families_df, "creative_id", "family_id") == list(
        zip("abcde", "aaade")
    )


def test_halo_models_recover_known_lag_and_decay(spark, tables):
    spend = {n: 1 + n**3 % 97 for n in range(1, 120) if n % 9}
    adstock, sales = 0, []
    for n in range(1, 120):
        adstock = spend.get(n, 0) + 0.3 * adstock
        sales.append(make_shipment("m", n + 7, f"{2 * adstock:.4f}"))
    insights = [make_insight("a", n, amount) for n, amount in spend.items()]
    source_dir = tables(raw_insights=insights, raw_market_shipments=sales)

    best_fits = response.halo_adstock_fit(spark, source_dir).filter("is_best").collect()
    assert [tuple(row[:5]) for row in best_fits] == [pytest.approx((30, 7, 119, 1, 2))]
    assert collect_rows(
        breakdowns.halo_lag_scan(spark, source_dir).filter("is_peak"), "lag_days"
    ) == [(7,)]


def test_adjusted_halo_is_empty_when_trend_and_weekday_fully_explain_spend(
    spark, tables
):
    spend = {n: Decimal("0.1") * n + n % 7 for n in range(1, 60)}
    source_dir = tables(
        raw_insights=[make_insight("a", n, amount) for n, amount in spend.items()],
        raw_market_shipments=[
            make_shipment("m", n, n + n * n % 5) for n in range(1, 70)
        ],
    )
    assert robustness.halo_adjusted(spark, source_dir).isEmpty()


def test_source_gaps_are_bounded_by_days_with_data(spark, tables):
    source_dir = tables(
        raw_insights=[make_insight("a", day_num) for day_num in (1, 2, 2, 6, None)]
    )
    expected_gap = ("raw_insights", date(2024, 1, 3), date(2024, 1, 5), 3, 2, 1)
    assert collect_rows(timeliness.source_gaps(spark, source_dir)) == [expected_gap]
