"""Test the business rules of staging views and report tables against hand-computed results."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import collect_rows
from tests.rows import (
    make_ad,
    make_sku_cost,
    day,
    make_insight,
    line,
    make_named_entity,
    local_noon_utc,
    make_order,
    make_refund,
    make_shipment,
)
from tillbook.plans import publish
from tillbook.settings import Settings
from tillbook.staging.readability import MalformedValuesError


def test_stg_orders_keeps_only_paid_uncancelled_orders_without_deduplicating(
    spark, tables
):
    statuses = [
        "paid",
        "partially_refunded",
        "refunded",
        "pending",
        "Paid",
        "paid ",
        None,
    ]
    orders = [
        make_order(order_id, status=status) for order_id, status in enumerate(statuses)
    ]
    source_dir = tables(
        raw_orders=[
            *orders,
            make_order(0),
            make_order(None),
            make_order(9, cancelled_at=local_noon_utc(2)),
        ]
    )
    assert collect_rows(
        publish.stg_orders(spark, source_dir), "order_id", "source_row_id"
    ) == [
        (None, None),
        (0, "shopify:0"),
        (0, "shopify:0"),
        (1, "shopify:1"),
    ]


def test_gross_revenue_adds_back_discounts_and_shipping_in_shop_currency(spark, tables):
    shipping = json.dumps(
        {"presentment_money": {"amount": "5"}, "shop_money": {"amount": "99"}}
    )
    order = make_order(
        1, subtotal=900, total_discounts="100", total_shipping_price_set=shipping
    )
    staged_df = publish.stg_orders(spark, tables(raw_orders=[order]))
    assert collect_rows(staged_df, "gross_revenue", "discounts", "shipping") == [
        (1099, 100, 99)
    ]


def test_line_cogs_uses_listed_cost_of_exact_sku_match(spark, tables):
    lines = [line("tea", 2), line("Tea", 3), line("kit", 4), line("tea", "3.7")]
    costs = [make_sku_cost("tea", 129), make_sku_cost("kit", 200, holds=[("tea", 5)])]
    source_dir = tables(raw_orders=[make_order(1, lines=lines)], sku_costs=costs)
    assert collect_rows(
        publish.stg_line_items(spark, source_dir), "quantity", "line_cogs"
    ) == [
        (None, None),
        (2, 258),
        (3, 0),
        (4, 800),
    ]


def test_duplicate_refunds_are_summed_and_missing_amounts_are_null(spark, tables):
    refunds = [make_refund(1, 7), make_refund(1, 7), make_refund(2, 7, amount=None)]
    source_dir = tables(
        raw_refunds=[*refunds, make_refund(3, 7, refund_line_items="[]")]
    )
    staged_df = publish.stg_refunds(spark, source_dir)
    assert collect_rows(staged_df, "refund_id", "refund_amount") == [(1, 20), (2, None)]


def test_marketplace_timestamps_drop_utc_offset_and_ad_dates_are_not_shifted(
    spark, tables
):
    timestamp = "2024-01-01T03:00:00-06:00"
    source_dir = tables(
        raw_market_shipments=[
            make_shipment("m", item=None, purchase_date=timestamp),
            make_shipment(None),
        ],
        raw_insights=[
            make_insight("a", date_start=timestamp),
            make_insight("withdrawn", spend=None),
        ],
    )
    staged_df = publish.stg_marketplace_orders(spark, source_dir)
    assert collect_rows(staged_df, "order_date", "source_row_id") == [
        (date(2023, 12, 31), "amazon:m:")
    ]
    assert collect_rows(publish.stg_insights(spark, source_dir), "insight_date") == [
        (date(2024, 1, 1),)
    ]


def test_malformed_values_are_logged_and_raise_in_strict_mode(spark, tables, caplog):
    # The malformed amounts are synthetic. Staging never parses the pending order's amount.
    orders = [
        make_order(1, subtotal="N/A"),
        make_order(2, subtotal="1,5"),
        make_order(3, 1, "?", "pending"),
    ]
    source_dir = tables(raw_orders=orders)
    expected_message = "2 in raw_orders.subtotal_price"
    assert collect_rows(publish.stg_orders(spark, source_dir), "gross_revenue") == [
        (0,),
        (0,),
    ]
    assert expected_message in caplog.text
    with pytest.raises(MalformedValuesError, match=expected_message):
        publish.stg_orders(spark, source_dir, Settings(strict=True))


def test_costs_apply_only_to_storefront_rows_with_non_null_dates(spark, tables):
    source_dir = tables(
        raw_orders=[
            make_order(order_id, n, lines=[line("tea")])
            for order_id, n in enumerate([1, None])
        ],
        raw_market_shipments=[
            make_shipment("m", 1),
            make_shipment("m", 1, item="2"),
            make_shipment("n", 2),
        ],
        raw_refunds=[
            make_refund(refund_id, 99, n, 150)
            for refund_id, n in enumerate([1, 2, None])
        ],
        raw_insights=[make_insight("a", n, 30) for n in (1, 2, None)],
        sku_costs=[make_sku_cost("tea", 7)],
    )
    daily_df = publish.daily_pnl(spark, source_dir)
    assert daily_df.select(
        "date", "platform", "net_revenue", "orders", "cogs"
    ).collect() == [
        (None, "shopify", 100, 1, 0),
        (day(2), "amazon", 100, 1, 0),
        (day(1), "amazon", 200, 2, 0),
        (day(1), "shopify", -50, 1, 7),
    ]
    assert [row.meta_ad_spend for row in daily_df.collect()] == [0, 0, 0, 30]


def test_tax_and_pretax_revenue_are_rounded_daily_before_summing(spark, tables):
    # 0.0174 splits into 0.015 of pre-tax revenue and 0.0024 of tax.
    source_dir = tables(
        raw_orders=[make_order(n, n, "0.0174") for n in (1, 2, 3)],
        raw_market_shipments=[make_shipment("m", 1, 116)],
    )
    monthly_df = publish.monthly_pnl(spark, source_dir)
    assert monthly_df.select(
        "platform", "revenue_ex_iva", "iva_collected", "aov"
    ).collect() == [
        ("all_platforms", Decimal("100.06"), 16, Decimal("29.01")),
        ("amazon", 100, 16, 116),
        ("shopify", Decimal("0.06"), 0, Decimal("0.02")),
    ]


def test_creative_performance_has_one_row_per_ad_and_one_week_activity_window(
    spark, tables
):
    source_dir = tables(
        raw_creatives=[
            make_named_entity("shared"),
            make_named_entity("unused"),
            make_named_entity(None),
        ],
        raw_ads=[make_ad("a", "shared"), make_ad("b", "shared")],
        raw_insights=[
            make_insight(
                "a", on=3, spend=80, purchases=3, value=10, impressions=800, clicks=1
            ),
            make_insight("b", on=2, spend=90),
        ],
    )
    performance_df = publish.creative_performance(
        spark, source_dir, settings=Settings(run_date=day(10))
    )
    assert performance_df.select(
        "creative_id", "spend", "roas", "cpa", "ctr", "status"
    ).collect() == [
        ("shared", 90, 0, 0, 0, "inactive"),
        ("shared", 80, Decimal("0.13"), Decimal("26.67"), Decimal("0.13"), "active"),
        ("unused", 0, 0, 0, 0, "inactive"),
    ]


def test_halo_correlations_list_strongest_lag_first_and_share_one_timestamp(
    spark, tables
):
    spend = {n: 1 + n * n % 11 for n in range(1, 30)}
    source_dir = tables(
        raw_insights=[make_insight("a", n, amount) for n, amount in spend.items()],
        raw_market_shipments=[
            make_shipment("m", n + 5, 50 - 2 * spend[n]) for n in spend
        ],
    )
    rows = publish.halo_correlations(spark, source_dir).collect()
    assert rows[0][:6] == ("meta_ads", "amazon", 5, -1, -2, "strong")
    assert len(rows) == 3 and len({row.calculated_at for row in rows}) == 1


def test_halo_correlations_are_empty_for_constant_spend(spark, tables):
    source_dir = tables(
        raw_insights=[make_insight("a", n, "0.1") for n in range(1, 20)],
        raw_market_shipments=[make_shipment("m", n, n) for n in range(1, 30)],
    )
    assert publish.halo_correlations(spark, source_dir).isEmpty()
