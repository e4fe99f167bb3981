"""Test that every job expressible in SQL returns exactly the rows of its reference query."""

import pytest

from tests.comparing import assert_matches_sql
from tillbook.advertising import plain_sql as advertising
from tillbook.customers import plain_sql as customers
from tillbook.finance import plain_sql as finance
from tillbook.halo import plain_sql as halo
from tillbook.incremental import plain_sql as incremental
from tillbook.jobs import JOBS
from tillbook.marts import plain_sql as marts
from tillbook.plans import plain_sql as plans
from tillbook.plans.models import MODELS
from tillbook.products import plain_sql as products
from tillbook.quality import plain_sql as quality
from tillbook.runtime import map_concurrently
from tillbook.staging import plain_sql as staging
from tillbook.streaming import plain_sql as streaming

REFERENCE_SQL = {
    "stg_orders": staging.STG_ORDERS,
    "stg_line_items": staging.STG_LINE_ITEMS,
    "stg_refunds": staging.STG_REFUNDS,
    "stg_marketplace_orders": staging.STG_MARKETPLACE_ORDERS,
    "stg_creatives": staging.STG_CREATIVES,
    "stg_insights": staging.STG_INSIGHTS,
    "daily_pnl": marts.DAILY_PNL,
    "monthly_pnl": marts.MONTHLY_PNL,
    "creative_performance": marts.CREATIVE_PERFORMANCE,
    "halo_correlations": marts.HALO_CORRELATIONS_WITHOUT_TIME,
    "full_build": plans.FULL_BUILD,
    "data_tests": plans.DATA_TESTS,
    "gated_build": plans.GATED_BUILD,
    "pnl_rebuild_with_tax_rate": plans.PNL_REBUILD_WITH_TAX_RATE,
    "raw_value_quarantine": quality.RAW_VALUE_QUARANTINE,
    "unreadable_values": quality.UNREADABLE_VALUES,
    "source_sync_audit": quality.SOURCE_SYNC_AUDIT,
    "delivery_delays": quality.DELIVERY_DELAYS,
    "source_gaps": quality.SOURCE_GAPS,
    "orders_sync_merge": incremental.ORDERS_SYNC_MERGE,
    "marketplace_sync_merge": incremental.MARKETPLACE_SYNC_MERGE,
    "insights_restatement_merge": incremental.INSIGHTS_RESTATEMENT_MERGE,
    "order_status_history": incremental.ORDER_STATUS_HISTORY,
    "daily_pnl_incremental_refresh": incremental.DAILY_PNL_INCREMENTAL_REFRESH,
    "stream_daily_pnl": marts.DAILY_PNL,
    "stream_paid_revenue": streaming.PAID_REVENUE,
    "stream_marketplace_hourly": streaming.MARKETPLACE_HOURLY,
    "stream_ad_totals": streaming.AD_TOTALS,
    "stream_refund_order_match": streaming.REFUND_MATCHES,
    "stream_wasted_spend_alerts": streaming.WASTED_SPEND_ALERTS,
    "pnl_leakage_audit": finance.PNL_LEAKAGE_AUDIT,
    "pnl_duplicate_impact": finance.PNL_DUPLICATE_IMPACT,
    "month_close_late_revenue": finance.MONTH_CLOSE_LATE_REVENUE,
    "order_total_reconciliation": finance.ORDER_TOTAL_RECONCILIATION,
    "unpaid_order_aging": finance.UNPAID_ORDER_AGING,
    "order_margin": finance.ORDER_MARGIN,
    "contribution_margin_monthly": finance.CONTRIBUTION_MARGIN_MONTHLY,
    "marketplace_order_totals": finance.MARKETPLACE_ORDER_TOTALS,
    "marketplace_product_margin": finance.MARKETPLACE_PRODUCT_MARGIN,
    "settlement_reconciliation": finance.SETTLEMENT_RECONCILIATION,
    "settlement_payouts": finance.SETTLEMENT_PAYOUTS,
    "refunds_on_excluded_orders": finance.REFUNDS_ON_EXCLUDED_ORDERS,
    "refund_rate_by_order_month": finance.REFUND_RATE_BY_ORDER_MONTH,
    "pnl_rolling_trends": finance.PNL_ROLLING_TRENDS,
    "monthly_growth": finance.MONTHLY_GROWTH,
    "daily_revenue_anomalies": finance.DAILY_REVENUE_ANOMALIES,
    "product_margin_monthly": products.PRODUCT_MARGIN_MONTHLY,
    "unmapped_skus": products.UNMAPPED_SKUS,
    "product_return_rates": products.PRODUCT_RETURN_RATES,
    "products_bought_together": products.PRODUCTS_BOUGHT_TOGETHER,
    "revenue_bridge_monthly": products.REVENUE_BRIDGE_MONTHLY,
    "kit_component_demand": products.KIT_COMPONENT_DEMAND,
    "discount_code_performance": customers.DISCOUNT_CODE_PERFORMANCE,
    "customer_cohort_payback": customers.CUSTOMER_COHORT_PAYBACK,
    "customer_segments": customers.CUSTOMER_SEGMENTS,
    "first_product_retention": customers.FIRST_PRODUCT_RETENTION,
    "creative_totals": advertising.CREATIVE_TOTALS,
    "creative_format_rollup": advertising.CREATIVE_FORMAT_ROLLUP,
    "top_creatives_weekly": advertising.TOP_CREATIVES_WEEKLY,
    "creative_spend_ranking": advertising.CREATIVE_SPEND_RANKING,
    "creative_spend_audit": advertising.CREATIVE_SPEND_AUDIT,
    "ad_lifetime": advertising.AD_LIFETIME,
    "ad_fatigue": advertising.AD_FATIGUE,
    "ad_attribution_gap": advertising.AD_ATTRIBUTION_GAP,
    "ad_action_totals": advertising.AD_ACTION_TOTALS,
    "campaign_budget_pacing": advertising.CAMPAIGN_BUDGET_PACING,
    "sponsored_ads_performance": advertising.SPONSORED_ADS_PERFORMANCE,
    "ad_copy_lineage": advertising.AD_COPY_LINEAGE,
    "creative_families": advertising.CREATIVE_FAMILIES,
    "halo_pairs": halo.HALO_PAIRS,
    "halo_lag_scan": halo.HALO_LAG_SCAN,
    "halo_by_campaign": halo.HALO_BY_CAMPAIGN,
    "halo_by_product": halo.HALO_BY_PRODUCT,
    "halo_rolling": halo.HALO_ROLLING,
    "halo_adstock_fit": halo.HALO_ADSTOCK_FIT,
}

# These jobs use a different code path when the smaller join side is too large to broadcast.
SALTED_JOBS = (
    "creative_performance",
    "creative_spend_audit",
    "ad_copy_lineage",
    "creative_families",
    "products_bought_together",
    "order_margin",
    "halo_by_product",
    "order_status_history",
    "stream_refund_order_match",
)


def assert_job_matches_sql(spark, source_dir: str, job: str) -> int:
    try:
        return assert_matches_sql(
            JOBS[job](spark, source_dir).drop("calculated_at"),
            source_dir,
            REFERENCE_SQL[job],
        )
    except Exception as error:
        error.add_note(f"on the tables in {source_dir}")
        raise


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_sql_on_edge_case_sparse_and_empty_tables(
    spark, awkward, sparse, empty, job
):
    source_dirs = [awkward, sparse, empty]
    edge_case_row_count, *_ = map_concurrently(
        spark,
        lambda source_dir: assert_job_matches_sql(spark, source_dir, job),
        source_dirs,
    )
    assert edge_case_row_count > 0


@pytest.mark.parametrize("job", MODELS)
def test_model_matches_sql_on_two_years_of_shop_data(spark, shop, job):
    assert assert_job_matches_sql(spark, shop, job) > 0


@pytest.mark.parametrize("job", SALTED_JOBS)
def test_job_matches_sql_with_broadcast_disabled(
    spark, awkward, no_broadcast, tiny_slices, job
):
    assert_job_matches_sql(spark, awkward, job)
