"""The data marts in plain DuckDB SQL. `MARTS` exposes them as CTEs for other packages' queries."""

from tillbook.functions.plain_sql import json_or_null, json_field, month, ratio
from tillbook.staging.plain_sql import STAGING_CTES

AD_CREATIVE_ID = json_field("id", json_or_null("creative", "OBJECT"))

# Aggregates over (`spend`, `revenue`) pairs, and the condition under which they are defined.
REGRESSION_AGGREGATES = """count(*) AS pairs, corr(spend, revenue) AS correlation,
    regr_slope(revenue, spend) AS dollar_impact"""
HAS_NONZERO_VARIANCE = "min(spend) < max(spend) AND min(revenue) < max(revenue)"
CORRELATION_STRENGTH = """CASE WHEN abs(correlation) >= 0.7 THEN 'strong'
    WHEN abs(correlation) >= 0.4 THEN 'moderate' ELSE 'weak' END"""


def daily_pnl_sql(prefix: str, tax_percent: int = 16) -> str:
    """Build the daily P&L query over the CTEs from `build_staging_ctes` with the given prefix."""

    def storefront_total_sql(measure: str, table: str, date_col: str) -> str:
        return f"""coalesce((SELECT sum({measure}) FROM {prefix}_{table}
            WHERE {date_col} = days.date AND days.platform = 'shopify'), 0)"""

    return f"""
        SELECT date, platform, gross_revenue, discounts, returns,
            gross_revenue - discounts - returns AS net_revenue,
            {ratio("100 * net_revenue", str(100 + tax_percent))} AS revenue_ex_iva,
            {ratio(f"{tax_percent} * net_revenue", str(100 + tax_percent))} AS iva_collected,
            orders, cogs, meta_ad_spend
        FROM (
            SELECT *, {storefront_total_sql("refund_amount", "refunds", "refund_date")} AS returns,
                {storefront_total_sql("line_cogs", "line_items", "order_date")}::BIGINT AS cogs,
                {storefront_total_sql("spend", "insights", "insight_date")} AS meta_ad_spend
            FROM (
                SELECT order_date AS date, platform, sum(gross_revenue) AS gross_revenue,
                    sum(discounts) AS discounts, count(*) AS orders
                FROM (
                    SELECT order_date, platform, gross_revenue, discounts FROM {prefix}_orders
                    UNION ALL
                    SELECT order_date, platform, gross_revenue, discounts FROM {prefix}_shipments)
                GROUP BY ALL) AS days)"""


def monthly_pnl_sql(daily_table: str) -> str:
    """Build the query that rolls up a daily P&L table by month."""
    return f"""
        SELECT * REPLACE (orders::BIGINT AS orders, cogs::BIGINT AS cogs),
            {ratio("net_revenue", "orders")} AS aov
        FROM (
            SELECT {month("date")} AS month, platform, sum(COLUMNS(* EXCLUDE (date, platform)))
            FROM (SELECT * REPLACE (unnest([platform, 'all_platforms']) AS platform) FROM {daily_table})
            GROUP BY ALL)"""


def halo_pairs(lags: str, spend_table: str = "daily_spend") -> str:
    """Build a subquery joining days with positive spend to revenue at each lag in a SQL list."""
    return f"""(
        SELECT days.*, lag_days::INTEGER AS lag_days, revenue
        FROM {spend_table} AS days, unnest({lags}) AS lags(lag_days), daily_revenue
        WHERE spend > 0 AND daily_revenue.date = days.date + lag_days::INTEGER)"""


MARTS = f"""{STAGING_CTES},
    daily_pnl AS ({daily_pnl_sql("stg")}),
    monthly_pnl AS ({monthly_pnl_sql("daily_pnl")}),
    ad_lifetimes AS (
        SELECT ad_id, sum(spend) AS spend, sum(impressions)::BIGINT AS impressions,
            sum(clicks)::BIGINT AS clicks, sum(conversions) AS conversions,
            sum(conversion_value) AS revenue, min(insight_date) AS first_active,
            max(insight_date) AS last_active
        FROM stg_insights GROUP BY ALL),
    ad_creatives AS (SELECT id AS ad_id, {AD_CREATIVE_ID} AS creative_id FROM raw_ads),
    creative_performance AS (
        SELECT id AS creative_id, name AS creative_name, thumbnail_url,
            object_type AS creative_type, coalesce(spend, 0) AS spend,
            coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
            coalesce(conversions, 0) AS conversions, coalesce(revenue, 0) AS revenue,
            {ratio("revenue", "spend")} AS roas, {ratio("spend", "conversions")} AS cpa,
            {ratio("100 * clicks", "impressions")} AS ctr, first_active, last_active,
            if(last_active >= DATE '2026-01-01' - 7, 'active', 'inactive') AS status
        FROM raw_creatives
        LEFT JOIN ad_creatives ON id = creative_id
        LEFT JOIN ad_lifetimes USING (ad_id)
        WHERE id IS NOT NULL),
    daily_spend AS (
        SELECT insight_date AS date, sum(spend) AS spend FROM stg_insights
        WHERE insight_date IS NOT NULL GROUP BY ALL),
    daily_revenue AS (
        SELECT order_date AS date, sum(gross_revenue) AS revenue FROM stg_shipments
        WHERE order_date IS NOT NULL GROUP BY ALL),
    halo_pairs AS {halo_pairs("[3, 5, 7]")},
    halo_correlations AS (
        SELECT 'meta_ads' AS source_channel, 'amazon' AS target_channel, lag_days,
            round(correlation::DECIMAL(38,12), 2) AS correlation,
            round(dollar_impact::DECIMAL(38,12), 2) AS dollar_impact, {CORRELATION_STRENGTH} AS strength
        FROM (SELECT lag_days, {REGRESSION_AGGREGATES} FROM halo_pairs GROUP BY ALL HAVING {HAS_NONZERO_VARIANCE}))"""

DAILY_PNL = f"WITH {MARTS} SELECT * FROM daily_pnl"
MONTHLY_PNL = f"WITH {MARTS} SELECT * FROM monthly_pnl"
CREATIVE_PERFORMANCE = f"WITH {MARTS} SELECT * FROM creative_performance"
HALO_CORRELATIONS_WITHOUT_TIME = f"WITH {MARTS} SELECT * FROM halo_correlations"
