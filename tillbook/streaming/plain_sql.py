"""DuckDB reference queries that compute each stream's expected output over the full dataset."""

from tillbook.functions.plain_sql import amount, ratio, time
from tillbook.incremental.plain_sql import SYNCED_CTES
from tillbook.staging.plain_sql import STAGING_CTES

PAID_REVENUE = f"""WITH {SYNCED_CTES}
    SELECT order_date, count(*) AS orders, sum(gross_revenue) AS gross_revenue,
        sum(discounts) AS discounts
    FROM now_orders GROUP BY ALL"""

MARKETPLACE_HOURLY = f"""
    SELECT date_trunc('hour', {time("purchase_date")}) AS hour_start, count(*) AS lines,
        sum({amount("item_price")}) AS gross_revenue,
        sum({amount("item_promotion_discount")}) AS discounts
    FROM (SELECT DISTINCT * EXCLUDE (_airbyte_extracted_at) FROM raw_market_shipments)
    WHERE amazon_order_id IS NOT NULL AND hour_start IS NOT NULL
    GROUP BY ALL"""

AD_TOTALS = f"""WITH {STAGING_CTES}
    SELECT *, {ratio("revenue", "spend")} AS roas FROM (
        SELECT ad_id, count(*) AS days, sum(spend) AS spend,
            sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
            sum(conversions) AS conversions, sum(conversion_value) AS revenue,
            min(insight_date) AS first_active, max(insight_date) AS last_active
        FROM clean_insights GROUP BY ALL)"""

REFUND_MATCHES = """
    SELECT refund.id AS refund_id, order_id, refund.created_at AS refunded_at,
        sale.created_at AS ordered_at,
        (epoch_us(refunded_at) - epoch_us(ordered_at)) // 1000000 AS delay_seconds
    FROM (SELECT DISTINCT id, order_id, created_at FROM raw_refunds) AS refund
    LEFT JOIN (SELECT DISTINCT id, created_at FROM raw_orders) AS sale
        ON sale.id = order_id
        AND refund.created_at BETWEEN sale.created_at AND sale.created_at + INTERVAL 720 HOUR
    WHERE refund.id IS NOT NULL AND order_id IS NOT NULL AND refund.created_at IS NOT NULL"""

WASTED_SPEND_ALERTS = f"""WITH {STAGING_CTES}
    SELECT ad_id, min(insight_date) AS first_day, max(insight_date) AS last_day,
        count(*)::INTEGER AS days, sum(spend) AS spend
    FROM (
        SELECT *,
            insight_date - (rank() OVER (PARTITION BY ad_id ORDER BY insight_date))::INTEGER AS run
        FROM clean_insights WHERE spend > 0 AND conversions <= 0)
    GROUP BY ad_id, run HAVING count(*) >= 5"""
