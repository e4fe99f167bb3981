"""Expected results of the incremental jobs, as DuckDB SQL over the full dataset."""

from tillbook.functions.plain_sql import newest
from tillbook.marts.plain_sql import daily_pnl_sql
from tillbook.staging.plain_sql import STAGING_CTES, build_staging_ctes

SYNCED_CTES = f"""{STAGING_CTES},
    {build_staging_ctes("now", "synced_orders", "raw_refunds", "raw_market_shipments", "raw_insights")}"""

ORDERS_SYNC_MERGE = f"""WITH {SYNCED_CTES}
    SELECT order_id, source_row_id, order_date, status, gross_revenue, discounts, updated_at,
        is_valid
    FROM now_all_orders"""

MARKETPLACE_SYNC_MERGE = f"""WITH {STAGING_CTES}
    SELECT source_row_id, order_id, order_date, sku, quantity, gross_revenue, discounts, synced_at
    FROM clean_shipments"""

INSIGHTS_RESTATEMENT_MERGE = f"""WITH {STAGING_CTES}
    SELECT ad_id, insight_date, campaign_id, spend, impressions, clicks, conversions,
        conversion_value, synced_at
    FROM clean_insights"""

ORDER_STATUS_HISTORY = f"""WITH {STAGING_CTES},
    changes AS (
        SELECT id AS order_id, updated_at AS valid_from, financial_status AS status,
            cancelled_at IS NOT NULL AS is_cancelled
        FROM {newest("order_versions", "id, updated_at")}
        WHERE id IS NOT NULL AND updated_at IS NOT NULL
        WINDOW in_time AS (PARTITION BY id ORDER BY updated_at)
        QUALIFY status IS DISTINCT FROM lag(status) OVER in_time
            OR is_cancelled IS DISTINCT FROM lag(is_cancelled) OVER in_time)
    SELECT order_id, valid_from,
        lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to,
        status, is_cancelled
    FROM changes"""

DAILY_PNL_INCREMENTAL_REFRESH = f"WITH {SYNCED_CTES} {daily_pnl_sql('now')}"
