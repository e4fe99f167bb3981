"""The staging views in plain DuckDB SQL. Other packages' queries reuse them via `STAGING_CTES`."""

from tillbook.functions.plain_sql import (
    amount,
    business_date,
    decimal,
    json_or_null,
    elements,
    json_field,
    integer,
    newest,
    time,
)

ORDER_BY_UPDATED_AT = "updated_at DESC NULLS LAST,"
SHIPPING_AMOUNT = json_field(
    "shop_money.amount", json_or_null("total_shipping_price_set", "OBJECT")
)
SYNC_KEY = "'amazon:' || amazon_order_id || ':' || coalesce(amazon_order_item_id, '')"


def _sum_purchases(column: str) -> str:
    return f"""coalesce((
        SELECT sum({decimal(json_field("value"))}) FROM unnest({elements(column)}) AS list(element)
        WHERE {json_field("action_type")} = 'purchase'), 0)"""


def build_staging_ctes(
    prefix: str, orders: str, refunds: str, shipments: str, insights: str
) -> str:
    """Build the staging CTEs (`<prefix>_orders` and so on) over the given raw relations."""
    return f"""
    {prefix}_all_orders AS (
        SELECT id AS order_id, order_number, {business_date("created_at")} AS order_date,
            financial_status AS status, {amount("total_discounts")} AS discounts,
            {amount(SHIPPING_AMOUNT)} AS shipping,
            {amount("subtotal_price")} + discounts + shipping AS gross_revenue,
            'shopify' AS platform, 'shopify:' || id AS source_row_id,
            coalesce(cancelled_at IS NULL AND status IN ('paid', 'partially_refunded'), false)
                AS is_valid,
            customer_id, updated_at, line_items, discount_codes, landing_site,
            _airbyte_extracted_at AS synced_at
        FROM {orders}),
    {prefix}_orders AS (FROM {prefix}_all_orders WHERE is_valid),
    {prefix}_line_items AS (
        SELECT line.*, product_name, coalesce(unit_cost, 0) AS cost_per_unit,
            quantity::BIGINT * cost_per_unit AS line_cogs
        FROM (
            SELECT order_id, order_date, {json_field("title")} AS product_title, {json_field("sku")} AS sku,
                {integer(json_field("quantity"))} AS quantity, {decimal(json_field("price"))} AS unit_price,
                platform
            FROM (SELECT *, unnest({elements("line_items")}) AS element FROM {prefix}_orders)
        ) AS line LEFT JOIN sku_costs USING (sku)),
    {prefix}_refunds AS (
        SELECT id AS refund_id, order_id, {business_date("created_at")} AS refund_date,
            sum({decimal(json_field("subtotal"))}) AS refund_amount,
            sum({decimal(json_field("total_tax"))}) AS refund_tax,
            sum({integer(json_field("quantity"))})::BIGINT AS units_refunded, 'shopify' AS platform
        FROM (SELECT *, unnest({elements("refund_line_items")}) AS element FROM {refunds})
        GROUP BY ALL),
    {prefix}_shipments AS (
        SELECT amazon_order_id AS order_id, {business_date(time("purchase_date"))} AS order_date,
            'Shipped' AS status, {amount("item_price")} AS gross_revenue,
            {amount("item_promotion_discount")} AS discounts, 'amazon' AS platform,
            {SYNC_KEY} AS source_row_id, sku, {integer("quantity_shipped")} AS quantity,
            _airbyte_extracted_at AS synced_at
        FROM {shipments} WHERE amazon_order_id IS NOT NULL),
    {prefix}_insights AS (
        SELECT ad_id, {time("date_start")}::DATE AS insight_date, {amount("spend")} AS spend,
            coalesce({integer("impressions")}, 0) AS impressions,
            coalesce({integer("clicks")}, 0) AS clicks, coalesce({integer("reach")}, 0) AS reach,
            {amount("cpm")} AS cpm, {amount("cpc")} AS cpc, {amount("ctr")} AS ctr,
            {_sum_purchases("actions")} AS conversions,
            {_sum_purchases("action_values")} AS conversion_value,
            campaign_id, _airbyte_extracted_at AS synced_at
        FROM {insights} AS metrics WHERE metrics.spend IS NOT NULL)"""


# `stg_*` keeps every ingested row; `clean_*` is deduplicated to the latest row per key.
STAGING_CTES = f"""
    order_versions AS (FROM raw_orders UNION ALL FROM raw_order_updates),
    synced_orders AS (FROM {newest("order_versions", "id", ORDER_BY_UPDATED_AT)} WHERE id IS NOT NULL),
    new_orders AS (FROM {newest("raw_orders", "id", ORDER_BY_UPDATED_AT)} WHERE id IS NOT NULL),
    new_refunds AS (FROM {newest("raw_refunds", "id")} WHERE id IS NOT NULL),
    new_shipments AS {newest("raw_market_shipments", SYNC_KEY)},
    new_insights AS (
        FROM {newest("raw_insights", "ad_id, " + time("date_start") + "::DATE")}
        WHERE ad_id IS NOT NULL AND {time("date_start")} IS NOT NULL),
    {build_staging_ctes("stg", "raw_orders", "raw_refunds", "raw_market_shipments", "raw_insights")},
    {build_staging_ctes("clean", "new_orders", "new_refunds", "new_shipments", "new_insights")},
    sales AS (
        SELECT platform, order_date, gross_revenue, discounts, synced_at FROM stg_orders
        UNION ALL
        SELECT platform, order_date, gross_revenue, discounts, synced_at FROM stg_shipments),
    sold_lines AS (
        SELECT platform, order_date, sku, quantity FROM stg_line_items
        UNION ALL SELECT platform, order_date, sku, quantity FROM stg_shipments),
    settlements AS (
        SELECT settlement_id, order_id, {business_date(time("posted_date"))} AS posted,
            transaction_type, amount_type, {amount("amount")} AS amount
        FROM raw_settlements),
    sponsored_rows AS (SELECT *, {time("report_date")}::DATE AS date FROM raw_sponsored_reports),
    sponsored_days AS (
        SELECT campaign_id, ad_product, date, coalesce({integer("impressions")}, 0) AS impressions,
            coalesce({integer("clicks")}, 0) AS clicks, {amount("cost")} AS cost,
            {amount("attributed_sales")} AS attributed_sales
        FROM {newest("sponsored_rows", "campaign_id, ad_product, date")}
        WHERE campaign_id IS NOT NULL AND ad_product IS NOT NULL AND date IS NOT NULL)"""

_DELIVERED_ORDERS = """(
    FROM raw_orders UNION ALL
    FROM raw_order_updates WHERE _airbyte_extracted_at < TIMESTAMP '2026-01-02 06:00:00')"""

# `known_*` is a snapshot of the orders as of the end of business day 2026-01-01.
AS_OF_CTES = f"""{STAGING_CTES},
    known_versions AS (FROM {newest(_DELIVERED_ORDERS, "id", ORDER_BY_UPDATED_AT)} WHERE id IS NOT NULL),
    {build_staging_ctes("known", "known_versions", "new_refunds", "new_shipments", "new_insights")}"""

STG_ORDERS = f"""WITH {STAGING_CTES}
    SELECT order_id, order_number, order_date, status, gross_revenue, discounts, shipping,
        platform, source_row_id
    FROM stg_orders"""

STG_LINE_ITEMS = f"""WITH {STAGING_CTES}
    SELECT order_id, order_date, product_title, sku, quantity, unit_price, cost_per_unit,
        line_cogs, platform
    FROM stg_line_items"""

STG_REFUNDS = f"WITH {STAGING_CTES} SELECT * FROM stg_refunds"

STG_MARKETPLACE_ORDERS = f"""WITH {STAGING_CTES}
    SELECT * EXCLUDE (sku, quantity, synced_at) FROM stg_shipments"""

STG_CREATIVES = """
    SELECT id AS creative_id, name AS creative_name, thumbnail_url, object_type AS creative_type,
        body AS creative_body, title AS creative_title, call_to_action_type AS cta_type,
        _airbyte_extracted_at AS synced_at
    FROM raw_creatives"""

STG_INSIGHTS = (
    f"WITH {STAGING_CTES} SELECT * EXCLUDE (campaign_id, synced_at) FROM stg_insights"
)
