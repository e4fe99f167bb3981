"""DuckDB SQL equivalents of the product reports."""

from tillbook.functions.plain_sql import (
    decimal,
    elements,
    json_field,
    integer,
    month,
    ratio,
)
from tillbook.staging.plain_sql import STAGING_CTES

PRODUCT_MARGIN_MONTHLY = f"""WITH {STAGING_CTES}
    SELECT *, list_revenue - cogs AS margin,
        list_revenue / nullif(sum(list_revenue) OVER (PARTITION BY month), 0) AS revenue_share
    FROM (
        SELECT {month("order_date")} AS month, product_name AS product, count(*) AS lines,
            coalesce(sum(quantity), 0)::BIGINT AS units,
            coalesce(sum(quantity * unit_price::DECIMAL(28,4)), 0) AS list_revenue,
            coalesce(sum(line_cogs), 0)::BIGINT AS cogs
        FROM stg_line_items GROUP BY ALL)"""

UNMAPPED_SKUS = f"""WITH {STAGING_CTES}
    SELECT *,
        (SELECT min(sku) FROM sku_costs WHERE lower(trim(sku, ' ')) = lower(trim(sold.sku, ' ')))
            AS suggested_sku
    FROM (
        SELECT platform, sku, count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS units,
            min(order_date) AS first_sold, max(order_date) AS last_sold
        FROM sold_lines ANTI JOIN sku_costs USING (sku) GROUP BY ALL) AS sold"""

PRODUCT_RETURN_RATES = f"""WITH {STAGING_CTES},
    sold AS (
        SELECT id AS order_id, {integer(json_field("id"), "BIGINT")} AS line_id, {json_field("sku")} AS sku,
            {integer(json_field("quantity"))} AS quantity, place
        FROM new_orders, unnest({elements("line_items")}) WITH ORDINALITY AS list(element, place)
        WHERE financial_status IN ('paid', 'partially_refunded', 'refunded')),
    returned AS (
        SELECT order_id, {integer(json_field("line_item_id"), "BIGINT")} AS line_id,
            {integer(json_field("quantity"))} AS units, {decimal(json_field("subtotal"))} AS amount
        FROM new_refunds, unnest({elements("refund_line_items")}) AS list(element)),
    firsts AS (FROM sold QUALIFY place = min(place) OVER (PARTITION BY order_id, line_id))
    SELECT sku, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
        coalesce(sum(units), 0)::BIGINT AS units_returned,
        coalesce(sum(amount), 0) AS refund_amount,
        if(units_sold > 0, units_returned / units_sold, NULL) AS return_rate
    FROM (
        SELECT sku, quantity FROM sold
        UNION ALL BY NAME
        SELECT sku, units, amount FROM returned JOIN firsts USING (order_id, line_id))
    GROUP BY sku"""

PRODUCTS_BOUGHT_TOGETHER = f"""WITH {STAGING_CTES},
    members AS (
        SELECT *, count(*) OVER (PARTITION BY sku) AS holding
        FROM (SELECT DISTINCT order_id, sku FROM stg_line_items)
        WHERE order_id IS NOT NULL AND sku <> '')
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets, a.holding AS baskets_a,
        b.holding AS baskets_b,
        count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.holding * b.holding) AS lift
    FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.sku < b.sku
    GROUP BY 1, 2, 4, 5 HAVING count(*) >= 5"""

KIT_COMPONENT_DEMAND = f"""WITH RECURSIVE {STAGING_CTES},
    parts AS (
        SELECT listed.sku AS kit, entry.sku AS part, entry.quantity AS units
        FROM sku_costs AS listed, unnest(components) AS list(entry)
        WHERE entry.sku IS NOT NULL AND entry.quantity IS NOT NULL),
    reach AS (
        SELECT kit, part FROM parts
        UNION SELECT reach.kit, parts.part FROM reach JOIN parts ON reach.part = parts.kit),
    kits AS (
        SELECT sku FROM sku_costs
        WHERE len(components) > 0 AND sku NOT IN (SELECT kit FROM reach WHERE kit = part)),
    unpacked(month, sku, quantity, inside) AS (
        SELECT {month("order_date")}, sku, quantity::BIGINT, false FROM sold_lines
        WHERE order_date IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL
        UNION ALL
        SELECT month, part, quantity * units, true
        FROM unpacked JOIN kits USING (sku) JOIN parts ON kit = sku)
    SELECT month, sku, sum(if(inside, 0, quantity))::BIGINT AS direct_units,
        sum(if(inside, quantity, 0))::BIGINT AS kit_units,
        sum(quantity * coalesce(unit_cost, 0))::BIGINT AS cost
    FROM unpacked ANTI JOIN kits USING (sku) LEFT JOIN sku_costs USING (sku)
    GROUP BY ALL"""

DAILY_PRODUCT_UNITS = f"""WITH {STAGING_CTES}
    SELECT product_name AS product, order_date AS date, coalesce(sum(quantity), 0) AS units
    FROM stg_line_items WHERE product_name IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""

REVENUE_BRIDGE_MONTHLY = f"""WITH {STAGING_CTES},
    sold AS (
        SELECT [sku] AS sku, {month("order_date")} AS month, sum(quantity)::INTEGER AS units,
            sum(quantity * unit_price::DECIMAL(24,4))::DECIMAL(24,4) AS amount
        FROM stg_line_items
        WHERE order_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
        GROUP BY ALL),
    earlier AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM sold),
    compared AS (
        SELECT month, coalesce(earlier.amount, 0) AS old, coalesce(sold.amount, 0) AS new,
            CASE WHEN earlier.units > 0 AND sold.units > 0 THEN 'kept'
                WHEN earlier.units > 0 THEN 'dropped' ELSE 'new' END AS kind,
            {ratio("earlier.amount * (sold.units - earlier.units)", "earlier.units")} AS volume
        FROM sold FULL JOIN earlier USING (sku, month))
    SELECT month, sum(old) AS previous_revenue,
        sum(if(kind = 'kept', volume, 0))::DECIMAL(28,4) AS volume_effect,
        sum(if(kind = 'kept', new - old - volume, 0)) AS price_effect,
        sum(if(kind = 'new', new - old, 0)) AS new_skus,
        sum(if(kind = 'dropped', new - old, 0)) AS dropped_skus, sum(new) AS list_revenue
    FROM compared WHERE month <= (SELECT max(month) FROM sold) GROUP BY ALL"""
