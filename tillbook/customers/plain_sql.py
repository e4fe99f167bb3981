"""DuckDB SQL implementations of the customer reports."""

from tillbook.functions.plain_sql import elements, json_field, month, ratio
from tillbook.staging.plain_sql import AS_OF_CTES, STAGING_CTES

DISCOUNT_CODE_PERFORMANCE = f"""WITH {STAGING_CTES},
    coded AS (
        SELECT *, list_distinct([
            nullif(upper(trim({json_field("code")}, ' ')), '')
            FOR element IN {elements("discount_codes")}]) AS codes
        FROM stg_orders)
    SELECT *, {ratio("gross_revenue - discounts", "orders")} AS aov FROM (
        SELECT code, count(*) AS orders, count(DISTINCT customer_id) AS customers,
            sum(gross_revenue) AS gross_revenue, sum(discounts) AS discounts
        FROM (SELECT *, unnest(if(len(codes) > 0, codes, [NULL])) AS code FROM coded)
        GROUP BY ALL)"""

CUSTOMER_COHORT_PAYBACK = f"""WITH {STAGING_CTES},
    placed AS (
        SELECT customer_id, gross_revenue - discounts AS paid, {month("order_date")} AS month,
            min(month) OVER (PARTITION BY customer_id) AS cohort_month
        FROM stg_orders WHERE order_date IS NOT NULL AND customer_id IS NOT NULL),
    sizes AS (
        SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY 1),
    costs AS (
        SELECT {month("insight_date")} AS cohort_month, sum(spend) AS spend
        FROM stg_insights GROUP BY ALL),
    cohorts AS (
        SELECT cohort_month, datediff('month', cohort_month, month)::INTEGER AS months_since,
            count(DISTINCT customer_id) AS active_customers, sum(paid) AS net_revenue
        FROM placed GROUP BY ALL)
    SELECT cohort_month, months_since, cohort_size, active_customers, net_revenue,
        sum(net_revenue) OVER (PARTITION BY cohort_month ORDER BY months_since)
            AS cumulative_revenue,
        {ratio("coalesce(spend, 0)", "cohort_size")} AS acquisition_cost,
        if(spend > 0, cumulative_revenue / spend, NULL) AS payback
    FROM cohorts JOIN sizes USING (cohort_month) LEFT JOIN costs USING (cohort_month)"""

EXACT_DISTINCT_BUYERS = f"""WITH {STAGING_CTES},
    bought AS (FROM stg_orders WHERE order_date IS NOT NULL AND customer_id IS NOT NULL)
    SELECT date, count_if(order_date = date) AS orders,
        count(DISTINCT customer_id) FILTER (WHERE order_date = date) AS buyers_1d,
        count(DISTINCT customer_id) FILTER (WHERE order_date > date - 30) AS buyers_30d,
        count(DISTINCT customer_id) AS buyers_365d
    FROM (SELECT DISTINCT order_date AS date FROM bought)
    JOIN bought ON order_date BETWEEN date - 364 AND date
    GROUP BY date"""

_CUSTOMER_ORDER_CTES = f"""{AS_OF_CTES},
    placed AS (FROM known_orders WHERE customer_id IS NOT NULL AND order_date <= '2026-01-01')"""

CUSTOMER_SEGMENTS = f"""WITH {_CUSTOMER_ORDER_CTES}
    SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
        count(*) AS orders, sum(gross_revenue - discounts) AS net_revenue,
        (DATE '2026-01-01' - last_order)::INTEGER AS days_silent,
        (last_order - first_order) / nullif(count(DISTINCT order_date) - 1, 0) AS usual_gap_days,
        CASE WHEN days_silent > 365 THEN 'lost'
            WHEN first_order = last_order THEN if(days_silent <= 90, 'new', 'one_off')
            ELSE if(days_silent > 2 * usual_gap_days, 'slipping', 'regular') END AS segment
    FROM placed GROUP BY customer_id"""

FIRST_PRODUCT_RETENTION = f"""WITH {_CUSTOMER_ORDER_CTES},
    visits AS (
        SELECT customer_id, list_sort(list(DISTINCT order_date)) AS days FROM placed GROUP BY 1),
    firsts AS (
        SELECT DISTINCT customer_id, sku, days[2] - days[1] AS wait
        FROM placed JOIN visits USING (customer_id) JOIN known_line_items USING (order_id)
        WHERE placed.order_date = days[1] AND days[1] + 90 <= '2026-01-01')
    SELECT sku, count(*) AS new_customers, count(*) FILTER (WHERE wait <= 90) AS retained,
        retained / new_customers AS retention,
        avg(wait) FILTER (WHERE wait <= 90) AS mean_days_to_return
    FROM firsts GROUP BY sku"""
