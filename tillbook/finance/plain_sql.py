"""DuckDB SQL implementations of the finance reports."""

from tillbook.functions.plain_sql import (
    decimal,
    elements,
    json_field,
    integer,
    month,
    ratio,
)
from tillbook.marts.plain_sql import MARTS, daily_pnl_sql, monthly_pnl_sql
from tillbook.staging.plain_sql import AS_OF_CTES

PNL_LEAKAGE_AUDIT = f"""WITH {MARTS},
    entries(measure, date, amount) AS (
        SELECT 'returns', refund_date, refund_amount FROM stg_refunds
        UNION ALL SELECT 'cogs', order_date, line_cogs FROM stg_line_items
        UNION ALL SELECT 'meta_ad_spend', insight_date, spend FROM stg_insights)
    SELECT measure, date, count(*) AS lost_rows, coalesce(sum(amount), 0) AS lost_amount
    FROM entries ANTI JOIN stg_orders ON date = order_date
    GROUP BY ALL"""

MONTH_CLOSE_LATE_REVENUE = f"""WITH {MARTS}
    SELECT month, platform, count_if(NOT late)::BIGINT AS rows_at_close,
        sum(if(late, 0, gross_revenue)) AS gross_at_close, count_if(late)::BIGINT AS late_rows,
        sum(if(late, gross_revenue, 0)) AS late_gross, max(synced_at) AS last_extracted_at
    FROM (
        SELECT *, {month("order_date")} AS month,
            synced_at >= month + INTERVAL 1 MONTH + INTERVAL 3 DAY AS late
        FROM sales WHERE order_date IS NOT NULL)
    GROUP BY ALL"""

PNL_DUPLICATE_IMPACT = f"""WITH {MARTS}, clean_days AS ({daily_pnl_sql("clean")})
    SELECT coalesce(raw.month, clean.month) AS month,
        coalesce(raw.platform, clean.platform) AS platform,
        coalesce(raw.net_revenue, 0) AS net_revenue,
        coalesce(clean.net_revenue, 0) AS clean_net_revenue,
        coalesce(raw.orders, 0) AS orders, coalesce(clean.orders, 0) AS clean_orders,
        coalesce(raw.meta_ad_spend, 0) AS meta_ad_spend,
        coalesce(clean.meta_ad_spend, 0) AS clean_ad_spend
    FROM monthly_pnl AS raw FULL JOIN ({monthly_pnl_sql("clean_days")}) AS clean
        ON raw.month IS NOT DISTINCT FROM clean.month AND raw.platform = clean.platform"""

ORDER_TOTAL_RECONCILIATION = f"""WITH {MARTS}
    SELECT *, header_total - lines_total AS difference FROM (
        SELECT order_id, order_date, gross_revenue - shipping AS header_total,
            coalesce(len({elements("line_items")}), 0)::INTEGER AS line_count,
            coalesce((
                SELECT sum({integer(json_field("quantity"))} * {decimal(json_field("price"))}::DECIMAL(28,4))
                FROM unnest({elements("line_items")}) AS list(element)), 0) AS lines_total
        FROM stg_orders)
    WHERE abs(difference) > 0.01"""

ORDER_MARGIN = f"""WITH {MARTS}
    SELECT *, (net_revenue - refunds) / 1.16 - cogs - ad_spend AS margin FROM (
        SELECT order_id, order_date, gross_revenue - discounts AS net_revenue,
            (SELECT coalesce(sum(refund_amount), 0) FROM clean_refunds
                WHERE order_id = sale.order_id) AS refunds,
            (SELECT coalesce(sum(line_cogs), 0)::BIGINT FROM clean_line_items
                WHERE order_id = sale.order_id) AS cogs,
            coalesce(spend, 0) / count(*) OVER (PARTITION BY order_date) AS ad_spend
        FROM clean_orders AS sale LEFT JOIN daily_spend ON date = order_date)"""

CONTRIBUTION_MARGIN_MONTHLY = f"""WITH {MARTS},
    settled AS (
        SELECT {month("posted")} AS month, 'amazon' AS platform,
            sum(if(transaction_type = 'Refund' AND amount_type = 'ItemPrice', amount, 0)) AS back,
            -sum(if(amount_type IN ('ItemFees', 'OtherFees'), amount, 0)) AS charged
        FROM settlements GROUP BY ALL),
    goods AS (
        SELECT {month("order_date")} AS month, platform, sum(quantity::BIGINT * unit_cost) AS paid
        FROM stg_shipments JOIN sku_costs USING (sku) GROUP BY ALL),
    sponsored AS (
        SELECT {month("date")} AS month, 'amazon' AS platform, sum(cost) AS cost
        FROM sponsored_days GROUP BY ALL)
    SELECT *, {ratio("net_revenue", "1.16")} - cogs - fees - ad_spend AS margin FROM (
        SELECT month, platform, net_revenue + coalesce(back, 0) AS net_revenue,
            (cogs + coalesce(paid, 0))::BIGINT AS cogs, coalesce(charged, 0) AS fees,
            meta_ad_spend + coalesce(cost, 0) AS ad_spend
        FROM monthly_pnl
        LEFT JOIN settled USING (month, platform)
        LEFT JOIN goods USING (month, platform)
        LEFT JOIN sponsored USING (month, platform)
        WHERE month IS NOT NULL AND platform <> 'all_platforms')"""

REFUNDS_ON_EXCLUDED_ORDERS = f"""WITH {MARTS}
    SELECT {month("refund_date")} AS month,
        CASE WHEN order_id IN (SELECT order_id FROM stg_orders) THEN 'counted'
            WHEN order_id IN (SELECT id FROM raw_orders) THEN 'excluded'
            ELSE 'unknown' END AS order_class,
        count(*) AS refunds, count(DISTINCT order_id) AS orders,
        coalesce(sum(refund_amount), 0) AS refund_amount, coalesce(sum(refund_tax), 0) AS refund_tax
    FROM stg_refunds GROUP BY 1, 2"""

REFUND_RATE_BY_ORDER_MONTH = f"""WITH {MARTS}
    SELECT {month("order_date")} AS month, count(DISTINCT order_id) AS orders,
        count(DISTINCT order_id) FILTER (WHERE refunded) AS refunded_orders,
        refunded_orders / orders AS refund_rate,
        coalesce(sum(if(refund_date - order_date <= 7, refund_amount, 0)), 0) AS refunded_7d,
        coalesce(sum(if(refund_date - order_date <= 30, refund_amount, 0)), 0) AS refunded_30d,
        coalesce(sum(refund_amount), 0) AS refunded_total
    FROM clean_all_orders
    LEFT JOIN (SELECT DISTINCT order_id, true AS refunded FROM new_refunds) USING (order_id)
    LEFT JOIN clean_refunds USING (order_id)
    WHERE order_date IS NOT NULL AND status IN ('paid', 'partially_refunded', 'refunded')
    GROUP BY 1"""

MARKETPLACE_ORDER_TOTALS = f"""WITH {MARTS}
    SELECT order_id, min(order_date) AS order_date, reported_rows, count(*) AS lines,
        sum(gross_revenue) AS gross_revenue, sum(discounts) AS discounts,
        sum(gross_revenue - discounts) AS net_revenue
    FROM clean_shipments
    JOIN (SELECT order_id, count(*) AS reported_rows FROM stg_shipments GROUP BY 1) USING (order_id)
    GROUP BY ALL"""

SETTLEMENT_RECONCILIATION = f"""WITH {MARTS},
    shipped AS (
        SELECT order_id, sum(gross_revenue) AS shipped_amount FROM clean_shipments GROUP BY ALL),
    settled AS (
        SELECT order_id, sum(amount) AS settled_amount FROM settlements
        WHERE transaction_type = 'Order' AND amount_type = 'ItemPrice' AND order_id IS NOT NULL
        GROUP BY ALL),
    charged AS (
        SELECT order_id, -sum(amount) AS fees FROM settlements
        WHERE amount_type = 'ItemFees' GROUP BY ALL)
    SELECT order_id, shipped_amount, settled_amount,
        CASE WHEN settled_amount IS NULL THEN 'unsettled'
            WHEN shipped_amount IS NULL THEN 'unshipped'
            WHEN abs(shipped_amount - settled_amount) <= 0.01 THEN 'matched'
            ELSE 'differs' END AS outcome,
        coalesce(fees, 0) AS fees
    FROM shipped FULL JOIN settled USING (order_id) LEFT JOIN charged USING (order_id)"""

PNL_ROLLING_TRENDS = f"""WITH {MARTS},
    calendar AS (
        SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM daily_pnl),
    days AS (
        SELECT date, coalesce(sum(net_revenue), 0) AS net_revenue, coalesce(spend, 0) AS ad_spend
        FROM calendar LEFT JOIN daily_pnl USING (date) LEFT JOIN daily_spend USING (date)
        GROUP BY ALL)
    SELECT *, sum(net_revenue) OVER (ORDER BY date ROWS 6 PRECEDING) AS net_7d,
        sum(net_revenue) OVER (ORDER BY date ROWS 27 PRECEDING) AS net_28d,
        sum(ad_spend) OVER (ORDER BY date ROWS 27 PRECEDING) AS spend_28d,
        if(spend_28d > 0, net_28d / spend_28d, NULL) AS efficiency_28d
    FROM days"""

MONTHLY_GROWTH = f"""WITH {MARTS}
    SELECT this.month, this.platform, this.net_revenue,
        (this.net_revenue - before.net_revenue) / nullif(abs(before.net_revenue), 0) AS mom_growth,
        (this.net_revenue - year.net_revenue) / nullif(abs(year.net_revenue), 0) AS yoy_growth,
        sum(this.net_revenue)
            OVER (PARTITION BY this.platform, year(this.month) ORDER BY this.month)
            AS ytd_net_revenue,
        this.net_revenue / nullif(overall.net_revenue, 0) AS share
    FROM monthly_pnl AS this
    JOIN monthly_pnl AS overall ON overall.month = this.month AND overall.platform = 'all_platforms'
    LEFT JOIN monthly_pnl AS before
        ON before.platform = this.platform AND before.month = this.month - INTERVAL 1 MONTH
    LEFT JOIN monthly_pnl AS year
        ON year.platform = this.platform AND year.month = this.month - INTERVAL 12 MONTH"""

DAILY_REVENUE_ANOMALIES = f"""WITH {MARTS},
    history AS (
        SELECT today.date, today.platform, today.net_revenue,
            past.net_revenue::DECIMAL(34,6) AS earlier,
            median(earlier) OVER (PARTITION BY today.date, today.platform) AS middle
        FROM daily_pnl AS today JOIN daily_pnl AS past USING (platform)
        WHERE today.date - past.date IN (7, 14, 21, 28, 35, 42, 49, 56)),
    judged AS (
        SELECT date, platform, net_revenue, middle, median(abs(earlier - middle)) AS deviation
        FROM history GROUP BY ALL HAVING count(*) >= 4)
    SELECT date, platform, net_revenue, middle::DOUBLE AS expected, deviation::DOUBLE AS spread,
        (net_revenue::DECIMAL(34,6) - middle) / deviation AS score
    FROM judged WHERE deviation > 0 AND abs(net_revenue::DECIMAL(34,6) - middle) > 5 * deviation"""

SORTED_ORDER_VALUES = f"""WITH {MARTS}
    SELECT {month("order_date")} AS month, platform,
        list_sort(list(gross_revenue - discounts)) AS amounts
    FROM sales GROUP BY ALL"""

UNPAID_ORDER_AGING = f"""WITH {AS_OF_CTES}
    SELECT status,
        CASE WHEN age < 3 THEN 0 WHEN age < 8 THEN 3 WHEN age < 31 THEN 8 WHEN age < 91 THEN 31
            WHEN age >= 91 THEN 91 END AS from_age_days,
        count(*) AS orders, sum(gross_revenue - discounts) AS order_value
    FROM (SELECT *, DATE '2026-01-01' - order_date AS age FROM known_all_orders)
    WHERE status IN ('pending', 'authorized')
        AND order_id IN (SELECT id FROM known_versions WHERE cancelled_at IS NULL)
    GROUP BY ALL"""

SETTLEMENT_PAYOUTS = f"""WITH {MARTS}
    SELECT settlement_id, min(posted) AS first_posted, max(posted) AS last_posted,
        sum(amount) AS payout, sum(if(part = 1, amount, 0)) AS sales,
        sum(if(part = 2, amount, 0)) AS refunds, sum(if(part = 3, amount, 0)) AS promotions,
        sum(if(part = 4, amount, 0)) AS fees, sum(if(part = 5, amount, 0)) AS other
    FROM (
        SELECT *, CASE WHEN amount_type = 'ItemPrice' AND transaction_type = 'Order' THEN 1
            WHEN amount_type = 'ItemPrice' AND transaction_type = 'Refund' THEN 2
            WHEN amount_type = 'Promotion' THEN 3
            WHEN amount_type IN ('ItemFees', 'OtherFees') THEN 4 ELSE 5 END AS part
        FROM settlements)
    GROUP BY ALL"""

MARKETPLACE_PRODUCT_MARGIN = f"""WITH {MARTS},
    charged AS (
        SELECT order_id, -sum(amount) AS fee FROM settlements
        WHERE amount_type = 'ItemFees' GROUP BY ALL),
    lines AS (
        SELECT *, coalesce(
            abs(gross_revenue) / nullif(sum(abs(gross_revenue)) OVER whole, 0),
            1 / count(DISTINCT [sku]) OVER whole / count(*) OVER (PARTITION BY order_id, sku)
        ) AS share
        FROM clean_shipments WINDOW whole AS (PARTITION BY order_id))
    SELECT sku, coalesce(sum(quantity), 0)::BIGINT AS units,
        sum(gross_revenue - discounts) AS net_revenue,
        coalesce(sum(quantity::BIGINT * unit_cost), 0)::BIGINT AS cogs,
        coalesce(sum(fee * share), 0) AS fees, net_revenue / 1.16 - cogs - fees AS margin
    FROM lines LEFT JOIN charged USING (order_id) LEFT JOIN sku_costs USING (sku) GROUP BY sku"""
