"""DuckDB SQL equivalents of the halo breakdowns, and the input series for the fitted models."""

from tillbook.marts.plain_sql import (
    HAS_NONZERO_VARIANCE,
    REGRESSION_AGGREGATES,
    MARTS,
    CORRELATION_STRENGTH,
    halo_pairs,
)

HALO_PAIRS = f"""WITH {MARTS}
    SELECT lag_days, date, spend, date + lag_days AS sales_date, revenue,
        corr(spend, revenue) OVER (PARTITION BY lag_days) - (
            SELECT corr(spend, revenue) FROM halo_pairs
            WHERE lag_days = pair.lag_days AND date <> pair.date HAVING {HAS_NONZERO_VARIANCE}) AS influence
    FROM halo_pairs AS pair"""

HALO_LAG_SCAN = f"""WITH {MARTS},
    paired AS {halo_pairs("range(31)")},
    fits AS (SELECT lag_days, {REGRESSION_AGGREGATES} FROM paired GROUP BY ALL HAVING {HAS_NONZERO_VARIANCE})
    SELECT lag_days::INTEGER AS lag_days,
        (SELECT count(*) FROM paired WHERE lag_days = lags.lag_days) AS pairs,
        correlation, dollar_impact,
        correlation IS NOT NULL
            AND row_number() OVER (ORDER BY round(abs(correlation), 12) DESC, lag_days) = 1
            AS is_peak
    FROM range(31) AS lags(lag_days) LEFT JOIN fits USING (lag_days)"""

HALO_BY_CAMPAIGN = f"""WITH {MARTS},
    campaign_spend AS (
        SELECT campaign_id, insight_date AS date, sum(spend) AS spend
        FROM stg_insights WHERE campaign_id IS NOT NULL GROUP BY ALL)
    SELECT *, {CORRELATION_STRENGTH} AS strength FROM (
        SELECT campaign_id, lag_days, {REGRESSION_AGGREGATES} FROM {halo_pairs("[3, 5, 7]", "campaign_spend")}
        GROUP BY ALL HAVING pairs >= 10 AND {HAS_NONZERO_VARIANCE})"""

HALO_BY_PRODUCT = f"""WITH {MARTS},
    sold AS (SELECT sku, order_date, sum(gross_revenue) AS earned FROM stg_shipments GROUP BY ALL),
    paired AS (
        SELECT skus.sku, lag_days, spend, earned, coalesce(earned, 0) AS revenue
        FROM (SELECT DISTINCT sku FROM sold WHERE sku IS NOT NULL) AS skus
        CROSS JOIN halo_pairs
        LEFT JOIN sold ON sold.sku = skus.sku AND order_date = date + lag_days)
    SELECT sku, lag_days, pairs, selling_days, correlation, dollar_impact FROM (
        SELECT sku, lag_days, count(earned) AS selling_days, {REGRESSION_AGGREGATES} FROM paired
        GROUP BY ALL HAVING pairs >= 10 AND {HAS_NONZERO_VARIANCE})"""

HALO_ROLLING = f"""WITH {MARTS}
    SELECT lag_days, window_end, {REGRESSION_AGGREGATES}
    FROM (SELECT lag_days, date AS window_end FROM halo_pairs) JOIN halo_pairs USING (lag_days)
    WHERE date BETWEEN window_end - 89 AND window_end
    GROUP BY ALL HAVING pairs >= 30 AND {HAS_NONZERO_VARIANCE}"""

HALO_ADSTOCK_FIT = f"""WITH {MARTS},
    calendar AS (
        SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS today
        FROM daily_spend),
    carried AS (
        SELECT decay_percent, today, sum(spend * pow(decay_percent / 100, today - date)) AS spend
        FROM range(0, 100, 10) AS decays(decay_percent), calendar, daily_spend
        WHERE date <= today GROUP BY ALL)
    SELECT *,
        row_number() OVER (ORDER BY round(correlation, 12) DESC, decay_percent, lag_days) = 1
            AS is_best
    FROM (
        SELECT decay_percent::INTEGER AS decay_percent, lag_days, {REGRESSION_AGGREGATES}
        FROM carried, unnest([3, 5, 7]) AS lags(lag_days), daily_revenue
        WHERE date = today + lag_days GROUP BY ALL HAVING {HAS_NONZERO_VARIANCE})"""

DAILY_SERIES = f"""WITH {MARTS}
    SELECT date, spend::DOUBLE AS spend, revenue::DOUBLE AS revenue, sponsored::DOUBLE AS sponsored
    FROM daily_spend
    FULL JOIN daily_revenue USING (date)
    FULL JOIN (SELECT date, sum(cost) AS sponsored FROM sponsored_days GROUP BY ALL) USING (date)
    ORDER BY date"""
