"""DuckDB SQL equivalents of the build jobs' results."""

from tillbook.marts.plain_sql import MARTS, daily_pnl_sql, monthly_pnl_sql

_BUILD_CTES = f"""{MARTS},
    models(model, materialization, row_count) AS (VALUES
        ('stg_orders', 'view', (SELECT count(*) FROM stg_orders)),
        ('stg_line_items', 'view', (SELECT count(*) FROM stg_line_items)),
        ('stg_refunds', 'view', (SELECT count(*) FROM stg_refunds)),
        ('stg_marketplace_orders', 'view', (SELECT count(*) FROM stg_shipments)),
        ('stg_creatives', 'view', (SELECT count(*) FROM raw_creatives)),
        ('stg_insights', 'view', (SELECT count(*) FROM stg_insights)),
        ('daily_pnl', 'table', (SELECT count(*) FROM daily_pnl)),
        ('monthly_pnl', 'table', (SELECT count(*) FROM monthly_pnl)),
        ('creative_performance', 'table', (SELECT count(*) FROM creative_performance)),
        ('halo_correlations', 'table', (SELECT count(*) FROM halo_correlations))),
    tests(model, column_name, test, failures) AS (VALUES
        ('stg_orders', 'order_id', 'not_null', (SELECT count(*) - count(order_id) FROM stg_orders)),
        ('daily_pnl', 'date', 'not_null', (SELECT count(*) - count(date) FROM daily_pnl)),
        ('daily_pnl', 'platform', 'not_null', (SELECT count(*) - count(platform) FROM daily_pnl)),
        ('daily_pnl', 'platform', 'accepted_values',
            (SELECT count(*) FROM daily_pnl WHERE platform NOT IN ('shopify', 'amazon'))),
        ('monthly_pnl', 'month', 'not_null', (SELECT count(*) - count(month) FROM monthly_pnl)),
        ('monthly_pnl', 'platform', 'not_null',
            (SELECT count(*) - count(platform) FROM monthly_pnl)),
        ('creative_performance', 'roas', 'non_negative',
            (SELECT count(*) FROM creative_performance WHERE roas < 0)),
        ('halo_correlations', 'correlation', 'bounds',
            (SELECT count(*) FROM halo_correlations WHERE abs(correlation) > 1)))"""

FULL_BUILD = f"WITH {_BUILD_CTES} SELECT * FROM models"

DATA_TESTS = f"WITH {_BUILD_CTES} SELECT *, failures = 0 AS passed FROM tests"

GATED_BUILD = f"""WITH {_BUILD_CTES},
    judged AS (
        SELECT model, row_count,
            (SELECT coalesce(sum(failures), 0) FROM tests WHERE model = models.model) AS broken,
            EXISTS (
                SELECT 1 FROM tests
                WHERE failures > 0 AND (models.model, tests.model) IN (
                    ('daily_pnl', 'stg_orders'),
                    ('monthly_pnl', 'stg_orders'),
                    ('monthly_pnl', 'daily_pnl'))) AS skipped
        FROM models)
    SELECT model, if(skipped, 'skipped', if(broken > 0, 'failed', 'passed')) AS status,
        if(skipped, NULL, broken::BIGINT) AS failures, if(skipped, NULL, row_count) AS row_count
    FROM judged"""

PNL_REBUILD_WITH_TAX_RATE = f"""WITH {MARTS}, restated AS ({daily_pnl_sql("stg", tax_percent=8)})
    SELECT month, platform, net_revenue, revenue_ex_iva, iva_collected
    FROM ({monthly_pnl_sql("restated")})"""
