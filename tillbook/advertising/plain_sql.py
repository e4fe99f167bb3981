"""The advertising reports in plain DuckDB SQL."""

from tillbook.functions.plain_sql import (
    amount,
    decimal,
    elements,
    json_field,
    month,
    newest,
    ratio,
    time,
)
from tillbook.marts.plain_sql import AD_CREATIVE_ID, MARTS

_ROAS = f"{ratio('revenue', 'spend')} AS roas"
_CTR = f"{ratio('100 * clicks', 'impressions')} AS ctr"
_METRIC_SUMS = """coalesce(sum(spend), 0) AS spend, coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(conversions), 0) AS conversions,
    coalesce(sum(revenue), 0) AS revenue"""

_CREATIVE_CTES = f"""{MARTS},
    ads AS (
        SELECT id AS ad_id, source_ad_id, {AD_CREATIVE_ID} AS creative_id
        FROM {newest("raw_ads", "id")} WHERE id IS NOT NULL),
    creatives AS (FROM {newest("raw_creatives", "id")} WHERE id IS NOT NULL),
    creative_totals AS (
        SELECT id AS creative_id, name AS creative_name, object_type AS creative_type,
            call_to_action_type AS cta_type, count(ad_id) AS ads, {_METRIC_SUMS},
            min(first_active) AS first_active, max(last_active) AS last_active
        FROM creatives LEFT JOIN ads ON id = creative_id LEFT JOIN ad_lifetimes USING (ad_id)
        GROUP BY 1, 2, 3, 4)"""

CREATIVE_TOTALS = f"""WITH {_CREATIVE_CTES}
    SELECT * EXCLUDE (first_active, last_active), {_ROAS}, {ratio("spend", "conversions")} AS cpa,
        {_CTR}, first_active, last_active
    FROM creative_totals"""

CREATIVE_FORMAT_ROLLUP = f"""WITH {_CREATIVE_CTES}
    SELECT *, {_ROAS}, {_CTR} FROM (
        SELECT level, if(level LIKE 'type%', creative_type, NULL) AS creative_type,
            if(level LIKE '%cta', cta_type, NULL) AS cta_type, count(*) AS creatives, {_METRIC_SUMS}
        FROM creative_totals, unnest(['type_and_cta', 'type', 'cta', 'all']) AS levels(level)
        GROUP BY 1, 2, 3)"""

TOP_CREATIVES_WEEKLY = f"""WITH {_CREATIVE_CTES},
    weeks AS (
        SELECT date_trunc('week', insight_date)::DATE AS week, creative_id, sum(spend) AS spend,
            sum(conversion_value) AS revenue
        FROM stg_insights JOIN ads USING (ad_id)
        WHERE creative_id IS NOT NULL AND insight_date IS NOT NULL
        GROUP BY ALL HAVING sum(spend) >= 500)
    SELECT *, {_ROAS} FROM (
        SELECT week, count(*)::INTEGER AS position, this.creative_id, this.spend, this.revenue
        FROM weeks AS this JOIN weeks AS rival USING (week)
        WHERE (rival.revenue * this.spend, rival.spend, this.creative_id)
            >= (this.revenue * rival.spend, this.spend, rival.creative_id)
        GROUP BY ALL HAVING count(*) <= 10)"""

CREATIVE_SPEND_RANKING = f"""WITH {_CREATIVE_CTES}
    SELECT creative_id, row_number() OVER ranked AS position, spend,
        sum(spend) OVER ranked AS cumulative_spend,
        if(sum(spend) OVER () > 0, cumulative_spend / sum(spend) OVER (), NULL) AS cumulative_share
    FROM creative_totals WINDOW ranked AS (ORDER BY spend DESC, creative_id)"""

CREATIVE_SPEND_AUDIT = f"""WITH {MARTS},
    counted AS (
        SELECT ad_id, count(id) AS times
        FROM ad_creatives LEFT JOIN raw_creatives ON id = creative_id GROUP BY ALL)
    SELECT ad_id, spend, coalesce(times, 0) AS times_counted,
        if(times IS NULL, 'no_ad', if(times = 0, 'no_creative', 'multiplied')) AS reason,
        spend * (times_counted - 1) AS misstated
    FROM ad_lifetimes LEFT JOIN counted USING (ad_id) WHERE times_counted <> 1"""

AD_LIFETIME = f"""WITH {_CREATIVE_CTES}
    SELECT ad_id, creative_id, spend, impressions, clicks, conversions, revenue, {_ROAS},
        {ratio("spend", "conversions")} AS cpa, {_CTR}, first_active, last_active
    FROM ad_lifetimes LEFT JOIN ads USING (ad_id)"""

AD_FATIGUE = f"""WITH {MARTS},
    shown AS (
        SELECT *, rank() OVER (PARTITION BY ad_id ORDER BY insight_date) <= 7 AS early,
            rank() OVER (PARTITION BY ad_id ORDER BY insight_date DESC) <= 7 AS late
        FROM clean_insights WHERE impressions > 0),
    ends AS (
        SELECT ad_id, count(*) AS active_days, sum(if(early, clicks, 0)) AS first_clicks,
            sum(if(early, impressions, 0)) AS first_views, sum(if(late, clicks, 0)) AS last_clicks,
            sum(if(late, impressions, 0)) AS last_views
        FROM shown GROUP BY ALL HAVING count(*) >= 14)
    SELECT ad_id, active_days, 100 * first_clicks / first_views AS first_ctr,
        100 * last_clicks / last_views AS last_ctr,
        if(first_ctr > 0, last_ctr / first_ctr - 1, NULL) AS ctr_change,
        first_ctr > 0 AND 10 * last_clicks * first_views < 7 * first_clicks * last_views AS fatigued
    FROM ends"""

AD_ATTRIBUTION_GAP = f"""WITH {MARTS},
    tagged AS (
        SELECT gross_revenue - discounts AS paid, [
            part FOR part IN split(split(landing_site[instr(landing_site, '?') + 1:], '#')[1], '&')
            IF split(part, '=')[1] = 'utm_content'][1] AS tag
        FROM stg_orders WHERE contains(landing_site, '?')),
    landed AS (
        SELECT nullif(tag[len('utm_content=') + 1:], '') AS ad_id, count(*) AS orders,
            sum(paid) AS paid
        FROM tagged GROUP BY ALL)
    SELECT *, claimed_revenue - store_revenue AS revenue_gap,
        {ratio("store_revenue", "spend")} AS store_roas
    FROM (
        SELECT ad_id, coalesce(spend, 0) AS spend, coalesce(conversions, 0) AS claimed_orders,
            coalesce(revenue, 0) AS claimed_revenue, coalesce(orders, 0) AS store_orders,
            coalesce(paid, 0) AS store_revenue
        FROM ad_lifetimes FULL JOIN landed USING (ad_id) WHERE ad_id IS NOT NULL)"""

AD_ACTION_TOTALS = f"""
    SELECT campaign_id, {month(time("date_start"))} AS month, {json_field("action_type")} AS action_type,
        sum(if(is_count, {amount(json_field("value"))}, 0)) AS action_count,
        sum(if(is_count, 0, {amount(json_field("value"))})) AS action_value
    FROM (
        SELECT *, true AS is_count, unnest({elements("actions")}) AS element FROM raw_insights
        UNION ALL SELECT *, false, unnest({elements("action_values")}) FROM raw_insights)
    WHERE spend IS NOT NULL GROUP BY ALL"""

CAMPAIGN_BUDGET_PACING = f"""WITH {MARTS},
    campaigns AS (
        SELECT id AS campaign_id, name AS campaign_name, objective,
            nullif(greatest({decimal("daily_budget")}, 0), 0) AS daily_budget
        FROM {newest("raw_campaigns", "id")}),
    days AS (
        SELECT campaign_id, insight_date, sum(spend) AS spent, sum(conversion_value) AS earned
        FROM clean_insights WHERE campaign_id IS NOT NULL GROUP BY ALL)
    SELECT *, spend / nullif(daily_budget::DOUBLE * active_days, 0) AS pacing, {_ROAS} FROM (
        SELECT campaign_id, {month("insight_date")} AS month, campaign_name, objective,
            daily_budget, sum(spent) AS spend, sum(earned) AS revenue,
            sum((spent > 0)::INTEGER)::BIGINT AS active_days,
            sum((spent > daily_budget)::INTEGER)::BIGINT AS days_over_budget
        FROM days LEFT JOIN campaigns USING (campaign_id) GROUP BY ALL)"""

SPONSORED_ADS_PERFORMANCE = f"""WITH {MARTS}
    SELECT *, {ratio("attributed_sales", "cost")} AS roas, {_CTR} FROM (
        SELECT campaign_id, ad_product, {month("date")} AS month, count(*) AS days,
            sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
            sum(cost) AS cost, sum(attributed_sales) AS attributed_sales
        FROM sponsored_days GROUP BY ALL)"""

AD_COPY_LINEAGE = f"""WITH RECURSIVE {_CREATIVE_CTES},
    copies AS (FROM ads WHERE source_ad_id <> ad_id AND source_ad_id IN (SELECT ad_id FROM ads)),
    lineage(ad_id, root_ad_id, depth) AS (
        SELECT ad_id, ad_id, 0 FROM ads ANTI JOIN copies USING (ad_id)
        UNION ALL
        SELECT copies.ad_id, root_ad_id, depth + 1
        FROM lineage JOIN copies ON source_ad_id = lineage.ad_id)
    SELECT ad_id, root_ad_id, depth, coalesce(spend, 0) AS spend,
        if(depth IS NULL, NULL, sum(coalesce(spend, 0)) OVER (PARTITION BY root_ad_id))
            AS lineage_spend
    FROM ads LEFT JOIN lineage USING (ad_id) LEFT JOIN ad_lifetimes USING (ad_id)"""

CREATIVE_FAMILIES = f"""WITH RECURSIVE {_CREATIVE_CTES},
    traits(id, trait) AS (
        SELECT id, 'picture ' || thumbnail_url FROM creatives
        WHERE thumbnail_url <> '' AND NOT ends_with(thumbnail_url, '/default.png')
        UNION ALL SELECT id, 'copy ' || body FROM creatives WHERE body <> ''),
    reach(creative_id, relative) AS (
        SELECT id, id FROM creatives
        UNION
        SELECT creative_id, theirs.id
        FROM reach
        JOIN traits AS ours ON ours.id = reach.relative
        JOIN traits AS theirs USING (trait))
    SELECT creative_id, family_id, count(*) OVER kin AS family_size,
        sum(spend) OVER kin AS family_spend, sum(revenue) OVER kin AS family_revenue
    FROM creative_totals
    JOIN (SELECT creative_id, min(reach.relative) AS family_id FROM reach GROUP BY 1)
        USING (creative_id)
    WINDOW kin AS (PARTITION BY family_id)"""
