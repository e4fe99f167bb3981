"""Registry of jobs runnable by name. Each takes a session and a source and returns a DataFrame."""

from tillbook.advertising import ads, campaigns, click_model, creatives, lineage
from tillbook.customers import buyers, cohorts, refund_risk, retention
from tillbook.finance import audits, margins, marketplace, refunds, trends
from tillbook.halo import breakdowns, budget, lift, response, robustness
from tillbook.incremental import daily, history, syncs
from tillbook.plans import database, diff, publish, runs
from tillbook.products import bridge, forecast, kits, performance
from tillbook.quality import json_fields, quarantine, sync_audit, timeliness
from tillbook.streaming import ads as ad_streams
from tillbook.streaming import refunds as refund_streams
from tillbook.streaming import sales as sales_streams

_JOBS = (
    publish.stg_orders,
    publish.stg_line_items,
    publish.stg_refunds,
    publish.stg_marketplace_orders,
    publish.stg_creatives,
    publish.stg_insights,
    publish.daily_pnl,
    publish.monthly_pnl,
    publish.creative_performance,
    publish.halo_correlations,
    runs.full_build,
    runs.catalog_publish,
    runs.data_dictionary,
    diff.build_diff,
    runs.gated_build,
    runs.resume_build,
    runs.data_tests,
    runs.data_test_failures,
    runs.pnl_rebuild_with_tax_rate,
    database.database_daily_pnl,
    quarantine.raw_value_quarantine,
    quarantine.unreadable_values,
    json_fields.json_field_inventory,
    sync_audit.source_sync_audit,
    timeliness.delivery_delays,
    timeliness.source_gaps,
    syncs.orders_sync_merge,
    syncs.marketplace_sync_merge,
    syncs.insights_restatement_merge,
    history.order_status_history,
    daily.daily_pnl_incremental_refresh,
    sales_streams.stream_daily_pnl,
    sales_streams.stream_paid_revenue,
    sales_streams.stream_marketplace_hourly,
    ad_streams.stream_ad_totals,
    ad_streams.stream_wasted_spend_alerts,
    refund_streams.stream_refund_order_match,
    audits.pnl_leakage_audit,
    audits.pnl_duplicate_impact,
    audits.month_close_late_revenue,
    audits.order_total_reconciliation,
    audits.unpaid_order_aging,
    margins.order_margin,
    margins.contribution_margin_monthly,
    marketplace.marketplace_order_totals,
    marketplace.marketplace_product_margin,
    marketplace.settlement_reconciliation,
    marketplace.settlement_payouts,
    refunds.refunds_on_excluded_orders,
    refunds.refund_rate_by_order_month,
    trends.pnl_rolling_trends,
    trends.monthly_growth,
    trends.daily_revenue_anomalies,
    trends.order_value_quantiles,
    performance.product_margin_monthly,
    performance.unmapped_skus,
    performance.product_return_rates,
    performance.products_bought_together,
    bridge.revenue_bridge_monthly,
    kits.kit_component_demand,
    forecast.product_demand_forecast,
    cohorts.discount_code_performance,
    cohorts.customer_cohort_payback,
    retention.customer_segments,
    retention.first_product_retention,
    buyers.distinct_buyers,
    refund_risk.refund_risk_model,
    creatives.creative_totals,
    creatives.creative_format_rollup,
    creatives.top_creatives_weekly,
    creatives.creative_spend_ranking,
    creatives.creative_spend_audit,
    ads.ad_lifetime,
    ads.ad_fatigue,
    ads.ad_attribution_gap,
    campaigns.ad_action_totals,
    campaigns.campaign_budget_pacing,
    campaigns.sponsored_ads_performance,
    lineage.ad_copy_lineage,
    lineage.creative_families,
    click_model.creative_ctr_model,
    breakdowns.halo_pairs,
    breakdowns.halo_lag_scan,
    breakdowns.halo_by_campaign,
    breakdowns.halo_by_product,
    breakdowns.halo_rolling,
    robustness.halo_adjusted,
    robustness.halo_confidence_intervals,
    response.halo_adstock_fit,
    response.media_mix_model,
    lift.halo_causal_lift,
    budget.budget_reallocation,
)

JOBS = {job.__name__: job for job in _JOBS}
