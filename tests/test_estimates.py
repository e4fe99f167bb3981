"""Test jobs with no SQL equivalent against NumPy, known synthetic effects or holdout data."""

import bisect
import math
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.rows import (
    make_ad,
    make_sku_cost,
    day,
    make_insight,
    line,
    make_named_entity,
    make_order,
    make_refund,
    make_shipment,
    sponsored,
)
from tillbook.advertising.click_model import creative_ctr_model
from tillbook.customers import buyers, refund_risk
from tillbook.customers.plain_sql import EXACT_DISTINCT_BUYERS
from tillbook.finance.plain_sql import SORTED_ORDER_VALUES
from tillbook.finance.trends import QUANTILES, order_value_quantiles
from tillbook.functions.dates import business_date
from tillbook.functions.text import read_time
from tillbook.halo.budget import budget_reallocation
from tillbook.halo.lift import halo_causal_lift
from tillbook.halo.plain_sql import DAILY_SERIES
from tillbook.halo.response import media_mix_model
from tillbook.halo.robustness import halo_adjusted, halo_confidence_intervals
from tillbook.products.forecast import CUTOFF_DATE, product_demand_forecast
from tillbook.products.plain_sql import DAILY_PRODUCT_UNITS
from tillbook.settings import Settings
from tillbook.sources.catalog import Sources
from tillbook.staging.sales import deduplicate_sources

ESTIMATION_JOBS = (
    order_value_quantiles,
    buyers.distinct_buyers,
    halo_adjusted,
    halo_confidence_intervals,
    media_mix_model,
    halo_causal_lift,
    budget_reallocation,
    product_demand_forecast,
    refund_risk.refund_risk_model,
    creative_ctr_model,
)


@pytest.fixture(params=["shop", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def daily_series(source_dir: str) -> pd.DataFrame:
    return run_sql(source_dir, DAILY_SERIES).df().set_index("date").asfreq("D")


def lagged_pairs(source_dir: str, lag: int) -> pd.DataFrame:
    daily_df = daily_series(source_dir)
    pairs = pd.DataFrame(
        {"spend": daily_df.spend, "revenue": daily_df.revenue.shift(-lag)}
    )
    return pairs[pairs.spend > 0].dropna()


@pytest.mark.parametrize("job", ESTIMATION_JOBS)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_approximate_quantiles_are_within_rank_tolerance(spark, folder):
    groups = {
        row[:2]: row[2] for row in run_sql(folder, SORTED_ORDER_VALUES).fetchall()
    }
    estimates = order_value_quantiles(spark, folder).collect()
    assert {row[:2]: row.orders for row in estimates} == {
        key: len(groups[key]) for key in groups
    }
    for row in estimates:
        values = groups[row[:2]]
        tolerance = 0.001 * row.orders + 1
        for name, quantile in QUANTILES.items():
            min_rank = values.index(row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            assert min_rank - tolerance <= quantile * row.orders <= max_rank + tolerance


def test_buyer_estimates_and_stored_daily_rollup_are_within_tolerance(
    spark, folder, target
):
    exact_counts = sorted(run_sql(folder, EXACT_DISTINCT_BUYERS).fetchall())
    estimates = collect_rows(buyers.distinct_buyers(spark, folder, target))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_counts]
    for estimate, expected in zip(estimates, exact_counts):
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)

    end_date, *_, buyers_30d, _ = exact_counts[-1]
    rollup = buyers.buyers_between(
        spark, target, end_date - timedelta(days=29), end_date
    ).first()
    assert rollup.buyers == pytest.approx(buyers_30d, rel=0.05, abs=2)


def test_adjusted_halo_matches_fit_on_least_squares_residuals(spark, folder):
    expected = []
    for lag in (3, 5, 7):
        pairs = lagged_pairs(folder, lag)
        design = np.c_[
            np.eye(7)[pairs.index.weekday], (pairs.index - pairs.index[0]).days
        ]
        x, y = (pairs.values - design @ np.linalg.lstsq(design, pairs.values)[0]).T
        fit = (
            pairs.spend.corr(pairs.revenue),
            np.corrcoef(x, y)[0, 1],
            x @ y / (x @ x),
        )
        expected.append((lag, len(pairs), *fit))
    assert_same_rows(halo_adjusted(spark, folder).collect(), expected)


def test_confidence_intervals_match_reference_block_bootstrap(spark, folder):
    intervals = halo_confidence_intervals(spark, folder).collect()
    assert len(intervals) == 3
    for row in intervals:
        pairs = lagged_pairs(folder, row.lag_days).values
        starts = np.random.default_rng(0).integers(
            len(pairs), size=(8000, len(pairs) // 7 + 1, 1)
        )
        samples = (starts + np.arange(7)).reshape(8000, -1)[:, : len(pairs)] % len(
            pairs
        )
        correlations = [np.corrcoef(pairs[indices].T)[0, 1] for indices in samples]
        lower, upper = np.quantile(correlations, [0.025, 0.975])
        assert row.pairs == len(pairs)
        assert row.correlation == pytest.approx(np.corrcoef(pairs.T)[0, 1])
        assert (row.lower, row.upper) == pytest.approx(
            (lower, upper), abs=(upper - lower) / 10
        )


def test_confidence_intervals_depend_on_seed_but_not_partitioning(
    spark, awkward, setting
):
    baseline = collect_rows(halo_confidence_intervals(spark, awkward, resamples=200))
    setting("spark.sql.shuffle.partitions", "5")
    assert_same_rows(
        halo_confidence_intervals(spark, awkward, resamples=200).collect(), baseline
    )
    assert (
        collect_rows(halo_confidence_intervals(spark, awkward, resamples=200, seed=1))
        != baseline
    )


def test_media_mix_model_matches_least_squares_fit(spark, folder):
    daily_df = daily_series(folder)
    lags = {f"social_lag_{lag}": daily_df.spend.shift(lag) for lag in range(8)}
    design = pd.DataFrame({"intercept": 1.0, "sponsored": daily_df.sponsored, **lags})
    design, revenue = (
        design[daily_df.revenue.notna()].fillna(0),
        daily_df.revenue.dropna(),
    )
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(design, revenue)
    fit_stats = (
        len(revenue),
        1 - residual_ss / ((revenue - revenue.mean()) ** 2).sum(),
    )
    expected = [(*term, *fit_stats) for term in zip(design, coefficients)]
    assert_same_rows(media_mix_model(spark, folder).collect(), expected)


def test_causal_lift_recovers_known_effect_confounded_by_demand(spark, tables):
    rng, days = Random(7), range(1, 700)
    demand = {n: 1 + 0.3 * math.sin(n / 40) for n in days}
    shock = {n: rng.choices([1, 0, 0.3, 2.5], [90, 3, 3, 4])[0] for n in days}
    spend = {
        n: round(1000 * demand[n] * shock[n] * rng.uniform(0.9, 1.1)) for n in days
    }
    revenue = {
        n: 9000 * demand[n]
        + 0.3 * spend[n - 2]
        + 0.5 * spend[n - 5]
        + rng.gauss(0, 100)
        for n in days[20:]
    }
    source_dir = tables(
        raw_insights=[make_insight("a", n, spend[n]) for n in days],
        raw_market_shipments=[
            make_shipment(f"m{n}", n, amount) for n, amount in revenue.items()
        ],
        raw_sponsored_reports=[sponsored(n, rng.randrange(100)) for n in days],
    )
    lifts = {row.evidence: row for row in halo_causal_lift(spark, source_dir).collect()}
    assert set(lifts) == {"pause", "cut", "boost", "all_shocks", "placebo"}
    assert lifts["placebo"].lower < 0 < lifts["placebo"].upper
    assert lifts["all_shocks"].lower < 0.8 < lifts["all_shocks"].upper
    assert lifts["all_shocks"].lift_per_peso == pytest.approx(0.8, abs=0.15)

    social_terms_df = media_mix_model(spark, source_dir).where(
        F.col("term").startswith("social")
    )
    assert social_terms_df.agg(F.sum("coefficient")).first()[0] > 3


def test_budget_reallocation_favors_better_campaign_and_preserves_total(spark, tables):
    rng, insights = Random(8), []
    for week in range(40):
        spend = 500 if week >= 36 else rng.randrange(100, 2000)
        for campaign, coefficient in {"good": 40, "fair": 30, "poor": 20}.items():
            value = round(coefficient * spend**0.6)
            days = range(7 * week + 1, 7 * week + 8)
            insights += [
                make_insight(campaign, n, spend, 1, value, campaign_id=campaign)
                for n in days
            ]
    insights += [
        make_insight(name, n, campaign_id=name)
        for name, n in [("over", 273), ("typo", 9000)]
    ]

    plan = budget_reallocation(spark, tables(raw_insights=insights)).collect()
    budgets = {row.campaign_id: float(row.proposed_daily_budget) for row in plan}
    assert budgets.keys() == {"good", "fair", "poor"}
    assert 750 >= budgets["good"] > budgets["fair"] > budgets["poor"] >= 250
    assert sum(budgets.values()) == pytest.approx(1500, abs=0.02)
    assert [row.elasticity for row in plan] == pytest.approx([0.6] * 3, abs=0.01)
    assert sum(row.expected_weekly_gain for row in plan) > 0
    assert {row.week_start for row in plan} == {day(281)}


def test_forecast_outperforms_recent_mean_without_data_leakage(spark, shop):
    sales_df = run_sql(shop, DAILY_PRODUCT_UNITS).df()
    age_days = (pd.Timestamp(CUTOFF_DATE) - sales_df.date).dt.days
    recent_mean = sales_df[age_days.between(1, 28)].groupby("product").units.sum() / 28

    forecast_df = product_demand_forecast(spark, shop)
    rows = forecast_df.collect()
    assert (
        sum(row.actual_units for row in rows)
        == sales_df[age_days.between(-27, 0)].units.sum()
    )
    error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert error < sum(
        abs(recent_mean.get(row.product, 0) - row.actual_units) for row in rows
    )

    sources = Sources(spark, shop)
    history_df = sources["raw_orders"].where(business_date("created_at") < CUTOFF_DATE)
    no_leakage_df = product_demand_forecast(
        spark, sources.replacing(raw_orders=history_df)
    )
    assert_same_rows(
        no_leakage_df.drop("actual_units").collect(),
        forecast_df.drop("actual_units").collect(),
    )


def test_forecast_ignores_sales_spike_but_keeps_intermittent_demand(spark, tables):
    def make_lines(n: int) -> list[dict]:
        return [line("daily", 400 if n == 95 else 40), line("slow", int(n % 4 == 0))]

    orders = [make_order(n, n, lines=make_lines(n)) for n in range(1, 100)]
    source_dir = tables(
        raw_orders=orders,
        sku_costs=[
            make_sku_cost("daily"),
            make_sku_cost("slow"),
            make_sku_cost("unsold"),
        ],
    )
    by_product = product_demand_forecast(spark, source_dir, day(100)).groupBy("product")
    expected = {"daily": 28 * 40, "slow": 7}
    assert dict(by_product.sum("forecast_units").collect()) == pytest.approx(
        expected, rel=0.02
    )


def test_forecast_preserves_demand_for_shop_open_three_days_a_week(spark, tables):
    orders = [
        make_order(n, n, lines=[line("tea", 10)]) for n in range(1, 100) if n % 7 < 3
    ]
    source_dir = tables(raw_orders=orders, sku_costs=[make_sku_cost("tea")])
    forecast_df = product_demand_forecast(spark, source_dir, day(100))
    assert forecast_df.agg(F.sum("forecast_units")).first()[0] == pytest.approx(120)


@pytest.mark.parametrize("job", [halo_causal_lift, budget_reallocation])
def test_duplicate_rows_do_not_affect_lift_or_budget(spark, shop, job):
    sources = Sources(spark, shop)
    feeds = ("raw_insights", "raw_market_shipments")
    duplicated = {
        feed: sources[feed].union(sources[feed].where(F.xxhash64("*") % 3 == 0))
        for feed in feeds
    }
    assert_same_rows(
        job(spark, sources.replacing(**duplicated)).collect(),
        job(spark, sources).collect(),
    )


def test_budget_reallocation_ignores_sales_on_or_after_run_date(spark, shop):
    sources = Sources(spark, shop)
    settings = Settings(run_date=day(500))
    is_before_run_date = business_date(read_time("purchase_date")) < settings.run_date
    history_df = deduplicate_sources(sources)["raw_market_shipments"].where(
        is_before_run_date
    )
    filtered_sources = sources.replacing(raw_market_shipments=history_df)
    plans = (
        budget_reallocation(spark, inputs, settings).collect()
        for inputs in (sources, filtered_sources)
    )
    assert_same_rows(*plans)


def test_refund_risk_uses_rare_sku_in_large_vocabulary(spark, tables):
    common_lines = [line(f"common-{n}") for n in range(5000)]
    baskets = [common_lines] * 6 + [[line("rare")]] * 5 + [[line("plain")]] * 20
    train_orders = [make_order(n, lines=lines) for n, lines in enumerate(baskets)]
    holdout_orders = [
        make_order(n, 700, lines=[line(sku)])
        for n, sku in [(100, "rare"), (101, "unseen")]
    ]
    source_dir = tables(
        raw_orders=train_orders + holdout_orders,
        raw_refunds=[make_refund(n, n) for n in range(4, 13)],
    )
    risk = dict(
        collect_rows(
            refund_risk.refund_risk_model(spark, source_dir), "order_id", "risk"
        )
    )
    assert risk[100] > risk[101] + 0.02


def test_refund_risk_meets_minimum_auc_on_holdout_orders(spark, data_dir):
    scored_df = refund_risk.refund_risk_model(spark, data_dir / "sf0.1").toPandas()
    positive_count = scored_df.refunded.sum()
    negative_count = (~scored_df.refunded).sum()
    positive_ranks = scored_df.risk.rank()[scored_df.refunded]
    assert scored_df.risk.between(0, 1).all()
    assert (positive_ranks.mean() - (positive_count + 1) / 2) / negative_count >= 0.6


def test_refund_risk_does_not_leak_holdout_labels(spark, awkward):
    sources = Sources(spark, awkward)
    split_date = day(400)
    scored_df = refund_risk.refund_risk_model(spark, sources, split_date)
    train_refunds_df = sources["raw_refunds"].join(
        scored_df.select("order_id"), "order_id", "anti"
    )
    no_leakage_df = refund_risk.refund_risk_model(
        spark, sources.replacing(raw_refunds=train_refunds_df), split_date
    )
    assert len(set(collect_rows(scored_df, "risk"))) > 1
    assert_same_rows(
        collect_rows(no_leakage_df, "order_id", "risk"),
        collect_rows(scored_df, "order_id", "risk"),
    )


def test_ctr_model_outperforms_mean_baseline(spark, data_dir):
    scored_df = creative_ctr_model(spark, data_dir / "sf0.1").toPandas()
    mse = ((scored_df.predicted_ctr - scored_df.actual_ctr) ** 2).mean()
    assert mse <= 0.8 * scored_df.actual_ctr.var(ddof=0)


def test_ctr_model_is_case_insensitive_and_does_not_truncate_text(spark, tables):
    train = {f"p{n}": ["hoy gratis", "hoy"][n % 2] for n in range(40)}
    holdout = {
        "loud": "hoy " * 5000 + "GRATIS",
        "quiet": "gratis",
        "unseen": "ñandú",
        "bare": None,
    }
    source_dir = tables(
        raw_creatives=[
            make_named_entity(name, body=body)
            for name, body in (train | holdout).items()
        ],
        raw_ads=[make_ad(name, name) for name in train | holdout],
        raw_insights=[
            *(
                make_insight(name, 1, impressions=1000, clicks=5 * len(train[name]))
                for name in train
            ),
            *(
                make_insight(name, 700, impressions=1000, clicks=len(name))
                for name in holdout
            ),
        ],
    )
    predicted = dict(
        collect_rows(
            creative_ctr_model(spark, source_dir), "creative_id", "predicted_ctr"
        )
    )
    assert (
        predicted["loud"]
        == predicted["quiet"]
        > predicted["unseen"]
        == predicted["bare"]
        > 0
    )


@pytest.mark.parametrize(
    "job", [halo_causal_lift, budget_reallocation, product_demand_forecast]
)
def test_edge_case_rows_produce_finite_values(spark, awkward, job):
    floats_df = job(spark, awkward).toPandas().select_dtypes("float")
    assert floats_df.size and np.isfinite(floats_df).all(axis=None)
