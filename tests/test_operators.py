"""Test generic operators against brute-force results, including on skewed data."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import accumulate, combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_rows
from tests.rows import make_ad, day, make_named_entity
from tillbook.marts import creatives
from tillbook.operators.baskets import find_frequent_pairs
from tillbook.operators.frames import build_data_skipping_filter, create_small_dataframe
from tillbook.operators.graphs import connected_components, find_roots
from tillbook.operators.periods import collect_lagged_values, state_periods
from tillbook.operators.ranking import add_running_totals
from tillbook.operators.regression import Moments
from tillbook.operators.sketches import estimate_amount_quantiles
from tillbook.operators.skew import fanout_join, salted_join
from tillbook.operators.versions import newest
from tillbook.runtime import materialize
from tillbook.sources.catalog import Sources
from tillbook.sources.schemas import EXTRACTED_AT
from tillbook.streaming.refunds import match_refunds


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, tiny_slices, how):
    keys = [1] * 100 + [None] * 40 + [2] * 30 + list(range(3, 30))
    skewed_df = create_small_dataframe(
        spark, [(key, n % 50) for n, key in enumerate(keys)], "key int, n int"
    )
    lookup_df = create_small_dataframe(
        spark, [(1, "a"), (1, "b"), (None, "c"), (5, "d")], "key int, tag string"
    )
    salted_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert collect_rows(salted_df) == collect_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, no_broadcast, tiny_slices, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(3000).withColumn("key", F.floor(F.col("id") / 3000))
    joined_df = salted_join(skewed_df, spark.range(1).toDF("key"), ["key"])
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id(), "id").collect()
    )
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 1500


def test_fanout_join_of_small_inputs_uses_multiple_partitions(spark, no_broadcast):
    df = spark.range(300).select((F.col("id") % 30).alias("key"))
    joined_df = fanout_join(df, df, ["key"])
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 2000


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def sixteen_tasks(request, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", request.param)
    setting("spark.sql.shuffle.partitions", "16")


def task_sizes(df) -> list[int]:
    partition_ids_df = df.select(F.spark_partition_id().alias("task"))
    return [size for _, size in partition_ids_df.groupBy("task").count().collect()]


def test_match_refunds_distributes_skewed_order_across_partitions(spark, sixteen_tasks):
    def timestamp_expr(day_of_month):
        return f"make_timestamp_ntz(2024, 1, {day_of_month}, 0, 0, 0)"

    refunds_df = spark.range(100_000).selectExpr(
        "id refund_id", "1 order_id", f"{timestamp_expr(25)} refunded_at"
    )
    orders_df = spark.range(20).selectExpr(
        "1 order_id", f"{timestamp_expr('id + 1')} ordered_at"
    )
    sizes = task_sizes(
        match_refunds(*(materialize(df, "side") for df in (refunds_df, orders_df)))
    )
    assert sum(sizes) == 2_000_000 and len(sizes) > 12 and max(sizes) < 400_000


def test_creative_performance_distributes_duplicate_ads_across_partitions(
    spark, tables, sixteen_tasks
):
    sources = Sources(
        spark,
        tables(
            raw_creatives=[make_named_entity("c")],
            raw_ads=[make_ad("a", "c")] * 200_000,
        ),
    )
    sizes = task_sizes(creatives.build_creative_performance(sources, day(1)))
    assert sum(sizes) == 200_000 and len(sizes) > 12 and max(sizes) < 40_000


def test_data_skipping_filter_stays_selective_with_outlier_id(spark):
    keys_df = create_small_dataframe(spark, [(3,), (9000,), (9010,)], "id bigint")
    assert (
        3
        <= spark.range(10_000).filter(build_data_skipping_filter(keys_df, "id")).count()
        <= 12
    )


def test_deduplication_orders_by_update_time_then_extraction_time_then_content(spark):
    rows = [
        *[(1, "loses", 1, 9), (1, "wins", 2, 1), (1, "z", None, 9)],
        *[(2, "z", 1, 1), (2, "wins", 1, 2)],
        *[(3, None, 1, 1), (3, "ｚ", 1, 1), (3, "😀", 1, 1)],
    ]
    versions_df = create_small_dataframe(
        spark, rows, f"id int, text string, updated_at int, {EXTRACTED_AT} int"
    )
    assert collect_rows(newest(versions_df, ["id"]), "id", "text") == [
        (1, "wins"),
        (2, "wins"),
        (3, "😀"),
    ]


@pytest.mark.parametrize("items_per_block", [3, 256])
def test_frequent_pairs_do_not_truncate_large_baskets(spark, items_per_block):
    rng = Random(2)
    sizes = [40, 35, 30, 25, *(rng.randrange(1, 9) for _ in range(80))]
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes] + [[1, 2]] * 5
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 3
    ]

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        create_small_dataframe(spark, rows, "basket int, item int"), 3, items_per_block
    )
    assert collect_rows(pairs_df) == sort_rows(expected)


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 150))]
    cycle = [(200, 201), (201, 202), (202, 200), (203, 200)]
    roots_df = find_roots(
        create_small_dataframe(spark, chain + cycle, "node int, parent int")
    )
    unresolved = [(node, None, None) for node, _ in cycle]
    assert collect_rows(roots_df) == [(node, 0, node) for node, _ in chain] + unresolved


def test_connected_components_labels_shuffled_chain_and_star_graphs(spark):
    chain = Random(4).sample(range(10, 90), 80)
    star = [(500, leaf) for leaf in range(100, 140)]
    edges_df = create_small_dataframe(
        spark, [*zip(chain, chain[1:]), *star, (7, 7)], "a int, b int"
    )
    expected = [(node, 10) for node in chain] + [
        (node, 100) for node in (*range(100, 140), 500)
    ]
    assert collect_rows(connected_components(edges_df)) == sort_rows(expected)


@pytest.mark.parametrize("step", [timedelta(seconds=1), timedelta(minutes=1)])
def test_state_periods_merge_consecutive_equal_states_within_and_across_hours(
    spark, step
):
    rng = Random(5)
    start = datetime(2024, 1, 1, 23, 50)
    times = [start + n * step for n in sorted(rng.sample(range(3000), 200))]
    versions = [(1, time, rng.choice(["a", "a", "a", "b", None])) for time in times]
    state_changes = [
        next(group) for _, group in groupby(versions, lambda version: version[2])
    ]
    end_times = [*(time for _, time, _ in state_changes[1:]), None]

    df = create_small_dataframe(
        spark, versions, "key int, time timestamp_ntz, label string"
    )
    expected = [
        (key, time, end, label)
        for (key, time, label), end in zip(state_changes, end_times)
    ]
    assert collect_rows(state_periods(df, "key", "time", ["label"])) == expected


def test_lagged_values_use_calendar_offsets_when_days_are_missing(spark):
    daily_df = create_small_dataframe(
        spark, [(day(1), 10), (day(3), 30)], "date date, value int"
    )
    assert dict(collect_lagged_values(daily_df, "value", [0, 2]).collect()) == {
        day(1): {0: 10},
        day(3): {0: 30, 2: 10},
        day(5): {2: 30},
    }


def test_running_totals_accumulate_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    amounts = sorted(
        ((n, Decimal(n % 7 - 1)) for n in range(200)), key=lambda row: -row[1]
    )
    running_totals = list(accumulate(amount for _, amount in amounts))
    expected = [
        (*row, i + 1, running_totals[i], running_totals[-1])
        for i, row in enumerate(amounts)
    ]

    df = create_small_dataframe(spark, sorted(amounts), "n int, amount decimal(18,4)")
    ranked_df = add_running_totals(df, [F.desc("amount"), F.asc("n")], "amount")
    assert collect_rows(ranked_df) == sort_rows(expected)


def test_approximate_quantiles_of_large_group_are_within_rank_error_bound(spark):
    count, ranks = 400_000, {"p50": 0.5, "p99": 0.99}
    df = spark.range(count).withColumn("key", F.lit(1))
    estimate = estimate_amount_quantiles(
        df, ["key"], F.col("id") * 7919 % count, ranks
    ).first()
    assert estimate.rows == count
    assert all(
        abs(float(estimate[name]) / count - rank) < 0.001
        for name, rank in ranks.items()
    )


def test_moments_fit_matches_least_squares(spark):
    points = np.random.default_rng(6).normal(1e6, 10, size=(60, 3))
    df = create_small_dataframe(spark, points.tolist(), "a double, b double, y double")
    degenerate_columns = {"both": F.col("a") + F.col("b"), "flat": F.lit(0.1)}
    moments = Moments.of(df, {name: F.col(name) for name in "aby"} | degenerate_columns)

    centred = points - points.mean(axis=0)
    slopes = np.linalg.lstsq(centred[:, :2], centred[:, 2])[0]
    assert list(moments.fit("y", ["a", "b"]).coefficients.values()) == pytest.approx(
        slopes
    )
    assert moments.fit("y", ["a", "b", "both"]) is None
    assert moments.fit("y", ["a", "flat"]) is None
    assert moments.fit("flat", ["a"]) is None


def test_moments_fit_uses_period_fixed_effects_and_clustered_standard_errors(spark):
    periods = np.arange(90) % 6
    points = np.random.default_rng(7).normal(size=(90, 3)) + 50 * periods[:, None]
    rows = np.c_[points, periods].tolist()
    df = create_small_dataframe(spark, rows, "a double, b double, y double, p double")
    moments = Moments.of(df, {name: F.col(name) for name in "aby"}, period=F.col("p"))
    fit = moments.fit("y", ["a", "b"])

    design = np.c_[points[:, :2], np.eye(6)[periods]]
    outcome = points[:, 2]
    weights = np.linalg.pinv(design)
    cluster_scores = np.bincount(
        periods, weights[:2].sum(axis=0) * (outcome - design @ weights @ outcome)
    )
    assert fit.effect(["a", "b"]) == pytest.approx((weights @ outcome)[:2].sum())
    assert fit.standard_error(["a", "b"]) ** 2 == pytest.approx(
        cluster_scores @ cluster_scores * 6 / 5 * 90 / 82
    )
