"""Market basket analysis: exact co-occurrence counts for frequent item pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.skew import skew_aware_join
from tillbook.runtime import materialize

# Larger baskets are split into blocks of about this size, so no task holds or pairs one in full.
ITEMS_PER_BLOCK = 256


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_support` baskets.

    Three exact optimizations avoid enumerating every basket's pairs. Infrequent items are pruned,
    as they cannot be in a frequent pair. Identical baskets are paired once, with a weight. The
    `min_support - 1` largest baskets cannot make a pair frequent on their own, so they generate no
    candidates and only add to the counts of candidate pairs from other baskets.

    Args:
        basket_items: Distinct rows of `basket` and `item`. Scanned more than once.

    Returns:
        `item_a` < `item_b`, the pair count `baskets`, and item counts `baskets_a` and `baskets_b`.
    """
    basket_sizes = basket_items.groupBy("basket").count()
    largest_baskets = basket_sizes.orderBy(F.desc("count"), "basket").limit(
        min_support - 1
    )
    largest_baskets = F.broadcast(
        largest_baskets.select("basket", F.col("basket").alias("giant"))
    )
    flagged = basket_items.join(largest_baskets, "basket", "left")

    item_counts = flagged.groupBy("item").agg(
        F.count("*").alias("baskets"), F.collect_list("giant").alias("giants")
    )
    item_counts = materialize(
        item_counts.filter(F.col("baskets") >= min_support), "items"
    )
    candidate_items = skew_aware_join(
        flagged.filter(F.col("giant").isNull()), item_counts.select("item"), "item"
    )

    pairs = _count_pairs(candidate_items, items_per_block)
    for side in "ab":
        renamed = item_counts.toDF(*(f"{name}_{side}" for name in item_counts.columns))
        pairs = skew_aware_join(pairs, renamed, f"item_{side}")
    large_basket_support = F.size(F.array_intersect("giants_a", "giants_b"))
    return (
        pairs.withColumn("baskets", F.col("baskets") + large_basket_support)
        .filter(F.col("baskets") >= min_support)
        .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")
    )


def _count_pairs(basket_items: DataFrame, items_per_block: int) -> DataFrame:
    """Count item pairs by cell, where a cell pairs a block of a basket with itself or another."""
    basket_size = F.count("*").over(Window.partitionBy("basket"))
    num_blocks = F.ceil(F.col("size") / items_per_block)
    replicated = (
        basket_items.withColumn("size", basket_size)
        .filter(F.col("size") > 1)
        .withColumn("own", F.pmod(F.xxhash64("item"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
    )
    item_block = F.col("own")
    other_block = F.col("other")
    low = F.least(item_block, other_block).alias("low")
    high = F.greatest(item_block, other_block).alias("high")
    cells = replicated.groupBy(F.struct("basket", low, high).alias("cell")).agg(
        F.sort_array(
            F.collect_list(F.when(item_block <= other_block, F.col("item")))
        ).alias("firsts"),
        F.sort_array(
            F.collect_list(F.when(item_block > other_block, F.col("item")))
        ).alias("seconds"),
    )
    is_diagonal = (F.col("cell.low") == F.col("cell.high")).alias("diagonal")
    weighted_cells = cells.groupBy("firsts", "seconds", is_diagonal).count()

    subsequent_items = F.slice("firsts", F.col("index") + 2, F.size("firsts"))
    paired_items = F.when(F.col("diagonal"), subsequent_items).otherwise(
        F.col("seconds")
    )
    return (
        weighted_cells.select("*", F.posexplode("firsts").alias("index", "first"))
        .select("count", "first", F.explode(paired_items).alias("second"))
        .groupBy(
            F.least("first", "second").alias("item_a"),
            F.greatest("first", "second").alias("item_b"),
        )
        .agg(F.sum("count").alias("baskets"))
    )
