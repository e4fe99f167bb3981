"""Join the refund stream to the order stream, regardless of which record arrives first.

A stream-stream outer join needs a watermark and would drop late rows. Instead, both sides are
stored in 30-day buckets. A refund can only match an order in the same or the previous bucket, so
each micro-batch recomputes matches only for its own order IDs, in the buckets around its rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import union_by_name
from tillbook.operators.skew import skew_aware_join, lookup_join, fanout_join
from tillbook.runtime import materialize, temporary_tables
from tillbook.sources.catalog import Source, Sources
from tillbook.sources.warehouse import Target, Warehouse
from tillbook.streaming.sinks import DEFAULT_TRIGGER, TriggerConfig, run_stream

MATCH_WINDOW = timedelta(days=30)

ORDER_COLUMNS = ["order_id", "ordered_at"]
REFUND_COLUMNS = ["refund_id", "order_id", "refunded_at"]


def stream_refund_order_match(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain `refund_matches`: each refund joined to its order from the preceding 30 days.

    An unmatched refund has a null `ordered_at` until a matching order arrives.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse.of(spark, target)
    orders_table = warehouse["refund_matches_orders"]
    matches_table = warehouse["refund_matches"]

    @temporary_tables()
    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_buckets = (
            batch_df.select(_time_bucket("ordered_at"), _time_bucket("refunded_at"))
            .distinct()
            .collect()
        )
        affected_buckets = {
            refund_bucket
            for _, refund_bucket in batch_buckets
            if refund_bucket is not None
        }
        affected_buckets |= {
            order_bucket + offset
            for order_bucket, _ in batch_buckets
            if order_bucket is not None
            for offset in (0, 1)
        }
        refund_partitions = {str(bucket) for bucket in affected_buckets}
        order_partitions = refund_partitions | {
            str(bucket - 1) for bucket in affected_buckets
        }

        orders_table.append(
            batch_df.select(ORDER_COLUMNS).dropna().distinct(),
            _time_bucket("ordered_at"),
        )
        order_ids = materialize(batch_df.select("order_id").distinct(), "order-ids")
        refunds = batch_df.select(REFUND_COLUMNS).dropna()
        partitions_to_replace = set()
        unchanged_matches = None
        if matches_table.exists():
            existing_refunds = lookup_join(
                matches_table.read(refund_partitions).select(REFUND_COLUMNS),
                order_ids,
                "order_id",
            )
            existing_buckets = (
                existing_refunds.select(_time_bucket("refunded_at"))
                .distinct()
                .collect()
            )
            refunds = union_by_name(refunds, existing_refunds)
            partitions_to_replace = {str(bucket) for (bucket,) in existing_buckets}
            unchanged_matches = lookup_join(
                matches_table.read(partitions_to_replace), order_ids, "order_id", "anti"
            )
        new_matches = match_refunds(
            refunds,
            lookup_join(orders_table.read(order_partitions), order_ids, "order_id"),
        )
        matches_table.replace_partitions(
            partitions_to_replace,
            new_matches,
            _time_bucket("refunded_at"),
            unchanged_matches,
        )

    raw_orders = sources.stream("raw_orders", pace.files_per_batch)
    raw_refunds = sources.stream("raw_refunds", pace.files_per_batch)
    events = union_by_name(
        raw_orders.select("id", "created_at").toDF(*ORDER_COLUMNS).dropna(),
        raw_refunds.select("id", "order_id", "created_at")
        .toDF(*REFUND_COLUMNS)
        .dropna(),
    )
    return run_stream(events, warehouse, "refund_matches", process_batch, pace)


def match_refunds(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join each distinct refund to every distinct timestamp of its order in the match window."""
    refund_bucket = _time_bucket("refunded_at")
    join_keys = ["order_id", "period"]
    bucketed_refunds = (
        refunds.distinct()
        .withColumn("earliest", F.col("refunded_at") - F.lit(MATCH_WINDOW))
        .withColumn("period", F.explode(F.array(refund_bucket, refund_bucket - 1)))
    )
    bucketed_orders = orders.withColumn("period", _time_bucket("ordered_at"))
    matched = fanout_join(
        bucketed_refunds, bucketed_orders.distinct(), join_keys
    ).filter(_in_window("ordered_at"))

    # A bucket is no longer than the window, so if any of its timestamps matches, its min or max does.
    # This finds unmatched refunds without shuffling the matched rows, which can be far more numerous.
    bucket_bounds = bucketed_orders.groupBy(join_keys).agg(
        F.min("ordered_at"), F.max("ordered_at")
    )
    unmatched = (
        skew_aware_join(
            bucketed_refunds,
            bucket_bounds.toDF(*join_keys, "first", "last"),
            join_keys,
            "left",
        )
        .groupBy(REFUND_COLUMNS)
        .agg(F.count_if(_in_window("first") | _in_window("last")).alias("found"))
        .filter(F.col("found") == 0)
    )
    delay = (F.col("refunded_at") - F.col("ordered_at")).cast("bigint")
    return union_by_name(matched, unmatched).select(
        *REFUND_COLUMNS, "ordered_at", delay.alias("delay_seconds")
    )


def _in_window(timestamp_col: str) -> Column:
    return F.col(timestamp_col).between(F.col("earliest"), F.col("refunded_at"))


def _time_bucket(timestamp_col: str) -> Column:
    return F.floor(F.unix_date(F.col(timestamp_col).cast("date")) / MATCH_WINDOW.days)
