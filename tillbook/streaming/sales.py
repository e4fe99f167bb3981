"""Streaming daily and hourly sales aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import day_key, hour_of
from tillbook.functions.money import amount_totals, integer_totals
from tillbook.functions.text import decimal_or_zero, read_time
from tillbook.incremental.syncs import merged_orders
from tillbook.marts import pnl
from tillbook.operators.frames import union_by_name
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.catalog import Source, Sources
from tillbook.sources.schemas import (
    EXTRACTED_AT,
    LEDGER_SOURCES,
    ORDER_SOURCES,
    columns_through,
)
from tillbook.sources.warehouse import Target, Warehouse
from tillbook.staging import marketplace, storefront
from tillbook.streaming.sinks import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    run_stream,
    state_on_disk,
)


def stream_daily_pnl(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain `live_daily_pnl` as orders, refunds, shipments and ad metrics arrive.

    The streaming state holds running totals per day, including days with no orders yet. Each
    micro-batch recomputes the P&L for all days from those totals, so tax is rounded only once and
    early refunds stay in state until their day has an order.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse.of(spark, target)
    streams = {
        source_name: sources.stream(source_name, pace.files_per_batch)
        for source_name in LEDGER_SOURCES
    }

    def process_batch(daily_totals: DataFrame, _: int) -> None:
        warehouse["live_daily_pnl"].replace(
            pnl.finalize_daily_pnl(daily_totals, settings.tax_rate)
        )

    running_totals = pnl.aggregate_daily_totals(sources.replacing(**streams))
    return run_stream(
        running_totals, warehouse, "live_daily_pnl", process_batch, pace, "complete"
    )


def stream_paid_revenue(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain daily `paid_revenue`, counting only orders whose latest version is paid.

    Order versions are upserted into a stored table and the affected days are re-aggregated, so
    an order that is cancelled or moves to another date is removed from its previous day's totals.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse.of(spark, target)
    orders = merged_orders(warehouse["paid_revenue_orders"])
    revenue_table = warehouse["paid_revenue"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        orders.merge(batch_df)
        changed_days = orders.days_changed_since(revenue_table.note("rows_version", 0))
        daily_revenue = _aggregate_daily_paid_revenue(orders.table.read(changed_days))
        if revenue_table.exists():
            daily_revenue = union_by_name(
                daily_revenue,
                revenue_table.read().filter(~day_key("order_date").isin(changed_days)),
            )
        revenue_table.replace(
            daily_revenue.hint("rebalance"), rows_version=orders.table.latest().number
        )

    order_versions = union_by_name(
        *(
            sources.stream(source_name, pace.files_per_batch)
            for source_name in ORDER_SOURCES
        )
    )
    order_versions = order_versions.select(
        columns_through("raw_orders", "total_shipping_price_set")
    )
    return run_stream(order_versions, warehouse, "paid_revenue", process_batch, pace)


def stream_marketplace_hourly(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain `marketplace_hourly` sales, deduplicating redelivered line items.

    The state tracks the first and last batch in which each distinct line appeared. Unlike
    `dropDuplicates`, this aggregation collapses large numbers of duplicates before the shuffle.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse.of(spark, target)
    hourly_table = warehouse["marketplace_hourly"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if hourly_table.note("batch") == batch_id:
            # This batch was already applied, but it must be consumed for Spark to commit the state.
            batch_df.write.format("noop").mode("append").save()
            return
        entries = _to_hourly_entries(
            batch_df.filter(F.col("first_batch") == F.col("last_batch"))
        )
        entries = (
            union_by_name(hourly_table.read(), entries)
            if hourly_table.exists()
            else entries
        )
        agg_exprs = [
            *integer_totals("lines"),
            *amount_totals("gross_revenue", "discounts"),
        ]
        hourly_table.replace(
            entries.groupBy("hour_start").agg(*agg_exprs), batch=batch_id
        )

    raw_shipments = sources.stream("raw_market_shipments", pace.files_per_batch)
    lines = raw_shipments.filter(marketplace.has_order()).drop(EXTRACTED_AT)
    # In a streaming query this is the batch timestamp, which stays the same when a batch is replayed.
    timestamped_lines = lines.withColumn("batch_time", F.current_timestamp())
    distinct_lines = timestamped_lines.groupBy(lines.columns).agg(
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("last_batch"),
    )
    with state_on_disk(spark):
        return run_stream(
            distinct_lines,
            warehouse,
            "marketplace_hourly",
            process_batch,
            pace,
            "update",
        )


def _aggregate_daily_paid_revenue(raw_orders: DataFrame) -> DataFrame:
    orders_by_date = storefront.orders(raw_orders).groupBy("order_date")
    return orders_by_date.agg(
        F.count("*").alias("orders"), *amount_totals("gross_revenue", "discounts")
    )


def _to_hourly_entries(lines: DataFrame) -> DataFrame:
    return lines.select(
        hour_of(read_time("purchase_date")).alias("hour_start"),
        F.lit(1).alias("lines"),
        decimal_or_zero("item_price").alias("gross_revenue"),
        decimal_or_zero("item_promotion_discount").alias("discounts"),
    ).dropna(subset="hour_start")
