"""Incremental refresh and backfill of selected dates in a stored daily P&L table."""

import operator
from collections.abc import Collection, Mapping
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import UNDATED, day_key, start_of_business, time_literal
from tillbook.incremental.batches import Batch, pending_batches
from tillbook.incremental.merging import MergedTable
from tillbook.incremental.syncs import merged_orders
from tillbook.marts import pnl
from tillbook.operators.frames import SCAN_RANGES
from tillbook.runtime import map_concurrently
from tillbook.settings import DEFAULT_SETTINGS, InvalidSettingsError, Settings
from tillbook.sources.catalog import Source, Sources
from tillbook.sources.schemas import ORDER_SOURCES
from tillbook.sources.warehouse import StoredTable, Target, Warehouse
from tillbook.staging import marketplace, storefront

ONE_DAY = timedelta(days=1)

# Feeds whose rows only add to daily totals, mapped to their ledger entry builders.
ADDITIVE_FEEDS = {
    "raw_refunds": pnl.returns,
    "raw_insights": pnl.ad_spend,
    "raw_market_shipments": pnl.marketplace_sales,
}


def daily_pnl_incremental_refresh(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert new order syncs into `current_orders` and refresh the affected P&L dates.

    `current_daily_pnl` counts the latest version of each order once and matches a full rebuild.
    Only the old and new dates of changed orders are recomputed, along with dates that have new
    refunds, spend or shipments. An updated cost list applies to those dates only.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse.of(spark, target)
    orders = merged_orders(warehouse["current_orders"])
    pnl_table = warehouse["current_daily_pnl"]
    for feed in ORDER_SOURCES:
        for batch in pending_batches(sources[feed], feed, orders.table):
            orders.merge(batch.rows, **batch.progress)
        refresh_changed_days(sources, orders, pnl_table, settings)
    return pnl.latest_first(pnl_table.read())


def refresh_changed_days(
    sources: Sources,
    orders: MergedTable,
    pnl_table: StoredTable,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Refresh the daily P&L from the stored orders and additive feeds, and checkpoint progress.

    The table is fully rebuilt on the first run and whenever the tax rate changes.
    """
    deliveries = _get_new_deliveries(sources, pnl_table)
    tax_rate = settings.tax_rate
    progress = {
        "orders_version": orders.table.latest().number,
        "tax_rate": str(tax_rate),
    }
    for batch in deliveries.values():
        progress |= batch.progress
    if pnl_table.note("tax_rate") != str(tax_rate):
        full_sources = sources.replacing(raw_orders=orders.table.read())
        pnl_table.replace(
            pnl.build_daily_pnl(full_sources, tax_rate=tax_rate), **progress
        )
        return

    affected_days = _get_affected_days(deliveries, sources)
    pnl_df = pnl_table.read()
    affected_days[storefront.PLATFORM].update(
        orders.days_changed_since(pnl_table.note("orders_version"))
    )
    if storefront_days := affected_days[storefront.PLATFORM]:
        affected_orders = orders.table.read(storefront_days)
        pruned_sources = _prune_to_days(sources, storefront_days).replacing(
            raw_orders=affected_orders
        )
        recomputed_df = pnl.build_daily_pnl(
            pruned_sources, pnl.STOREFRONT_ENTRIES, tax_rate
        )
        pnl_df = _replace_where(
            pnl_df,
            recomputed_df,
            _matches_platform_days(storefront.PLATFORM, storefront_days),
        )
    if marketplace_days := affected_days[marketplace.PLATFORM]:
        pruned_sources = (
            sources
            if UNDATED in marketplace_days
            else _prune_to_days(sources, marketplace_days)
        )
        recomputed_df = pnl.build_daily_pnl(
            pruned_sources, [pnl.marketplace_sales], tax_rate
        )
        pnl_df = _replace_where(
            pnl_df,
            recomputed_df,
            _matches_platform_days(marketplace.PLATFORM, marketplace_days),
        )
    if storefront_days or deliveries:
        pnl_table.replace(pnl_df, **progress)


def backfill_daily_pnl(
    spark: SparkSession,
    source: Source,
    target: Target,
    start_date: date,
    end_date: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recompute `daily_pnl` from `start_date` through `end_date` to include late-arriving rows.

    Rows outside the range are unchanged, so the tax rate must match theirs. Returns the full table.
    """
    if start_date > end_date:
        raise InvalidSettingsError(
            f"the range ends before it starts: {start_date} to {end_date}"
        )
    sources = Sources.of(spark, source)
    pnl_table = Warehouse.of(spark, target)["daily_pnl"]
    stored_df = pnl_table.read()
    if pnl_table.note("tax_rate") != str(settings.tax_rate):
        raise InvalidSettingsError(
            f"the stored table has the tax rate {pnl_table.note('tax_rate')}"
        )

    recomputed_df = pnl.build_daily_pnl(
        prune_to_date_ranges(sources, (start_date, end_date)),
        tax_rate=settings.tax_rate,
    )
    pnl_table.replace(
        _replace_where(
            stored_df,
            recomputed_df,
            F.isnotnull("date") & F.col("date").between(start_date, end_date),
        )
    )
    pnl_table.read().createOrReplaceTempView("daily_pnl")
    return pnl.latest_first(pnl_table.read())


def prune_to_date_ranges(sources: Sources, *date_ranges: tuple[date, date]) -> Sources:
    """Filter out source rows that are definitely outside all the given business date ranges.

    Predicates use raw columns to enable file skipping. ISO timestamps sort lexicographically,
    except those with leading spaces, which sort before any digit and are always kept.
    """
    if any(end_date == date.max for _, end_date in date_ranges):
        return sources
    time_ranges = [
        tuple(map(start_of_business, (start_date, end_date + ONE_DAY)))
        for start_date, end_date in date_ranges
    ]
    created_at_filter = reduce(
        operator.or_,
        (
            F.col("created_at").between(*map(time_literal, bounds))
            for bounds in time_ranges
        ),
    )

    def build_string_date_filter(name: str) -> Column:
        range_filters = (
            F.col(name).between(str(start.date()), f"{end.date()}~")
            for start, end in time_ranges
        )
        return reduce(operator.or_, range_filters, F.col(name) < "0")

    return sources.replacing(
        raw_orders=sources["raw_orders"].filter(created_at_filter),
        raw_refunds=sources["raw_refunds"].filter(created_at_filter),
        raw_market_shipments=sources["raw_market_shipments"].filter(
            build_string_date_filter("purchase_date")
        ),
        raw_insights=sources["raw_insights"].filter(
            build_string_date_filter("date_start")
        ),
    )


def _prune_to_days(sources: Sources, days: Collection[str]) -> Sources:
    dated_keys = sorted(set(days) - {UNDATED})
    # Timestamps at the start of year 1, a common placeholder, have a business date before `date.min`.
    if not dated_keys or dated_keys[0] < str(date.min):
        return sources
    dates = list(map(date.fromisoformat, dated_keys))
    gaps = [
        (prev_date, next_date)
        for prev_date, next_date in pairwise(dates)
        if next_date - prev_date > ONE_DAY
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: SCAN_RANGES - 1]
    bounds = sorted(
        [dates[0], *(day for gap in largest_gaps for day in gap), dates[-1]]
    )
    return prune_to_date_ranges(sources, *zip(bounds[::2], bounds[1::2]))


def _get_new_deliveries(sources: Sources, pnl_table: StoredTable) -> dict[str, Batch]:
    """Return the batches not yet applied to the daily P&L table, keyed by feed."""
    pending = map_concurrently(
        sources.spark,
        lambda feed: pending_batches(sources[feed], feed, pnl_table),
        ADDITIVE_FEEDS,
    )
    return {
        feed: batch
        for feed, batches in zip(ADDITIVE_FEEDS, pending)
        for batch in batches
    }


def _get_affected_days(
    deliveries: Mapping[str, Batch], sources: Sources
) -> dict[str, set[str]]:
    """Return the day keys affected by the deliveries, grouped by platform."""
    affected_days: dict[str, set[str]] = {
        storefront.PLATFORM: set(),
        marketplace.PLATFORM: set(),
    }
    for feed, batch in deliveries.items():
        entries = ADDITIVE_FEEDS[feed](sources.replacing(**{feed: batch.rows}))
        for platform, day in (
            entries.select("platform", day_key("date")).distinct().collect()
        ):
            affected_days[platform].add(day)
    return affected_days


def _matches_platform_days(platform: str, days: set[str]) -> Column:
    return (F.col("platform") == platform) & day_key("date").isin(days)


def _replace_where(
    stored_df: DataFrame, recomputed_df: DataFrame, condition: Column
) -> DataFrame:
    return (
        stored_df.filter(~condition)
        .unionByName(recomputed_df.filter(condition))
        .hint("rebalance")
    )
