"""One job per core model.

A staging job publishes a temp view that stores no data and logs the number of unparseable raw
values; with `Settings(strict=True)` it fails on them instead. A report job fully overwrites its
table, runs the table's data tests and returns the stored rows, sorted for display.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.build import Build
from tillbook.plans.models import MODELS
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.catalog import Source
from tillbook.sources.warehouse import Target


def stg_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the paid, uncancelled storefront orders with gross revenue and business date."""
    return _view(Build(spark, source, settings=settings), "stg_orders")


def stg_line_items(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the line items of valid storefront orders with their cost of goods sold."""
    return _view(Build(spark, source, settings=settings), "stg_line_items")


def stg_refunds(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the amount, tax and units of each storefront refund."""
    return _view(Build(spark, source, settings=settings), "stg_refunds")


def stg_marketplace_orders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the shipped marketplace line items with business date and sync key."""
    return _view(Build(spark, source, settings=settings), "stg_marketplace_orders")


def stg_creatives(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the ad creatives with columns renamed for reporting."""
    return _view(Build(spark, source, settings=settings), "stg_creatives")


def stg_insights(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the daily ad metrics with their purchases and purchase value."""
    return _view(Build(spark, source, settings=settings), "stg_insights")


def daily_pnl(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild profit and loss per day and platform, using `settings.tax_rate`."""
    return _build_and_read_table(Build(spark, source, target, settings), "daily_pnl")


def monthly_pnl(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild daily profit and loss, then aggregate the stored table by month and platform."""
    return _build_and_read_table(
        Build(spark, source, target, settings), "daily_pnl", "monthly_pnl"
    )


def creative_performance(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild performance metrics per creative and ad, as of `settings.run_date`."""
    return _build_and_read_table(
        Build(spark, source, target, settings), "creative_performance"
    )


def halo_correlations(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the lagged correlations between social ad spend and subsequent marketplace revenue."""
    return _build_and_read_table(
        Build(spark, source, target, settings), "halo_correlations"
    )


def _view(build: Build, view_name: str) -> DataFrame:
    return build.run([view_name]).read(view_name)


def _build_and_read_table(build: Build, *table_names: str) -> DataFrame:
    """Build the given tables and return the last one, sorted for display."""
    return MODELS[table_names[-1]].listing(build.run(table_names).read(table_names[-1]))
