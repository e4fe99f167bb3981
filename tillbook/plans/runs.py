"""Jobs that build, test, resume or restate several models at once."""

import dataclasses
from collections.abc import Iterable
from decimal import Decimal
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.marts import pnl
from tillbook.operators.frames import create_small_dataframe, union_by_name
from tillbook.plans.build import SKIPPED, Build
from tillbook.plans.descriptions import dictionary
from tillbook.plans.models import MODELS, TABLES, with_dependents
from tillbook.quality.rules import RULES
from tillbook.runtime import map_concurrently
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.catalog import Source
from tillbook.sources.views import quote_literal
from tillbook.sources.warehouse import Target, Warehouse

# Reduced sales tax rate for the border regions.
BORDER_TAX_RATE = Decimal("0.08")


def full_build(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish all six staging views, overwrite all four report tables and return their row counts.

    Data test failures are reported but do not trigger a rollback. Source, model and column
    descriptions are stored alongside the tables as `data_dictionary`. The build is complete on return.
    Row counts are evaluated lazily, because counting a view rescans its source.
    """
    return _count_model_rows(Build(spark, source, target, settings).run(), MODELS)


def catalog_publish(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    settings: Settings = DEFAULT_SETTINGS,
    schema: str = "reports",
) -> DataFrame:
    """Publish all ten models to a catalog schema so dashboards can query them after the job ends.

    Staging views store no data and reflect their current sources, while reports are build-time
    snapshots. All include their descriptions. The schema is created if it does not exist, and
    other objects in it are not modified.
    """
    warehouse = Warehouse(spark, Warehouse.of(spark, target).folder, schema)
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {quote_literal(warehouse.schema_folder())}"
    )
    return full_build(spark, source, warehouse, settings)


def data_dictionary(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Document every source and model column: description, type, lineage, tests and null count.

    Missing tables are built first. The result overwrites the stored data dictionary.
    """
    build = Build(spark, source, target, settings)
    relations = build.run(_find_missing_tables(build.warehouse, TABLES)).relations()

    def count_nulls(name: str) -> list[tuple]:
        df = relations[name]
        total, *non_null_counts = df.agg(
            F.count("*"), *map(F.count, df.columns)
        ).first()
        return [
            (name, column, total, total - count)
            for column, count in zip(df.columns, non_null_counts)
        ]

    join_keys = ["relation", "column_name"]
    schema = "relation string, column_name string, row_count bigint, null_count bigint"
    counts_df = create_small_dataframe(
        spark, chain(*map_concurrently(spark, count_nulls, relations)), schema
    )
    return build.store_dictionary(
        dictionary(spark, relations).join(counts_df, join_keys)
    )


def gated_build(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and test each model, skipping reports downstream of a failed data test."""
    return summarize_build(Build(spark, source, target, settings).run(gated=True))


def resume_build(spark: SparkSession, source: Source, target: Target) -> DataFrame:
    """Resume an interrupted build and report which run completed each report table."""
    build = Build(spark, source, target).resume()
    counts_df = _count_model_rows(
        build, [name for name in TABLES if build.warehouse[name].exists()]
    )
    rows = [
        (name, build.finished_in_run(name), count)
        for name, _, count in counts_df.collect()
    ]
    return create_small_dataframe(
        spark, rows, "model string, finished_in_run int, row_count bigint"
    )


def data_tests(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the rows that fail each data test, building any missing tables first.

    The failing rows are registered as the temp views `failures_<model>_<column>_<test>`.
    """
    build = Build(spark, source, target, settings)
    build.run(_find_missing_tables(build.warehouse, TABLES))
    build.test({rule.model for rule in RULES} - build.outcomes.keys())
    return get_rule_results(build)


def data_test_failures(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return every row that fails a data test, serialized as JSON so all failures share one schema."""
    build = Build(spark, source, target, settings)
    build.run(_find_missing_tables(build.warehouse, TABLES))
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    failure_dfs = [
        rule.offending_rows(build.read(rule.model)).select(
            *map(F.lit, rule.key), row_json
        )
        for rule in RULES
    ]
    return union_by_name(
        *(df.toDF("model", "column_name", "test", "row") for df in failure_dfs)
    )


def pnl_rebuild_with_tax_rate(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    settings: Settings = DEFAULT_SETTINGS,
    tax_rate: Decimal = BORDER_TAX_RATE,
) -> DataFrame:
    """Restate `daily_pnl` and its dependents at `tax_rate` and return monthly revenue and tax.

    No other table is modified. Missing tables are first built with `settings`, so that the
    warehouse's run history shows what was restated.
    """
    warehouse = Warehouse.of(spark, target)
    table_names = with_dependents("daily_pnl")
    Build(spark, source, warehouse, settings).run(
        _find_missing_tables(warehouse, table_names)
    )
    restated_build = Build(
        spark, source, warehouse, dataclasses.replace(settings, tax_rate=tax_rate)
    )
    monthly_df = pnl.latest_first(restated_build.run(table_names).read("monthly_pnl"))
    return monthly_df.select(
        "month", "platform", "net_revenue", "revenue_ex_iva", "iva_collected"
    )


def summarize_build(build: Build) -> DataFrame:
    """Return each model's status, test failure count and row count. Counts are null if skipped."""
    executed = {
        name: outcome
        for name, outcome in build.outcomes.items()
        if outcome.status != SKIPPED
    }
    failure_counts = {
        name: sum(outcome.failures.values()) for name, outcome in executed.items()
    }
    row_counts = {
        name: count for name, _, count in _count_model_rows(build, executed).collect()
    }
    rows = [
        (
            name,
            build.outcomes[name].status,
            failure_counts.get(name),
            row_counts.get(name),
        )
        for name in MODELS
        if name in build.outcomes
    ]
    schema = "model string, status string, failures bigint, row_count bigint"
    return create_small_dataframe(build.spark, rows, schema)


def get_rule_results(build: Build) -> DataFrame:
    """Return one row per data test that the build has run."""
    rows = [(*rule.key, count) for rule, count in build.failures.items()]
    schema = "model string, column_name string, test string, failures bigint"
    results_df = create_small_dataframe(build.spark, sorted(rows), schema)
    return results_df.withColumn("passed", F.col("failures") == 0)


def _find_missing_tables(warehouse: Warehouse, table_names: Iterable[str]) -> list[str]:
    return [name for name in table_names if not warehouse[name].exists()]


def _count_model_rows(build: Build, model_names: Iterable[str]) -> DataFrame:
    """Return the `row_count` of each given model, based on its data files at call time."""

    def count_rows(name: str) -> DataFrame:
        return build.read(name).select(
            F.lit(name).alias("model"),
            F.lit(MODELS[name].materialization).alias("materialization"),
            F.count("*").alias("row_count"),
        )

    schema = "model string, materialization string, row_count bigint"
    return union_by_name(
        create_small_dataframe(build.spark, [], schema), *map(count_rows, model_names)
    )
