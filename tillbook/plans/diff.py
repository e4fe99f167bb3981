"""Compare a candidate build with the published reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import union_by_name
from tillbook.plans.build import Build
from tillbook.plans.models import TABLES
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.catalog import Source
from tillbook.sources.warehouse import Target, Warehouse

# Key columns used to group each report's rows for comparison.
REPORT_KEYS = {
    "daily_pnl": ("date", "platform"),
    "monthly_pnl": ("month", "platform"),
    "creative_performance": ("creative_id",),
    "halo_correlations": ("lag_days",),
}

ROW_COUNT_COLUMNS = ("rows_before", "rows_after")


def build_diff(
    spark: SparkSession,
    source: Source,
    target: Target,
    settings: Settings = DEFAULT_SETTINGS,
    candidate: Target = None,
) -> DataFrame:
    """Build candidate reports and return the keys where they differ from the published reports.

    The published tables in `target` are not modified. The new tables are written to `candidate`.
    """
    candidate_build = Build(spark, source, candidate, settings).run(TABLES)
    return compare_builds(spark, target, candidate_build.warehouse)


def compare_builds(spark: SparkSession, before: Target, after: Target) -> DataFrame:
    """Return one row per report and key whose rows were `added`, `removed` or `changed`.

    Duplicate rows are significant; row order and the build timestamp are ignored. Each changed key
    lists the columns whose values differ, or all columns if its row count changed. The differing
    rows and their before and after counts are registered as the temp views `diff_<report>`.
    """
    warehouses = Warehouse.of(spark, before), Warehouse.of(spark, after)
    diff_dfs = []
    for model, key_columns in REPORT_KEYS.items():
        counts_df = _count_rows_by_version(
            *(wh[model].read().drop("calculated_at") for wh in warehouses)
        )
        counts_df.filter(_counts_differ()).createOrReplaceTempView(f"diff_{model}")
        diff_dfs.append(
            _find_changed_keys(counts_df, key_columns).select(
                F.lit(model).alias("model"), "*"
            )
        )
    return union_by_name(*diff_dfs)


def _count_rows_by_version(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in the before and after versions."""
    combined_df = union_by_name(before_df.withColumn("is_old", F.lit(True)), after_df)
    before_count = F.count("is_old")
    count_exprs = before_count.alias("rows_before"), (
        F.count("*") - before_count
    ).alias("rows_after")
    return combined_df.groupBy(before_df.columns).agg(*count_exprs)


def _find_changed_keys(counts_df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    """Return the keys whose rows differ, with the change type and changed columns.

    Value counts per column are compared separately, since rows can differ when no single column does.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ROW_COUNT_COLUMNS]
    compared_columns = [
        name for name in counts_df.columns if name not in ROW_COUNT_COLUMNS
    ]
    string_columns = [
        F.col(name).cast("string").alias(name) for name in compared_columns
    ]
    has_change = F.bool_or("has_change").alias("has_change")
    changed_keys_df = (
        counts_df.withColumn("has_change", _counts_differ())
        .unpivot(
            [*key_columns, *ROW_COUNT_COLUMNS, "has_change"],
            string_columns,
            "column_name",
            "value",
        )
        .groupBy(*key_columns, "column_name", "value")
        .agg(*sum_exprs, has_change)
        .withColumn("changed", F.when(_counts_differ(), F.col("column_name")))
        .groupBy(*key_columns)
        .agg(
            *sum_exprs,
            has_change,
            F.sort_array(F.collect_set("changed")).alias("changed"),
        )
        .filter("has_change")
    )
    change_type = F.when(F.col("rows_before") == 0, "added").when(
        F.col("rows_after") == 0, "removed"
    )
    key_parts = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in key_columns
    )
    return changed_keys_df.select(
        F.concat_ws("|", *key_parts).alias("row_key"),
        change_type.otherwise("changed").alias("change"),
        *(
            F.expr(f"{name} DIV {len(compared_columns)}").alias(name)
            for name in ROW_COUNT_COLUMNS
        ),
        F.when(change_type.isNull(), F.array_join("changed", ",")).alias(
            "changed_columns"
        ),
    )


def _counts_differ() -> Column:
    return F.col("rows_before") != F.col("rows_after")
