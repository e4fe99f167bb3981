"""Deduplicate connector records by keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.schemas import EXTRACTED_AT

# Columns that order record versions, by precedence. Only orders have `updated_at`.
VERSION_COLUMNS = ("updated_at", EXTRACTED_AT)


def newest(
    df: DataFrame, key: Sequence[str], through: str | None = None, **extra_aggs: Column
) -> DataFrame:
    """Return the latest record per key, by update time, extraction time, then highest row values.

    This uses an aggregate, so each task reduces to one row per key before the shuffle and keys
    with many versions cause no skew. Null keys are grouped together.

    Args:
        through: The last column the caller needs. Later columns could only break ties between
            otherwise identical rows, so they are not read and are returned as null.
        extra_aggs: Additional aggregates over all rows of the key, by output column name.
    """
    columns = df.columns
    version_cols = [name for name in VERSION_COLUMNS if name in columns]
    required_cols = (
        columns if through is None else columns[: columns.index(through) + 1]
    )
    order_cols = [
        name for name in dict.fromkeys(version_cols + required_cols) if name not in key
    ]
    exprs = {name: f"CAST(NULL AS {data_type})" for name, data_type in df.dtypes}
    exprs |= {name: name for name in key} | {
        name: f"newest.{name}" for name in order_cols
    }
    extra_cols = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return (
        df.groupBy(*key)
        .agg(F.max(F.struct(*order_cols)).alias("newest"), *extra_cols)
        .selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items()), *extra_aggs)
    )


def get_latest_by_id(df: DataFrame, through: str | None = None) -> DataFrame:
    """Return the latest record for each non-null `id`."""
    return newest(df.filter(F.col("id").isNotNull()), ["id"], through)
