"""General-purpose DataFrame helpers."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

# Maximum number of range predicates in a data skipping filter.
SCAN_RANGES = 32


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a sum replaces a full outer join of sums with a single shuffle, and also
    groups null keys together.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def select_without_pushdown(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive columns while blocking predicate pushdown from downstream filters.

    Spark inlines a projected expression into each downstream filter, which would parse the same
    text repeatedly. Wrapping the projection in a generator prevents this.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def drop_nulls_without_pushdown(df: DataFrame) -> DataFrame:
    """Apply `dropna` without re-evaluating parsed columns. See `select_without_pushdown`."""
    return select_without_pushdown(df, *df.columns).dropna()


def get_value_range(df: DataFrame, column: str) -> tuple:
    """Return a column's (min, max), or (None, None) if it has no non-null values."""
    return tuple(df.agg(F.min(column), F.max(column)).collect()[0])


def build_data_skipping_filter(df: DataFrame, column: str) -> Column:
    """Build a filter that lets another table's scan skip files with none of this column's values.

    Integer columns use multiple ranges so that a single outlier id does not force a full scan.
    """
    min_value, max_value = get_value_range(df, column)
    ranges = [(min_value, max_value)]
    if isinstance(df.schema[column].dataType, IntegralType) and min_value != max_value:
        step = (max_value - min_value) / (SCAN_RANGES - 1)
        buckets = df.groupBy(F.floor(F.col(column) / step)).agg(
            F.min(column), F.max(column)
        )
        ranges = [bucket[1:] for bucket in buckets.collect()]
    return reduce(operator.or_, (F.col(column).between(*bounds) for bounds in ranges))
