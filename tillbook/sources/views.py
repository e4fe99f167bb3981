"""Session catalog views that expose the models to SQL users and dashboards."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def create_view(
    spark: SparkSession,
    view_name: str,
    schema: StructType,
    query: str,
    description: str,
) -> None:
    """Create or replace a view over a query, using the schema's column names and comments."""
    columns = ", ".join(
        f"`{field.name}` COMMENT {quote_literal(field.metadata.get('comment', ''))}"
        for field in schema
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} ({columns}) COMMENT {quote_literal(description)} AS {query}"
    )


def create_parquet_view(
    spark: SparkSession,
    view_name: str,
    schema: StructType,
    paths: Sequence[str],
    description: str,
) -> None:
    """Create or replace a view over the union of the given Parquet directories."""
    null_columns = ", ".join(
        f"NULL::{f.dataType.simpleString()} AS `{f.name}`" for f in schema
    )
    scans = [f"SELECT * FROM {parquet_relation(path)}" for path in paths]
    query = " UNION ALL ".join(scans) or f"SELECT {null_columns} LIMIT 0"
    create_view(spark, view_name, schema, query, description)


def parquet_relation(path: str) -> str:
    """Return the SQL table reference for a Parquet file or directory."""
    return f"parquet.`{path.replace('`', '``')}`"


def quote_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
