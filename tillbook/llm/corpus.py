"""Helpers for reading a corpus and updating document text while preserving other columns."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.runtime import materialize


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def text_digest(column: str = "text") -> Column:
    """Return the 128-bit MD5 digest of the sanitized text, for use as a join key."""
    return F.unhex(F.md5(sanitize_text(column))).alias("digest")


def wrap_documents(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest each document in a `doc` struct to avoid name collisions with intermediate columns."""
    return docs_df.select(F.struct("*").alias("doc"), *extra_cols)


def unwrap_documents(
    wrapped_df: DataFrame, new_text: Column | None = None
) -> DataFrame:
    """Reverse `wrap_documents`. A non-null `new_text` replaces `text` and updates `n_chars`."""
    doc = F.col("doc")
    if new_text is not None:
        doc_schema = wrapped_df.schema["doc"].dataType
        updated_doc = doc.withField("text", new_text)
        if "n_chars" in doc_schema.names:
            length = F.length(new_text).cast(doc_schema["n_chars"].dataType)
            updated_doc = updated_doc.withField("n_chars", length)
        doc = F.when(new_text.isNull(), doc).otherwise(updated_doc)
    return wrapped_df.select(doc.alias("doc")).select("doc.*")


def assign_row_ids(df: DataFrame, id_column: str, label: str) -> DataFrame:
    """Assign each row a unique ID and materialize the result to keep IDs stable across retries."""
    return materialize(df.withColumn(id_column, F.monotonically_increasing_id()), label)
