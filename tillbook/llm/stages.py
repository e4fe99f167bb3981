"""Pipeline stages that turn raw documents into training sequences.

Each stage takes a session, the previous stage's output and the corpus folder. All but the last
preserve the input columns, so stages can be added or removed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import packing, secret_scan
from tillbook.llm.corpus import read_table, tokenizer_file
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.passages import remove_repeated_passages
from tillbook.llm.quality import filter_by_quality
from tillbook.llm.reports import BYTE_PAIR_VOCABULARY, build_quality_rules
from tillbook.llm.secret_examples import generate_synthetic_findings
from tillbook.runtime import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop low-quality, null, empty and very short texts, training on the labels in `folder`."""
    return filter_by_quality(docs, build_quality_rules(spark, folder))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per cluster and all rows without words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, and drop documents left empty."""
    return remove_repeated_passages(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials. No rows are dropped, and texts without credentials are unchanged."""
    return secret_scan.mask_secrets(
        docs, secret_scan.fit_secret_filter(generate_synthetic_findings(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's ids, checksum and sequence position."""
    pieces = packing.tokenize_into_pieces(docs, tokenizer_file(BYTE_PAIR_VOCABULARY))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


def run_stages(
    spark: SparkSession, folder: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Apply the named stages to the folder's documents, materializing each result as Parquet."""
    docs = read_table(spark, folder, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
