"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first, so that deduplication never keeps a low-quality copy. Document-level
deduplication runs before substring deduplication, which would otherwise leave fragments of
duplicate documents behind. Secret masking runs after both, so that masks cannot make distinct
texts look like duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import stages

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("near_duplicates", stages.drop_near_copies),
    ("substring_dedup", stages.cut_repeated_passages),
    ("secret_scan", stages.mask_secrets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean a corpus folder's `documents` and return their token pieces assigned to sequences."""
    return stages.run_stages(spark, sf_dir, STAGES)
