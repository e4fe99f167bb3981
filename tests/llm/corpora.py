"""Synthetic documents: generated text, and edge-case rows that every operator must handle."""

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import create_small_dataframe

SYLLABLES = "an ble ed en er ha in ly nd on or ou re sh st th ti wh".split()

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc words width place hash row row_key digest node label key keys score scores kept ids path"
    " candidates gaps masked removed remainder order_id text_hash length offset piece a.b"
).split()


def generate_words(seed: int, num_words: int, syllables=SYLLABLES) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 60, syllables=SYLLABLES) -> str:
    """Generate synthetic text made of ten-word sentences."""
    words = generate_words(seed, num_words, syllables)
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


def reference_split_words(text: str | None, lower: bool = False) -> list[str]:
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "Ünï ÇÖDE x y 😀 漢字かな \x00 ▁▁ İK"),
    (9005, generate_text(9005, 30_000)),
    (9006, "z" * 20_000),
    (9007, generate_text(9007)),
    (9007, generate_text(9007)),
    (9008, generate_text(9008)),
    (9008, generate_text(9009)),
    (None, generate_text(9010)),
    (None, generate_text(9011)),
    (None, None),
    (-5, "One"),
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows with extra columns added."""
    docs_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3, "doc_id")
    metadata_cols = [
        F.lit(None).cast("string").alias("lang"),
        F.when(F.col("doc_id") % 2 == 0, "web").alias("source"),
        F.length("text").cast("bigint").alias("n_chars"),
    ]
    return docs_df.select(
        "*", *metadata_cols, *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )
