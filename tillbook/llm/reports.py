"""Reports that run each corpus operator over a full table with default settings.

The corpus folder contains the `documents`, `labels`, `embeddings` and `conversations` Parquet
tables. Ids and spans are summarized as counts and checksums so that results are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    chat,
    languages,
    packing,
    quality,
    search,
    secret_scan,
    sentence_pieces,
)
from tillbook.llm.corpus import read_table, tokenizer_file
from tillbook.llm.license_templates import FAMILY_PHRASES
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.near_duplicates import group_near_duplicates
from tillbook.llm.passages import find_repeated_passages
from tillbook.llm.secret_examples import generate_synthetic_findings
from tillbook.llm.word_cache import TOKEN_DTYPE

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"

QUERY_SAMPLE_INTERVAL = 50
NUM_FOLDS = 5


def license_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's license matches: family phrase positions, labels and top score."""

    def join_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches.label)), ",")

    scanned = scan_licenses(read_table(spark, folder, "documents"))
    families = [phrase.label for phrase in FAMILY_PHRASES]
    family_matches = F.filter("matches", lambda match: match.label.isin(families))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("bigint").alias("n_base"),
        F.array_min(family_matches.start).alias("first_word"),
        F.array_max(family_matches.start).alias("last_word"),
        join_labels(family_matches).alias("base_labels"),
        join_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    model = tokenizer_file(SENTENCEPIECE_MODEL)
    encoded = sentence_pieces.encode(read_table(spark, folder, "documents"), model)
    return sentence_pieces.decode(encoded, model).select(
        "doc_id",
        (F.length("ids") / TOKEN_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five inner-product matches for each embedding whose id is divisible by 50."""
    vectors = search.quantize(read_table(spark, folder, "embeddings"))
    return search.top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Build one training example per assistant turn in each conversation."""
    return chat.expand_replies(read_table(spark, folder, "conversations"))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Checksum each conversation's turns and trainable text, as parsed back from its examples."""
    examples = chat.expand_replies(turns)
    # Aggregate separately so that only examples from long conversations are shuffled again.
    unshared = examples.filter("NOT is_shared")
    shared = examples.filter("is_shared")
    return _conversation_checksums(unshared).union(_conversation_checksums(shared))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect and mask each document's secrets with a random forest fitted on synthetic findings."""
    forest = secret_scan.fit_secret_filter(generate_synthetic_findings(spark))
    return secret_scan.scan_secrets(read_table(spark, folder, "documents"), forest)


def build_quality_rules(spark: SparkSession, folder: str) -> quality.QualityRules:
    """Build the default quality rules with a model fitted on the folder's labelled documents."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return quality.QualityRules(quality.fit_quality_model(docs, labels))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main statistics, quality filter result and model score."""
    docs = read_table(spark, folder, "documents")
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = quality.score_quality(docs, build_quality_rules(spark, folder))
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "score")


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packed sequence, offset and token id checksum of each document chunk."""
    docs = read_table(spark, folder, "documents")
    chunks = packing.tokenize_into_pieces(docs, tokenizer_file(BYTE_PAIR_VOCABULARY))
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding one fold in five (`held_out`) from training."""
    docs = read_table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS
    model = languages.fit_languages(docs.filter(fold != 0))
    return languages.identify_languages(docs, model).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        "lang_pred",
        "score",
        F.array_join("languages.lang", ",").alias("languages"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a minimum similarity of 0.8."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages, returning each document's text, removed spans and their total size."""
    deduped = find_repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return deduped.select(
        "doc_id", "text", removed.cast("bigint").alias("removed_chars"), "removed"
    )


def _conversation_checksums(examples: DataFrame) -> DataFrame:
    parsed = examples.select(
        "conv_id",
        F.when(F.col("is_whole"), chat.parse_turns(F.col("text"))).alias("turns"),
        F.struct("n_turns", chat.extract_trainable_text().alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply")).getField("text"), "").alias(
            "replies"
        ),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("replies").cast("bigint").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
