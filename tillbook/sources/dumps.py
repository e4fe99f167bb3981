"""Ingest JSON Lines files from connectors into typed raw tables."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillbook.functions.documents import STRICT_JSON_OPTIONS, is_single_json_value
from tillbook.functions.money import zero_if_null, integer_total
from tillbook.operators.frames import union_by_name
from tillbook.runtime import map_concurrently
from tillbook.sources.catalog import Sources
from tillbook.sources.schemas import EXTRACTED_AT, SCHEMAS, SYNC_KEYS
from tillbook.sources.warehouse import Target, Warehouse

BROKEN_LINE = "broken_line"
BROKEN_FILE = "broken_file"
OUTCOME = "outcome"

# A task falls back to sorting at this many open files, so use the number of outcomes plus one.
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_FILE_WRITERS = "3"


class RawZone:
    """One raw table per source, each with a quarantine for malformed lines.

    A line is valid only if it is exactly one record that matches the table's schema and has an
    extraction timestamp.

    Loaded and rejected rows are partitions of one streaming file sink, so each file is parsed
    once. Spark's checkpoint and sink log guarantee exactly-once ingestion, even after a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: Target,
        tables: Collection[str] = tuple(SYNC_KEYS),
    ) -> None:
        self.spark = spark
        self.warehouse = Warehouse.of(spark, target)
        self.tables = tables

    def load(self, dump_dir: str) -> None:
        """Incrementally load new files, uncompressed or `.gz`, from `<dump_dir>/<table>/`."""
        with _concurrent_file_writers(self.spark):
            map_concurrently(
                self.spark,
                lambda name: self._load(name, f"{dump_dir}/{name}"),
                self.tables,
            )

    def table(self, name: str) -> DataFrame:
        """Return the valid records loaded so far."""
        return (
            self._stored(name)
            .filter(F.col(OUTCOME) == "loaded")
            .select(SCHEMAS[name].names)
        )

    def sources(self, base_sources: Sources) -> Sources:
        """Return `base_sources` with the loaded tables applied as overrides."""
        return base_sources.replacing(
            **{name: self.table(name) for name in self.tables}
        )

    def quarantine(self) -> DataFrame:
        """Return the `source`, `file` and `text` of every rejected line."""
        return union_by_name(*map(self._rejected, self.tables))

    def profile(self) -> DataFrame:
        """Return loaded and rejected counts per source, with control totals for reconciliation."""
        return union_by_name(*map(self._profile, self.tables))

    def _load(self, name: str, folder: str) -> None:
        lines_df = self.spark.readStream.text(folder).filter(F.trim("value") != "")
        options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": BROKEN_LINE}
        parsed = F.from_json(
            "value", _with_string_fields(SCHEMAS[name], BROKEN_LINE), options
        )
        is_malformed = F.isnotnull(f"record.{BROKEN_LINE}") | F.isnull(
            f"record.{EXTRACTED_AT}"
        )
        record = F.when(is_single_json_value("value"), parsed).alias("record")
        routed_df = lines_df.select("value", "_metadata.file_path", record).select(
            *(f"record.{column}" for column in SCHEMAS[name].names),
            F.when(is_malformed, F.col("value")).alias(BROKEN_LINE),
            F.when(is_malformed, F.col("file_path")).alias(BROKEN_FILE),
            F.when(is_malformed, "rejected").otherwise("loaded").alias(OUTCOME),
        )
        writer = routed_df.writeStream.partitionBy(OUTCOME).trigger(availableNow=True)
        writer = writer.option("compression", "zstd")
        checkpoint = self.warehouse.stream_checkpoint(name)
        writer.start(
            self._path(name), "parquet", checkpointLocation=checkpoint
        ).awaitTermination()

    def _path(self, name: str) -> str:
        return f"{self.warehouse.folder}/{name}"

    def _stored(self, name: str) -> DataFrame:
        schema = _with_string_fields(SCHEMAS[name], BROKEN_LINE, BROKEN_FILE, OUTCOME)
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _rejected(self, name: str) -> DataFrame:
        rejected_df = self._stored(name).filter(F.col(OUTCOME) == "rejected")
        return rejected_df.select(F.lit(name), BROKEN_FILE, BROKEN_LINE).toDF(
            "source", "file", "text"
        )

    def _profile(self, name: str) -> DataFrame:
        is_loaded = F.col(OUTCOME) == "loaded"
        schema = SCHEMAS[name]
        null_count = sum(F.isnull(column).cast("int") for column in schema.names)
        string_columns = [
            field.name for field in schema if isinstance(field.dataType, StringType)
        ]
        char_count = sum(
            zero_if_null(F.length(column)).cast("bigint") for column in string_columns
        )
        return self._stored(name).agg(
            F.lit(name).alias("source"),
            F.count_if(is_loaded).alias("rows_loaded"),
            F.count_if(~is_loaded).alias("lines_rejected"),
            integer_total(F.when(is_loaded, null_count)).alias("null_values"),
            integer_total(F.when(is_loaded, char_count)).alias("text_chars"),
            F.max(F.when(is_loaded, F.col(EXTRACTED_AT))).alias("last_extracted_at"),
        )


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already sets a limit.

    By default Spark sorts each task's rows by partition column first, so large tasks spill to disk.
    """
    was_unset = spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None
    if was_unset:
        spark.conf.set(MAX_FILE_WRITERS_KEY, MAX_FILE_WRITERS)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(MAX_FILE_WRITERS_KEY)


def _with_string_fields(schema: StructType, *names: str) -> StructType:
    extended_schema = StructType(list(schema))
    for name in names:
        extended_schema.add(name, StringType())
    return extended_schema


def load_dump_files(
    spark: SparkSession, dump_dir: str, target: Target = None
) -> DataFrame:
    """Load new files from `<dump_dir>/<table>/`, quarantine malformed lines, return the profile."""
    raw_zone = RawZone(spark, target)
    raw_zone.load(dump_dir)
    return raw_zone.profile()
