"""Resolve logical source table names to their storage locations."""

import os
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.runtime import map_concurrently
from tillbook.sources.folders import Folder
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.views import parquet_relation

CATALOG_PREFIX = "table:"


class MissingSourceError(Exception):
    """Raised when a source table or a required column does not exist."""


class Sources:
    """The source tables of a run, each read with its declared schema.

    A table is read from `<folder>/<name>.parquet` unless `overrides` specifies another location:
    a Parquet path (absolute or relative to the folder), `table:<name>` for a table in the
    session catalog, or a DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike | None = None,
        overrides: Mapping[str, str | DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = None if folder is None else os.fspath(folder).rstrip("/")
        self.overrides = dict(overrides or {})
        if unknown := sorted(self.overrides.keys() - SCHEMAS.keys()):
            raise ValueError(f"not source tables: {', '.join(unknown)}")

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Sources":
        """Normalize a job's `source` argument, a folder or an existing instance, to `Sources`."""
        return source if isinstance(source, cls) else cls(spark, source)

    def replacing(self, **overrides: str | DataFrame) -> "Sources":
        """Return a copy with the given table overrides applied."""
        return Sources(self.spark, self.folder, self.overrides | overrides)

    def __getitem__(self, name: str) -> DataFrame:
        location = self._place(name)
        if isinstance(location, str):
            with _raise_if_source_missing(name):
                return self.spark.read.schema(SCHEMAS[name]).parquet(location)
        if location.dtypes == [
            (f.name, f.dataType.simpleString()) for f in SCHEMAS[name]
        ]:
            return location
        columns = {column: F.col(column) for column in location.columns}
        return location.select(
            [
                columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                for f in SCHEMAS[name]
            ]
        )

    def has(self, name: str) -> bool:
        """Return whether a table has an override or exists in the source folder."""
        if name in self.overrides:
            return True
        return self.folder is not None and Folder(self.spark, self.folder).exists(
            f"{name}.parquet"
        )

    def relation(self, name: str) -> str:
        """Return a SQL relation that reads the table's current data from any session."""
        location = self.overrides.get(name, "")
        if isinstance(location, DataFrame):
            raise MissingSourceError(
                f"{name} is a DataFrame, which no other session can read"
            )
        if location.startswith(CATALOG_PREFIX):
            return location.removeprefix(CATALOG_PREFIX)
        return parquet_relation(Folder(self.spark, self._place(name)).path)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a stream of the Parquet files that land at its path, oldest first."""
        location = self._place(name)
        if not isinstance(location, str):
            raise MissingSourceError(f"{name} can only be streamed from a path")
        if not Folder(self.spark, location).exists("."):
            raise MissingSourceError(
                f"{name} cannot be read: {location} does not exist"
            )
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # Wrapping the basename in a brace glob lets the path be a single file or a folder.
        parent, _, basename = location.rstrip("/").rpartition("/")
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            f"{parent}/{{{basename}}}"
        )

    def require(self, required_columns: Mapping[str, Collection[str]]) -> None:
        """Raise `MissingSourceError` if any required table or column is missing.

        With an explicit schema, a missing column is read as nulls and would look like zero sales.
        """

        def check_table(name: str) -> str | None:
            try:
                location = self._place(name)
                with _raise_if_source_missing(name):
                    df = (
                        self.spark.read.parquet(location)
                        if isinstance(location, str)
                        else location
                    )
            except MissingSourceError as error:
                return str(error)
            missing_columns = sorted(set(required_columns[name]) - set(df.columns))
            return (
                f"{name} lacks {', '.join(missing_columns)}"
                if missing_columns
                else None
            )

        if errors := list(
            filter(None, map_concurrently(self.spark, check_table, required_columns))
        ):
            raise MissingSourceError("; ".join(errors))

    def _place(self, name: str) -> str | DataFrame:
        location = self.overrides.get(name, f"{name}.parquet")
        if isinstance(location, DataFrame):
            return location
        if location.startswith(CATALOG_PREFIX):
            with _raise_if_source_missing(name):
                return self.spark.table(location.removeprefix(CATALOG_PREFIX))
        if location.startswith("/") or ":/" in location:
            return location
        if self.folder is None:
            raise MissingSourceError(f"no place is given for {name}")
        return f"{self.folder}/{location}"


Source = str | os.PathLike | Sources


@contextmanager
def _raise_if_source_missing(name: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        raise MissingSourceError(
            f"{name} cannot be read: {str(error).splitlines()[0]}"
        ) from error
