"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new rows, so a failed job loses the data
and readers can see a partial write. Here Spark writes to a new directory, which becomes visible
only once a small JSON commit record references it. Each table supports one writer at a time.
"""

import os
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.operators.frames import create_small_dataframe
from tillbook.runtime import new_scratch_path
from tillbook.settings import InvalidSettingsError
from tillbook.sources.folders import Folder, Journal
from tillbook.sources.views import create_parquet_view

PARTITION_COLUMN = "stored_in"
UNPARTITIONED = ""
VERSIONS_DIR = "_versions"


class MissingTableError(Exception):
    """Raised when reading a stored table that has no committed version."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema, each partition's directories, and commit metadata (`notes`)."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def writes(self) -> set[str]:
        """The top-level data directories referenced by this version."""
        return {path.split("/")[0] for paths in self.folders.values() for path in paths}

    def written_since(self, version: int) -> set[str]:
        """Return the partitions with a directory (`v<version>-...`) written after `version`."""
        return {
            partition
            for partition, paths in self.folders.items()
            if any(
                int(path.partition("-")[0].removeprefix("v")) > version
                for path in paths
            )
        }


class StoredTable:
    """A versioned table stored in its own directory.

    Each write accepts `notes`, metadata that is committed with the data and carried over to later
    versions. Jobs store their progress there so that it always stays consistent with the data.
    """

    def __init__(
        self, spark: SparkSession, path: str, view_name: str | None = None
    ) -> None:
        self.spark = spark
        self._view = view_name
        self._folder = Folder(spark, path)
        self._versions = Journal(spark, f"{path}/{VERSIONS_DIR}")
        self._own_writes: set[str] = set()

    def latest(self) -> TableVersion:
        """Return the latest version, or version 0 if the table does not exist yet."""
        return TableVersion(**self._versions.latest()[1])

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest().number > 0

    def note(self, name: str, default: Any = None) -> Any:
        """Return the latest commit metadata value for `name`, or `default` if it is unset."""
        return self.latest().notes.get(name, default)

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the latest version's Parquet directories, optionally limited to `partitions`."""
        return [
            f"{self._folder.path}/{path}"
            for partition, directories in self.latest().folders.items()
            if partitions is None or partition in partitions
            for path in directories
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally limited to `partitions`."""
        if not self.exists():
            raise MissingTableError(f"no table has been written to {self._folder.path}")
        schema = StructType.fromJson(self.latest().schema)
        paths = self.paths(partitions)
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(
        self, df: DataFrame, partition_expr: Column | None = None, **notes: Any
    ) -> None:
        """Overwrite the table with `df`. `partition_expr` must yield path-safe partition values."""
        self._write(_with_partition_column(df, partition_expr), {}, notes)

    def replace_partitions(
        self,
        replaced_partitions: Collection[str],
        df: DataFrame,
        partition_expr: Column | None,
        retained_df: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Drop `replaced_partitions` and append `df`. No other partition is rewritten.

        Args:
            retained_df: Existing rows to keep from the replaced partitions. They are not shuffled.
        """
        partition_dirs = self.latest().folders
        output_df = _with_partition_column(df, partition_expr)
        if partition_expr is not None:
            # Without a rebalance, every task of every update writes a small file per partition.
            # Adaptive query execution splits large partitions into normally sized tasks.
            output_df = output_df.hint("rebalance", PARTITION_COLUMN)
        if retained_df is not None:
            output_df = output_df.unionByName(
                _with_partition_column(retained_df, partition_expr)
            )
        retained_dirs = {
            name: partition_dirs[name]
            for name in partition_dirs
            if name not in replaced_partitions
        }
        self._write(output_df, retained_dirs, notes)

    def append(
        self, df: DataFrame, partition_expr: Column | None = None, **notes: Any
    ) -> None:
        """Append `df` to the table."""
        self.replace_partitions((), df, partition_expr, **notes)

    def expose(self) -> None:
        """Point the table's catalog view, if it has one, at the latest version."""
        if self._view:
            schema = self.read().schema
            description = self.note("description", "")
            create_parquet_view(
                self.spark, self._view, schema, self.paths(), description
            )

    def stale_folders(self) -> list[str]:
        """List unreferenced data directories from earlier runs, for retention cleanup."""
        active_dirs = self.latest().writes
        stale_dirs = [
            name
            for name in self._folder.names()
            if name.startswith("v") and name not in active_dirs
        ]
        return [f"{self._folder.path}/{name}" for name in stale_dirs]

    def _write(
        self,
        df: DataFrame,
        retained_dirs: Mapping[str, list[str]],
        notes: Mapping[str, Any],
    ) -> None:
        previous_version = self.latest()
        name = f"v{previous_version.number + 1}-{uuid.uuid4().hex[:12]}"
        path = f"{self._folder.path}/{name}"
        partition_dirs = {key: list(paths) for key, paths in retained_dirs.items()}
        if PARTITION_COLUMN in df.columns:
            df.write.partitionBy(PARTITION_COLUMN).parquet(path)
            for subdir in self._folder.names(name):
                if subdir.startswith(f"{PARTITION_COLUMN}="):
                    partition_dirs.setdefault(subdir.partition("=")[2], []).append(
                        f"{name}/{subdir}"
                    )
        else:
            df.write.parquet(path)
            partition_dirs.setdefault(UNPARTITIONED, []).append(name)
        self._own_writes.add(name)

        schema = StructType(
            [column for column in df.schema if column.name != PARTITION_COLUMN]
        )
        new_version = TableVersion(
            previous_version.number + 1,
            schema.jsonValue(),
            partition_dirs,
            {**previous_version.notes, **notes},
        )
        self._versions.add(new_version.number, asdict(new_version))
        self.expose()

        # Long-running jobs delete their own stale writes, keeping the previous version for readers.
        for stale_dir in (
            self._own_writes - new_version.writes - previous_version.writes
        ):
            self._folder.remove(stale_dir)
            self._own_writes.remove(stale_dir)


def _with_partition_column(df: DataFrame, partition_expr: Column | None) -> DataFrame:
    return (
        df
        if partition_expr is None
        else df.withColumn(PARTITION_COLUMN, partition_expr)
    )


class Warehouse:
    """A directory of stored tables, each also exposed as a view if `catalog_schema` is set."""

    def __init__(
        self,
        spark: SparkSession,
        root_dir: str | os.PathLike,
        catalog_schema: str | None = None,
    ) -> None:
        self.spark = spark
        self.catalog_schema = catalog_schema
        self.folder = os.fspath(root_dir).rstrip("/")
        self._tables: dict[str, StoredTable] = {}
        if not self.folder:
            raise InvalidSettingsError("the target must name a folder")

    @classmethod
    def of(cls, spark: SparkSession, target: "Target") -> "Warehouse":
        """Resolve a path or warehouse to a `Warehouse`; None uses a new shared scratch path."""
        if isinstance(target, Warehouse):
            return target
        return cls(
            spark, new_scratch_path(spark, "warehouse") if target is None else target
        )

    def __getitem__(self, name: str) -> StoredTable:
        if name not in self._tables:
            view_name = self.catalog_schema and f"{self.catalog_schema}.{name}"
            self._tables.setdefault(
                name, StoredTable(self.spark, f"{self.folder}/{name}", view_name)
            )
        return self._tables[name]

    def stale_folders(self) -> list[str]:
        """List all tables' stale directories. Avoid during writes: uncommitted data looks stale."""
        root_dir = Folder(self.spark, self.folder)
        tables = [
            name
            for name in root_dir.names()
            if root_dir.exists(f"{name}/{VERSIONS_DIR}")
        ]
        return [path for name in tables for path in self[name].stale_folders()]

    def schema_folder(self) -> str:
        """Return the managed table location for a catalog schema created for this warehouse."""
        return Folder(self.spark, f"{self.folder}/_schema").path

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes to the given table."""
        return f"{self.folder}/_streams/{name}"


Target = str | os.PathLike | Warehouse | None
