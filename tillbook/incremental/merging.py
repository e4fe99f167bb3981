"""Upserts into stored tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import day_key, collect_day_keys, to_month_keys
from tillbook.operators.frames import build_data_skipping_filter, union_by_name
from tillbook.operators.skew import lookup_join
from tillbook.operators.versions import VERSION_COLUMNS, newest
from tillbook.runtime import materialize, temporary_tables
from tillbook.sources.warehouse import StoredTable


@dataclass(frozen=True)
class MergedTable:
    """A stored table that holds the latest raw row per key, partitioned by day.

    Merges are idempotent: the latest row is kept regardless of batching, ordering or duplicates.
    A batch is compared only against stored rows with matching keys, and only partitions with a
    superseded row are rewritten. Changed days are tracked per merge so that downstream tables can
    refresh incrementally.

    Attributes:
        day: The expression for a row's partition date.
        day_is_in_key: Whether all versions of a key share a day, which avoids a partition lookup.
    """

    table: StoredTable
    key: Sequence[str]
    day: Column
    day_is_in_key: bool = False

    @temporary_tables()
    def merge(self, batch: DataFrame, **metadata: Any) -> None:
        """Upsert the batch, dropping rows with a null in any key column."""
        changes = newest(batch.dropna(subset=list(self.key)), self.key)
        days_to_rewrite, unchanged_df = set(), None
        if self.table.exists():
            changes = self._changes(materialize(changes, "arrivals"))
            days_to_rewrite = self._days_holding(changes)
            unchanged_df = lookup_join(
                self.table.read(days_to_rewrite), self._keys(changes), self.key, "anti"
            )

        # Record rewritten days: the table's folders show added rows, but not emptied partitions.
        next_version = self.table.latest().number + 1
        metadata["changed_in"] = self.table.note("changed_in", {}) | dict.fromkeys(
            days_to_rewrite, next_version
        )
        upserts = changes.select(batch.columns)
        self.table.replace_partitions(
            days_to_rewrite, upserts, day_key(self.day), unchanged_df, **metadata
        )

    def days_changed_since(self, version: int) -> list[str]:
        """Return the day keys with rows added, removed or updated after the given version."""
        latest = self.table.latest()
        rewritten_days = {
            day
            for day, changed_version in latest.notes.get("changed_in", {}).items()
            if changed_version > version
        }
        return sorted(rewritten_days | latest.written_since(version))

    def read_months(self, months: set[str]) -> DataFrame:
        """Read all day partitions in the given months."""
        days = self.table.latest().folders
        return self.table.read({day for day in days if to_month_keys([day]) <= months})

    def _changes(self, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming inserts and updates, with the superseded row's day in `replaces_on`.

        The partition lookup also reads each key's version timestamps, which determine the latest
        row unless they are equal. Full stored rows are read only to break those ties.
        """
        if self.day_is_in_key:
            return self._winning(
                incoming_df, self._stored(collect_day_keys(incoming_df, self.day))
            )
        pruned_df = self._stored().filter(
            build_data_skipping_filter(incoming_df, self.key[0])
        )
        changes = self._winning(
            incoming_df, pruned_df.select(*self.key, *_versions(pruned_df), "stored_on")
        )
        tied_df = changes.filter("is_tied")
        if days := self._days_holding(tied_df):
            resolved_df = self._winning(
                tied_df.select(incoming_df.columns), self._stored(days)
            )
            return union_by_name(changes.filter(~F.col("is_tied")), resolved_df)
        return changes

    def _winning(self, incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return incoming rows that are new or supersede a stored row. Missing columns are null."""
        # `stored_on` is the last column, so it also breaks exact ties in favour of the stored row.
        candidates = union_by_name(
            incoming_df,
            lookup_join(stored_df, self._keys(incoming_df), self.key, "semi"),
        )
        version = F.struct(*_versions(candidates))
        is_tied = (F.count("*") > 1) & (F.min(version) == F.max(version))
        latest_df = newest(
            candidates, self.key, replaces_on=F.max("stored_on"), is_tied=is_tied
        )
        return materialize(latest_df.filter(F.col("stored_on").isNull()), "changes")

    def _stored(self, days: set[str] | None = None) -> DataFrame:
        return self.table.read(days).withColumn("stored_on", day_key(self.day))

    def _days_holding(self, changes: DataFrame) -> set[str]:
        """Return the day partitions containing rows superseded by the changes."""
        return collect_day_keys(changes.dropna(subset="replaces_on"), "replaces_on")

    def _keys(self, df: DataFrame) -> DataFrame:
        return df.select(*self.key)


def _versions(df: DataFrame) -> list[str]:
    return [name for name in VERSION_COLUMNS if name in df.columns]
