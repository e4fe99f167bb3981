"""Finds connector deliveries that have not yet been applied to a stored table.

Each table checkpoints the row count and latest extraction time per delivery day. A single
high-water mark would miss files that arrive out of order.
"""

import operator
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.schemas import EXTRACTED_AT
from tillbook.sources.warehouse import StoredTable


@dataclass(frozen=True)
class Batch:
    """A feed's rows for a set of delivery days.

    Attributes:
        progress: Checkpoint metadata to commit with the rows so they are not reprocessed.
        overlaps: Whether the batch starts on or before the latest day already applied.
    """

    rows: DataFrame
    progress: dict[str, dict[str, str]]
    overlaps: bool = False


def summarize_delivery_days(df: DataFrame, feed: str) -> dict[date, str]:
    """Return the row count and latest `EXTRACTED_AT` per delivery day, reading only that column."""
    summary = F.concat_ws(" rows up to ", F.count("*"), F.max(EXTRACTED_AT))
    landed = dict(df.groupBy(F.col(EXTRACTED_AT).cast("date")).agg(summary).collect())
    if None in landed:
        raise ValueError(f"{feed} has rows without a delivery time")
    return landed


def pending_batches(
    df: DataFrame,
    feed: str,
    table: StoredTable,
    count: int = 1,
    landed: Mapping[date, str] | None = None,
) -> list[Batch]:
    """Split a feed's new or changed delivery days into at most `count` batches, oldest first.

    If the table does not exist yet, at least one batch is returned, possibly empty.

    Args:
        landed: Precomputed `summarize_delivery_days` result, for tables that share a feed.
    """
    delivery_date = F.col(EXTRACTED_AT).cast("date")
    landed = summarize_delivery_days(df, feed) if landed is None else landed
    checkpoint_key, batches = f"applied_{feed}", []
    applied = table.note(checkpoint_key, {})
    pending_days = sorted(day for day in landed if applied.get(str(day)) != landed[day])
    for days in _split_evenly(pending_days, count):
        overlaps = str(days[0]) <= max(applied, default="")
        applied = applied | {str(day): landed[day] for day in days}
        batches.append(
            Batch(
                df.filter(_build_day_filter(delivery_date, set(days), landed)),
                {checkpoint_key: applied},
                overlaps,
            )
        )
    return batches if batches or table.exists() else [Batch(df.limit(0), {})]


def _split_evenly(days: list[date], count: int) -> list[list[date]]:
    chunks = groupby(
        enumerate(days), lambda indexed_day: indexed_day[0] * count // len(days)
    )
    return [[day for _, day in chunk] for _, chunk in chunks]


def _build_day_filter(
    date_col: Column, selected_days: Collection[date], landed: Iterable[date]
) -> Column:
    """Build a filter for the selected days, using range predicates to enable file skipping."""
    runs = [
        list(run)
        for is_selected, run in groupby(sorted(landed), selected_days.__contains__)
        if is_selected
    ]
    return reduce(operator.or_, (date_col.between(run[0], run[-1]) for run in runs))
