"""Date helpers. Timestamps are timezone-naive UTC, so the session time zone has no effect."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import as_column

# The business day is fixed at UTC-6, with no daylight saving time.
BUSINESS_DAY_OFFSET = timedelta(hours=6)

UNDATED = "undated"


def time_literal(time: datetime) -> Column:
    """Create a `timestamp_ntz` literal. Plain `lit` would apply the Python process's time zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def business_date(time: Column | str) -> Column:
    """Convert a UTC timestamp to its business date."""
    return (as_column(time) - F.lit(BUSINESS_DAY_OFFSET)).cast("date")


def start_of_business(day: date) -> datetime:
    """Return the UTC timestamp at which the business day starts."""
    return datetime(day.year, day.month, day.day) + BUSINESS_DAY_OFFSET


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def day_key(day: Column | str) -> Column:
    """Format a date as the day key used in stored tables: `yyyy-MM-dd`, or `undated` if null."""
    return F.coalesce(as_column(day).cast("string"), F.lit(UNDATED))


def collect_day_keys(df: DataFrame, day: Column | str) -> set[str]:
    """Collect the distinct `day_key` values of a DataFrame to the driver."""
    return {key for (key,) in df.select(day_key(day)).distinct().collect()}


def month_key(day: Column | str) -> Column:
    """Format a date as the partition key of stored tables: `yyyy-MM`, or `undated` if null."""
    return F.substring_index(day_key(day), "-", 2)


def to_month_keys(day_keys: Iterable[str]) -> set[str]:
    """Convert `day_key` values to their distinct `month_key` values."""
    return {"-".join(key.split("-")[:2]) for key in day_keys}


def week_of(day: Column | str) -> Column:
    """Truncate a date to the Monday that starts its week."""
    return F.trunc(day, "week")


def hour_of(time: Column | str) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would convert via the session time zone."""
    midnight = as_column(time).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(time))


def month_index(day: Column | str) -> Column:
    """Return the number of months since year 0, for calendar month arithmetic."""
    return F.year(day) * 12 + F.month(day) - 1


def split_time_range(
    start: datetime, end: datetime, num_intervals: int
) -> list[datetime]:
    """Split a time range into equal intervals and return their distinct end times in order."""
    return sorted(
        {end - (end - start) * i / num_intervals for i in range(num_intervals)}
    )
