"""Staging for social ad creatives and daily metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.documents import (
    may_contain,
    parse_json_array,
    extract_json_field,
    extract_tagged_values,
)
from tillbook.functions.money import array_total
from tillbook.functions.text import (
    decimal_or_zero,
    integer_or_zero,
    read_date,
    read_decimal,
)
from tillbook.operators.frames import select_without_pushdown
from tillbook.operators.versions import newest
from tillbook.sources.schemas import EXTRACTED_AT

PURCHASE = "purchase"
AD_DAY_KEY = ("ad_id", "insight_date")


def stage_creatives(raw_df: DataFrame) -> DataFrame:
    """Rename the creative columns for reporting, leaving values unchanged."""
    return raw_df.select(
        F.col("id").alias("creative_id"),
        F.col("name").alias("creative_name"),
        "thumbnail_url",
        F.col("object_type").alias("creative_type"),
        F.col("body").alias("creative_body"),
        F.col("title").alias("creative_title"),
        F.col("call_to_action_type").alias("cta_type"),
        F.col(EXTRACTED_AT).alias("synced_at"),
    )


def stage_ad_creatives(raw_df: DataFrame) -> DataFrame:
    """Return the `ad_id` and `creative_id` (null if unparseable) of each raw ad row."""
    creative_id = extract_json_field("creative", "id").alias("creative_id")
    return select_without_pushdown(raw_df, F.col("id").alias("ad_id"), creative_id)


def has_spend() -> Column:
    """Return whether a raw metrics row has a spend. The platform sends null to retract a day."""
    return F.col("spend").isNotNull()


def parse_actions(actions_json: Column | str) -> Column:
    """Parse a JSON action list into structs with string `action_type` and `value` fields."""
    return parse_json_array(actions_json, ["action_type", "value"])


def purchase_values(actions_json: Column | str) -> Column:
    """Extract the value of each purchase entry in a JSON action list, as a string."""
    return extract_tagged_values(actions_json, "action_type", PURCHASE, "value")


def purchase_total(column_name: str) -> Column:
    """Sum the purchase values in the given action list column."""
    return array_total(
        F.when(may_contain(column_name, PURCHASE), purchase_values(column_name)),
        read_decimal,
    )


def stage_insights(raw_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return typed daily ad metrics plus `extra_columns`, keeping duplicate and restated rows."""
    return raw_df.filter(has_spend()).select(
        "ad_id",
        read_date("date_start").alias("insight_date"),
        decimal_or_zero("spend").alias("spend"),
        *(
            integer_or_zero(name).alias(name)
            for name in ("impressions", "clicks", "reach")
        ),
        *(decimal_or_zero(name).alias(name) for name in ("cpm", "cpc", "ctr")),
        purchase_total("actions").alias("conversions"),
        purchase_total("action_values").alias("conversion_value"),
        *extra_columns,
    )


def spend(raw_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return only the `date` and `spend` of each `stage_insights` row, plus `extra_columns`."""
    return raw_df.filter(has_spend()).select(
        read_date("date_start").alias("date"),
        decimal_or_zero("spend").alias("spend"),
        *extra_columns,
    )


def with_insight_date(raw_df: DataFrame) -> DataFrame:
    """Add `insight_date` to raw metrics rows, parsed from any supported `date_start` format."""
    return raw_df.withColumn("insight_date", read_date("date_start"))


def get_latest_insights(raw_df: DataFrame, through: str | None = None) -> DataFrame:
    """Return the latest raw row per ad and date, so restated days are not double-counted."""
    return newest(
        with_insight_date(raw_df).dropna(subset=AD_DAY_KEY), AD_DAY_KEY, through
    )
