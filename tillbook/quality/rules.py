"""Row-level data quality rules for built models."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.staging import marketplace, storefront


@dataclass(frozen=True)
class Rule:
    """A data test on one column of a model. Nulls pass every rule except `not_null`."""

    model: str
    column: str
    test: str
    breaks: Callable[[Column], Column]

    @property
    def key(self) -> tuple[str, str, str]:
        """The (model, column, test) tuple that identifies the rule."""
        return self.model, self.column, self.test

    @property
    def name(self) -> str:
        """The key as an underscore-separated identifier."""
        return "_".join(self.key)

    def offending_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate the rule."""
        return df.filter(self.breaks(F.col(self.column)))


def not_null(model: str, column: str) -> Rule:
    """Create a rule that requires non-null values."""
    return Rule(model, column, "not_null", F.isnull)


def accepted_values(model: str, column: str, *values: object) -> Rule:
    """Create a rule that requires an exact match with one of `values`."""
    return Rule(model, column, "accepted_values", lambda value: ~value.isin(*values))


def bounds(model: str, column: str, min_value: float, max_value: float) -> Rule:
    """Create a rule that requires values between `min_value` and `max_value`, inclusive."""
    return Rule(
        model, column, "bounds", lambda value: ~value.between(min_value, max_value)
    )


def non_negative(model: str, column: str) -> Rule:
    """Create a rule that requires non-negative values."""
    return Rule(model, column, "non_negative", lambda value: value < 0)


RULES = (
    not_null("stg_orders", "order_id"),
    not_null("daily_pnl", "date"),
    not_null("daily_pnl", "platform"),
    accepted_values("daily_pnl", "platform", storefront.PLATFORM, marketplace.PLATFORM),
    not_null("monthly_pnl", "month"),
    not_null("monthly_pnl", "platform"),
    non_negative("creative_performance", "roas"),
    bounds("halo_correlations", "correlation", -1, 1),
)


def count_failures(model: str, df: DataFrame) -> dict[Rule, int]:
    """Count the rows that violate each of a model's rules in a single pass."""
    rules = [rule for rule in RULES if rule.model == model]
    if not rules:
        return {}
    counts = df.agg(
        *(F.count_if(rule.breaks(F.col(rule.column))) for rule in rules)
    ).collect()
    return dict(zip(rules, counts[0]))
