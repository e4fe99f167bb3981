"""Exact decimal arithmetic: sums that do not depend on row order, and ratios rounded once."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import as_column

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"
ROUNDED_TYPE = "decimal(28,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def integer_total(count: Column | str) -> Column:
    """Sum an integer column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(count))


def amount_totals(*col_names: str) -> list[Column]:
    """Apply `total` to each column, keeping its name."""
    return [total(name).alias(name) for name in col_names]


def integer_totals(*col_names: str) -> list[Column]:
    """Apply `integer_total` to each column, keeping its name."""
    return [integer_total(name).alias(name) for name in col_names]


def array_total(elements: Column, get_amount: Callable[[Column], Column]) -> Column:
    """Sum `get_amount` over an array's elements, returning 0 if there is nothing to sum."""
    return zero_if_null(
        F.aggregate(
            elements,
            F.lit(0).cast(TOTAL_TYPE),
            lambda acc, element: (acc + zero_if_null(get_amount(element))).cast(
                TOTAL_TYPE
            ),
        )
    )


def rounded_quotient(numerator: Column, denominator: Column, times: int = 1) -> Column:
    """Round `times * numerator / denominator` to two decimal places, half away from zero.

    Decimal division rounds implicitly, so a value just below a half could be rounded up twice.
    Subtracting the remainder first makes the division exact at three decimal places.
    """
    thousandths = numerator.cast(TOTAL_TYPE) * F.lit(Decimal(1000 * times))
    divisor = denominator.cast(TOTAL_TYPE)
    return F.round((thousandths - thousandths % divisor) / divisor / 1000, 2).cast(
        ROUNDED_TYPE
    )


def ratio_or_zero(
    numerator: Column | str, denominator: Column | str, times: int = 1
) -> Column:
    """Return the `rounded_quotient` if the denominator is positive, otherwise 0."""
    numerator = zero_if_null(numerator)
    denominator = zero_if_null(denominator)
    quotient = rounded_quotient(numerator, denominator, times)
    return F.when(denominator > 0, quotient).otherwise(0).cast(ROUNDED_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def divide_if_positive(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null unless the denominator is positive."""
    return F.when(as_column(denominator) > 0, safe_divide(numerator, denominator))


def quotient_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an array sort key that orders by the exact quotient of two amounts.

    Uses long division to 40 decimal places, enough to distinguish any two unequal quotients whose
    denominators are positive and below 10^16.
    """
    digits = [F.call_function("div", numerator, denominator)]
    remainder = numerator % denominator
    for _ in range(4):
        shifted = remainder * F.lit(Decimal(10**10))
        digits.append(F.call_function("div", shifted, denominator))
        remainder = shifted % denominator
    return F.array(*digits)


def without_tax(amount: Column, rate: Decimal) -> Column:
    """Return a tax-inclusive amount net of tax, rounded to two decimal places."""
    tax, base = rate.as_integer_ratio()
    return rounded_quotient(amount, F.lit(base + tax), times=base)


def included_tax(amount: Column, rate: Decimal) -> Column:
    """Return the tax in a tax-inclusive amount, rounded independently to two decimal places."""
    tax, base = rate.as_integer_ratio()
    return rounded_quotient(amount, F.lit(base + tax), times=tax)
