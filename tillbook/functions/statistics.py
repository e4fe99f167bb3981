"""Statistical helpers. Correlation and slope are null for constant input, not an error or noise."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Minimum absolute correlation for each label; anything lower is weak.
STRENGTH_THRESHOLDS = {"strong": 0.7, "moderate": 0.4}

STABLE_DECIMAL_PLACES = 12


def linear_fit_aggregates(
    x: str, y: str, window: WindowSpec | None = None
) -> list[Column]:
    """Build `pairs`, `correlation` and `slope` (y on x) aggregates for rows with both x and y.

    Spark's built-in `corr` raises on a constant column in ANSI mode. Constant input is detected
    from min and max, so floating-point noise in the variance is not mistaken for variation.
    """

    def windowed(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    both_vary = (windowed(F.min(x)) < windowed(F.max(x))) & (
        windowed(F.min(y)) < windowed(F.max(y))
    )
    covariance = F.when(both_vary, windowed(F.covar_pop(x, y)))
    x_variance = windowed(F.var_pop(x))
    y_variance = windowed(F.var_pop(y))
    return [
        windowed(F.count("*")).alias("pairs"),
        pearson(covariance, x_variance, y_variance).alias("correlation"),
        F.try_divide(covariance, x_variance).alias("slope"),
    ]


def pearson(covariance: Column, x_variance: Column, y_variance: Column) -> Column:
    """Compute the Pearson correlation from the covariance and variances, clamped to [-1, 1]."""
    correlation = F.try_divide(covariance, F.sqrt(x_variance) * F.sqrt(y_variance))
    return F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation)


def round_float_noise(value: Column | str) -> Column:
    """Round off order-dependent floating-point error so that ties and thresholds are stable."""
    return F.round(value, STABLE_DECIMAL_PLACES)


def classify_correlation(correlation: Column | str) -> Column:
    """Label a correlation as strong, moderate or weak."""
    magnitude = F.abs(round_float_noise(correlation))
    labels = [
        F.when(magnitude >= threshold, label)
        for label, threshold in STRENGTH_THRESHOLDS.items()
    ]
    return F.coalesce(*labels, F.lit("weak"))


def array_median(values: Column) -> Column:
    """Compute the exact median of a short, non-empty array of decimals."""
    sorted_values = F.array_sort(values)
    count = F.size(values)
    lower_index = F.shiftright(count - 1, 1)
    upper_index = F.shiftright(count, 1)
    return (F.get(sorted_values, lower_index) + F.get(sorted_values, upper_index)) / 2


def clamp(value: Column | str, min_value: float, max_value: float) -> Column:
    """Clamp a non-null value to the range [`min_value`, `max_value`]."""
    return F.least(F.greatest(value, F.lit(min_value)), F.lit(max_value))
