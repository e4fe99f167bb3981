"""OLS regression from moments: Spark aggregates the rows and the driver solves a small system."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms are treated as collinear if their correlation matrix has an eigenvalue below this.
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Fit:
    """An ordinary least-squares fit with period fixed effects.

    Attributes:
        intercept: Mean of the period fixed effects.
        r_squared: Within-period R-squared.
        spare: Residual degrees of freedom.
        pulls: Influence of each period's residuals on each coefficient.
    """

    intercept: float
    coefficients: dict[str, float]
    observations: int
    r_squared: float
    spare: int
    pulls: np.ndarray

    def effect(self, terms: Sequence[str]) -> float:
        """Return the sum of the coefficients of the given terms."""
        return sum(self.coefficients[term] for term in terms)

    def standard_error(self, terms: Sequence[str]) -> float | None:
        """Return an `effect`'s standard error, or None with too few periods or degrees of freedom.

        Clustering by period makes it robust to heteroskedasticity and within-period correlation.
        """
        num_periods = len(self.pulls)
        if num_periods < 2 or self.spare < 1:
            return None
        influence = self.pulls @ [term in terms for term in self.coefficients]
        small_sample_correction = (
            num_periods / (num_periods - 1) * self.observations / self.spare
        )
        return float(np.sqrt(small_sample_correction * influence @ influence))


@dataclass(frozen=True)
class Moments:
    """Per-period row counts, means and covariances of named variables."""

    names: list[str]
    counts: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    fitted_per_period: int = 1

    @classmethod
    def of(
        cls,
        df: DataFrame,
        variables: Mapping[str, Column],
        period: Column | None = None,
    ) -> "Moments":
        """Aggregate non-null variables in one pass. Without `period`, all rows form one period."""
        rows = _compute_covariance_rows(
            df, variables, F.lit(0) if period is None else period
        ).collect()
        periods = sorted({row.period for row in rows})
        num_vars = len(variables)
        counts = np.zeros(len(periods))
        means = np.zeros((len(periods), num_vars))
        covariances = np.zeros((len(periods), num_vars, num_vars))
        for row in rows:
            period_idx, i = periods.index(row.period), row.row
            counts[period_idx], means[period_idx, i] = row.rows, row.mean
            covariances[period_idx, i, : i + 1] = covariances[
                period_idx, : i + 1, i
            ] = row.covariances
        return cls(list(variables), counts, means, covariances)

    def total(self, name: str) -> float:
        """Return the sum of a variable over all rows."""
        return float(self.counts @ self.means[:, self.names.index(name)])

    def varying(self, names: Sequence[str]) -> list[str]:
        """Return the named variables that have non-zero variance in at least one period."""
        variances = dict(zip(self.names, self.covariances.sum(axis=0).diagonal()))
        return [name for name in names if variances[name] > 0]

    def with_sums(self, sums: Mapping[str, Sequence[str]]) -> "Moments":
        """Return the moments extended with derived variables, each a sum of existing ones."""
        indicators = [
            [name in summands for name in self.names] for summands in sums.values()
        ]
        transform = np.vstack([np.eye(len(self.names)), indicators])
        means = self.means @ transform.T
        covariances = transform @ self.covariances @ transform.T
        return replace(
            self, names=[*self.names, *sums], means=means, covariances=covariances
        )

    def detrended(self, time_var: str) -> "Moments":
        """Return the moments with each variable's per-period linear trend in `time_var` removed."""
        time_idx = self.names.index(time_var)
        time_cov = self.covariances[:, time_idx]
        variance = self.covariances[:, time_idx, time_idx, None]
        slopes = np.divide(
            time_cov, variance, out=np.zeros_like(time_cov), where=variance > 0
        )
        residual_cov = self.covariances - slopes[:, :, None] * time_cov[:, None, :]
        return replace(
            self, covariances=residual_cov, fitted_per_period=self.fitted_per_period + 1
        )

    def fit(self, outcome: str, terms: Sequence[str]) -> Fit | None:
        """Regress `outcome` on `terms`. Return None if it is constant or the fit is not unique."""
        num_rows = int(self.counts.sum())
        if num_rows <= len(terms) or len(self.varying([outcome, *terms])) <= len(terms):
            return None
        indices = [self.names.index(name) for name in (*terms, outcome)]
        cross_products = (
            self.counts[:, None, None] * self.covariances[:, indices][:, :, indices]
        )
        pooled = cross_products.sum(axis=0)
        scale = np.sqrt(pooled.diagonal()[:-1])
        correlation = pooled[:-1, :-1] / np.outer(scale, scale)
        if np.linalg.eigvalsh(correlation)[0] < RANK_TOLERANCE:
            return None

        def solve(rhs: np.ndarray) -> np.ndarray:
            return np.linalg.solve(correlation, (rhs / scale).T).T / scale

        slopes = solve(pooled[-1, :-1])
        means = self.counts @ self.means[:, indices] / num_rows
        return Fit(
            intercept=float(means[-1] - slopes @ means[:-1]),
            coefficients=dict(zip(terms, slopes.tolist())),
            observations=num_rows,
            r_squared=min(float(slopes @ pooled[-1, :-1] / pooled[-1, -1]), 1.0),
            spare=num_rows - len(terms) - self.fitted_per_period * len(self.counts),
            pulls=solve(
                cross_products[:, -1, :-1] - cross_products[:, :-1, :-1] @ slopes
            ),
        )


def _compute_covariance_rows(
    df: DataFrame, variables: Mapping[str, Column], period: Column
) -> DataFrame:
    """Compute the lower triangle of each `period`'s covariance matrix, one `row` per variable.

    Covariance is exactly 0 if either variable is constant, so rounding error is not mistaken for
    variance.
    """
    values = F.array(*(value.cast("double") for value in variables.values()))
    lower_triangle = F.slice("values", 1, F.col("row") + 1)
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    cells = (
        df.select(period.alias("period"), values.alias("values"))
        .select("*", F.posexplode("values").alias("row", "x"))
        .select("period", "row", "x", F.posexplode(lower_triangle).alias("col", "y"))
        .groupBy("period", "row", "col")
        .agg(
            F.count("*").alias("rows"),
            F.avg("x").alias("mean"),
            F.when(both_vary, F.covar_pop("x", "y")).otherwise(0.0).alias("value"),
        )
    )
    return cells.groupBy("period", "row").agg(
        F.max("rows").alias("rows"),
        F.max("mean").alias("mean"),
        F.sort_array(F.collect_list(F.struct("col", "value")))["value"].alias(
            "covariances"
        ),
    )
