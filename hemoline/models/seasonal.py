"""Decompose each hospital's time series into trend, weekly and yearly seasonality, and remainder.

The expected count is a smooth trend multiplied by weekday and time-of-year factors. All three are
fitted jointly by penalised Poisson regression on the observed days, so outages are treated as
missing data rather than zeros. Outliers are downweighted, so blood drives and data entry errors
end up in the remainder. Each hospital has at most one row per day and is fitted in a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hemoline.plans.facilities.counts import sum_by_hospital_day
from hemoline.runtime.kernels import runs_in_tasks
from hemoline.runtime.sizing import get_shuffle_partitions
from hemoline.sources.tables import load

_COMPONENT_SCHEMA = (
    "hospital string, report_date date, day_total bigint, "
    "trend double, weekly double, yearly double, outlier boolean"
)

_YEAR_DAYS = 365.25
_KNOT_DAYS = 182
_HARMONICS = 3
_MAX_ITERATIONS = 10
_CONVERGENCE_TOLERANCE = 2e-3
_TUKEY_CUTOFF = 4.685

# Yearly seasonality is only separable from the trend once most months have been observed twice.
_MIN_REPEATED_MONTHS = 10


def seasonal_adjustment(counts: DataFrame) -> DataFrame:
    """Decompose each hospital's ``day_total`` into additive components.

    The components are ``trend``, ``weekly``, ``yearly`` and ``remainder``. ``adjusted`` is the
    total minus both seasonal components, and ``outlier`` flags days excluded from the fit.
    """
    daily_df = sum_by_hospital_day(counts).repartition(
        get_shuffle_partitions(counts), "hospital"
    )
    components = daily_df.groupBy("hospital").applyInArrow(
        _decompose, _COMPONENT_SCHEMA
    )
    adjusted = col("day_total") - col("weekly") - col("yearly")
    return components.select(
        *components.columns[:-1],
        (adjusted - col("trend")).alias("remainder"),
        adjusted.alias("adjusted"),
        "outlier",
    )


@runs_in_tasks
def _decompose(series: pa.Table) -> pa.Table:
    series = series.sort_by("report_date")
    days = series["report_date"].cast(pa.int32()).to_numpy()
    knots = _select_knots(days)
    blocks = [_trend_basis(days, knots), _weekday_basis(days), _yearly_basis(days)]
    design = np.hstack(blocks)
    penalty = np.eye(design.shape[1])
    penalty[: len(knots), : len(knots)] = _trend_penalty(knots)

    totals = series["day_total"].to_numpy().astype(float)
    coefficients, is_outlier = _fit_robust_poisson(design, penalty, totals)
    block_coefs = np.split(
        coefficients, np.cumsum([block.shape[1] for block in blocks])[:-1]
    )
    level, weekly, yearly = (
        np.exp(block @ coefs) for block, coefs in zip(blocks, block_coefs)
    )
    trend = level * weekly.mean() * yearly.mean()
    trend_with_weekly = trend * weekly / weekly.mean()
    components = {
        "trend": trend,
        "weekly": trend_with_weekly - trend,
        "yearly": trend_with_weekly * (yearly / yearly.mean() - 1),
        "outlier": is_outlier,
    }
    return pa.table({**dict(zip(series.column_names, series.columns)), **components})


def _select_knots(days: np.ndarray) -> np.ndarray:
    """Place trend knots about twice a year, on observed days only."""
    candidates = np.linspace(
        days[0], days[-1], round((days[-1] - days[0]) / _KNOT_DAYS) + 2
    )
    return np.unique(days[np.searchsorted(days, candidates)])


def _trend_basis(days: np.ndarray, knots: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.interp(days, knots, one_hot) for one_hot in np.eye(len(knots))]
    )


def _weekday_basis(days: np.ndarray) -> np.ndarray:
    return np.eye(7)[days % 7]


def _yearly_basis(days: np.ndarray) -> np.ndarray:
    months = np.unique(days.astype("datetime64[D]").astype("datetime64[M]").astype(int))
    repeated_months = np.count_nonzero(np.bincount(months % 12) >= 2)
    harmonics = _HARMONICS if repeated_months >= _MIN_REPEATED_MONTHS else 0
    angles = np.outer(days, np.arange(1, harmonics + 1)) * 2 * np.pi / _YEAR_DAYS
    return np.hstack([np.sin(angles), np.cos(angles)])


def _trend_penalty(knots: np.ndarray) -> np.ndarray:
    """Build the trend penalty matrix, which penalises slope changes and, weakly, slope itself."""
    slopes = (
        np.diff(np.eye(len(knots)), axis=0) * (_KNOT_DAYS / np.diff(knots))[:, None]
    )
    slope_changes = np.diff(slopes, axis=0)
    return (
        slope_changes.T @ slope_changes
        + 0.01 * slopes.T @ slopes
        + 1e-9 * np.eye(len(knots))
    )


def _fit_robust_poisson(
    design: np.ndarray, penalty: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit with Tukey's biweight and return the log-mean coefficients and the outlier mask.

    ``penalty`` is relative to the weight of an average day. Negative totals are excluded, or
    treated as 0 if all totals are negative.
    """
    counts = np.maximum(totals, 0)
    is_valid = (totals >= 0) | (totals.max() < 0)

    def solve(
        sample_weight: np.ndarray, target: np.ndarray, penalty_scale: float
    ) -> np.ndarray:
        weighted = design.T * sample_weight
        return np.linalg.solve(
            weighted @ design + penalty_scale * penalty, weighted @ target
        )

    coefficients = solve(is_valid, np.log(counts + 0.5), 1.0)
    for _ in range(_MAX_ITERATIONS):
        link = np.clip(design @ coefficients, -20, 45)
        mean = np.exp(link)
        # The Anscombe transform gives Poisson noise roughly unit variance regardless of the mean.
        residual = 2 * (np.sqrt(counts + 0.375) - np.sqrt(mean + 0.375))
        scale = max(1.4826 * np.median(np.abs(residual)), 1.0)
        weights = (
            is_valid * np.maximum(1 - (residual / (_TUKEY_CUTOFF * scale)) ** 2, 0) ** 2
        )
        step = np.minimum(counts / mean - 1, 1 + 4 / np.sqrt(mean + 0.01))
        previous = coefficients
        coefficients = solve(weights * mean, link + step, mean.mean())
        if np.abs(coefficients - previous).max() < _CONVERGENCE_TOLERANCE:
            break
    return coefficients, weights == 0


def seasonal_adjustment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each hospital's series into trend, weekly and yearly seasonality, and remainder."""
    return seasonal_adjustment(load(spark, data_dir, "facility_daily"))
