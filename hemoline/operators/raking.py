"""Raking: scaling a table to match given row and column totals."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    flatten,
    lit,
    posexplode,
    transform,
    zip_with,
)


def rake(
    df: DataFrame,
    column_shares: Sequence[float],
    tolerance: float = 1e-12,
    max_steps: int = 200,
) -> DataFrame:
    """Add ``fitted``, the converged result of iterative proportional fitting (IPF) for each row.

    Each row needs a positive ``target`` and a positive ``seed`` array with one entry per column.
    The column totals split the sum of all targets in proportion to ``column_shares``.

    Given a factor per column, each row can be scaled to its target independently. So only the
    column factors are solved for, using Newton's method with one aggregation per step. This
    converges in a few steps, whereas alternating row and column scaling can take thousands. Every
    step rescans ``df``, so it should be materialized.
    """
    shares = np.array(column_shares, dtype=float) / sum(column_shares)
    nonzero = np.flatnonzero(shares)
    factors = shares.copy()
    scaled = zip_with("seed", "factors", lambda seed, factor: seed * factor)
    row_sum = aggregate(scaled, lit(0.0), lambda acc, x: acc + x)
    proportions = transform(scaled, lambda value: value / col("whole"))
    outer_product = flatten(
        transform("mix", lambda a: transform("mix", lambda b: a * b))
    )

    def normalize_rows() -> DataFrame:
        """Multiply each row's seed by the current factors and normalize it to sum to 1."""
        with_factors = df.withColumn("factors", lit(factors))
        return with_factors.withColumn("whole", row_sum).withColumn("mix", proportions)

    for iteration in range(max_steps):
        gram = _weighted_sum(normalize_rows(), outer_product, len(shares))[
            np.ix_(nonzero, nonzero)
        ]
        step = (
            _newton_step(gram, shares[nonzero])
            if iteration
            else _ipf_step(gram, shares[nonzero])
        )
        factors[nonzero] *= np.exp(step)
        # The error remaining after a Newton step is roughly the square of the step size.
        if iteration and np.ptp(step) ** 2 <= tolerance:
            fitted = transform("mix", lambda share: share * col("target"))
            return normalize_rows().select(*df.columns, fitted.alias("fitted"))
    raise ArithmeticError(f"the margins were not met within {max_steps} steps")


def _weighted_sum(df: DataFrame, matrix: Column, size: int) -> np.ndarray:
    """Sum a flattened square ``matrix`` over all rows, weighted by each row's target."""
    cells = df.select("target", posexplode(matrix).alias("cell", "value"))
    sums = dict(
        cells.groupBy("cell").agg(F.sum(col("target") * col("value"))).collect()
    )
    return np.array([sums.get(cell, 0.0) for cell in range(size**2)]).reshape(
        size, size
    )


def _ipf_step(gram: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return the IPF update to the log factors, exact if all rows have the same proportions."""
    sums = gram.sum(axis=1)
    return np.log(shares * sums.sum() / sums) if sums.all() else np.zeros_like(shares)


def _newton_step(gram: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return the Newton update to the log factors, damped when large to prevent overshooting."""
    sums = gram.sum(axis=1)
    # Scaling all factors equally has no effect, so hold the first one fixed.
    jacobian = (np.diag(sums) - gram)[1:, 1:]
    residual = (shares * sums.sum() - sums)[1:]
    step = np.append(0.0, np.linalg.lstsq(jacobian, residual)[0])
    step_range = np.ptp(step)
    return step * np.log1p(step_range) / step_range if step_range else step
