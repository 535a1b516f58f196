"""Evaluation metrics, reported alongside a baseline that predicts the overall mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, log, rint, try_divide, when

from hemoline.operators.series import cumulative_window


def evaluate_probabilities(
    df: DataFrame, score_col: str, label_col: str, num_bins: int = 10_000
) -> DataFrame:
    """Compute the ROC AUC and Brier score (mean squared error) of predicted probabilities.

    The ROC curve uses probabilities rounded to ``1 / num_bins``, which avoids sorting the rows.
    """
    squared_error = F.pow(col(score_col) - col(label_col).cast("double"), 2)
    bins = df.groupBy(rint(col(score_col) * num_bins).alias("level")).agg(
        count_if(label_col).cast("double").alias("hits"),
        count_if(~col(label_col)).cast("double").alias("misses"),
        F.sum(squared_error).alias("error"),
    )
    negatives_below = (
        F.sum("misses").over(cumulative_window("level")) - col("misses") / 2
    )
    n_pos, n_neg = F.sum("hits"), F.sum("misses")
    return bins.withColumn("outranked", negatives_below).agg(
        (n_pos + n_neg).cast("bigint").alias("cases"),
        try_divide(F.sum(col("hits") * col("outranked")), n_pos * n_neg).alias(
            "roc_area"
        ),
        (F.sum("error") / (n_pos + n_neg)).alias("squared_error"),
        (n_pos * n_neg / F.pow(n_pos + n_neg, 2)).alias("baseline_squared_error"),
    )


def evaluate_counts(df: DataFrame, prediction_col: str, label_col: str) -> DataFrame:
    """Compute actual and predicted totals and the mean Poisson deviance."""
    predicted = col(prediction_col)
    observed = col(label_col)
    deviance = 2 * (_xlogy(observed, observed / predicted) - observed + predicted)
    mean = avg(observed)
    baseline = 2 * (avg(_xlogy(observed, observed)) - _xlogy(mean, mean))
    return df.agg(
        count("*").alias("cases"),
        F.sum(observed).alias("actual_total"),
        F.sum(predicted).alias("expected_total"),
        avg(deviance).alias("deviance"),
        baseline.alias("baseline_deviance"),
    )


def _xlogy(x: Column, y: Column) -> Column:
    return when(x > 0, x * log(y)).otherwise(0.0)
