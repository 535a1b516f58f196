"""Predict each donor's return probability and visit count for the next year from their history.

Both are generalised linear models on the same features. Training uses donor snapshots taken one
to four quarters before the prediction date, labelled with the visits that followed. The length of
the observation window is an exposure term, so even a short log provides training data. Features
are binned, so donors aggregate into a bounded number of weighted groups and the cost per iteration
is independent of the number of donors.

A short log contains no long absences, which are the strongest predictor. Check the recorded
accuracy metrics before relying on predictions from one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    exp,
    explode,
    expm1,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    rint,
    size,
    transform,
)

from hemoline.functions.numbers import sum_across_columns, total
from hemoline.functions.records import pushdown_barrier, make_struct
from hemoline.models.accuracy import evaluate_probabilities, evaluate_counts
from hemoline.plans.donors.visit_log import load_histories
from hemoline.runtime.workspace import materialize
from hemoline.sources.store import publish, publish_all

Family = Literal["binomial", "poisson"]

YEAR_DAYS = 365

# Offsets of the training snapshots, in days before the prediction date.
_TRAINING_HORIZONS = (91, 182, 274, YEAR_DAYS)
_MIN_GROUPS = 50


@dataclass(frozen=True)
class DonorModel:
    """A GLM for one-year return probability ('binomial') or expected visit days ('poisson').

    ``cases`` is the number of donor snapshots used for training.
    """

    family: Family
    weights: Mapping[str, float]
    cases: int

    @classmethod
    def fit(cls, snapshots: DataFrame, family: Family) -> DonorModel:
        """Fit on donor ``snapshots`` with outcomes observed over the next ``horizon`` days.

        With too few feature groups or only one outcome, falls back to an intercept-only model of
        the overall rate. With no training data, it predicts a probability of 0.5 or one visit.
        """
        features = _features()
        outcome = col("actual_days") > 0 if family == "binomial" else col("actual_days")
        exposure = log(col("horizon") / YEAR_DAYS).alias("exposure")
        grouped = snapshots.groupBy(
            exposure, *(x.alias(name) for name, x in features.items())
        )
        groups = materialize(
            grouped.agg(
                count("*").alias("donors"), avg(outcome.cast("double")).alias("label")
            )
        )
        donor_count = col("donors")
        sums = (
            total(donor_count * factor) for factor in (1, col("label"), exp("exposure"))
        )
        num_groups, cases, events, years = groups.agg(count("*"), *sums).first()
        denominator = (
            years * (1 - events / cases) if cases and family == "binomial" else years
        )
        if num_groups < _MIN_GROUPS or not events or not denominator:
            intercept = math.log((events + 0.5) / (denominator + 0.5))
            return cls(
                family, {"intercept": intercept, **dict.fromkeys(features, 0.0)}, cases
            )

        regression = GeneralizedLinearRegression(
            family=family,
            weightCol="donors",
            offsetCol="exposure",
            regParam=1e-4,
            tol=1e-3,
            maxIter=12,
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        train_df = assembler.transform(groups).drop(*features).cache()
        try:
            model = regression.fit(train_df)
        finally:
            train_df.unpersist()
        weights = dict(zip(features, model.coefficients.toArray().tolist()))
        return cls(family, {"intercept": model.intercept, **weights}, cases)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> DonorModel:
        """Restore a model from the single-row DataFrame produced by ``to_table``."""
        return cls(**model_df.first().asDict(recursive=True))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row DataFrame for reuse without retraining."""
        return spark.range(1, numPartitions=1).select(
            lit(self.family).alias("family"),
            make_struct(**self.weights).alias("weights"),
            lit(self.cases).alias("cases"),
        )

    def predict(self) -> Column:
        """Return the prediction expression for the output of ``build_donor_features``."""
        terms = (feature * self.weights[name] for name, feature in _features().items())
        link = greatest(
            self.weights["intercept"] + sum_across_columns(terms), lit(-30.0)
        )
        if self.family == "binomial":
            return 1 / (1 + exp(-link))
        return least(exp(link), lit(float(YEAR_DAYS)))


def build_donor_features(histories: DataFrame, days_back: int = 0) -> DataFrame:
    """Build point-in-time features for donors known ``days_back`` days before the log ends.

    Each row holds the donor's ``prior_days``, the days since their last and first visit, their
    visit days in each of the two preceding years, and their ``actual_days`` after the cutoff.
    """
    return _features_at_horizons(
        _days_since_visits(histories), [days_back], observed_until=0
    )


def backtest(histories: DataFrame, family: Family) -> tuple[DonorModel, DataFrame]:
    """Hold out the log's last year; return the model and each donor's ``predicted`` value for it."""
    visit_ages = materialize(_days_since_visits(histories))
    model = DonorModel.fit(
        _features_at_horizons(visit_ages, _TRAINING_HORIZONS, YEAR_DAYS), family
    )
    return model, _features_at_horizons(visit_ages, [YEAR_DAYS], 0).withColumn(
        "predicted", model.predict()
    )


def donor_outlook(histories: DataFrame) -> DataFrame:
    """Predict each donor's return probability and visit days for the year after the log ends."""
    visit_ages = materialize(_days_since_visits(histories))
    train_df = _features_at_horizons(visit_ages, _TRAINING_HORIZONS, 0)
    current_df = _features_at_horizons(visit_ages, [0], 0)
    return current_df.select(
        "donor_id",
        col("prior_days").alias("visit_days"),
        col("away").alias("recency_days"),
        DonorModel.fit(train_df, "binomial").predict().alias("return_chance"),
        DonorModel.fit(train_df, "poisson").predict().alias("expected_days"),
    )


def _days_since_visits(histories: DataFrame) -> DataFrame:
    """Convert each donor's visit dates to days before the end of the log, oldest first."""
    visit_ages = transform("days", lambda day: datediff("today", day))
    return histories.select("donor_id", visit_ages.alias("ages"))


def _features_at_horizons(
    visit_ages: DataFrame, horizons: Sequence[int], observed_until: int
) -> DataFrame:
    """Build a donor snapshot per horizon, ``horizon + observed_until`` days before the log ends."""
    cutoff = col("horizon") + observed_until

    def count_visits_as_of(days_back: Column | int) -> Column:
        return size(F.filter("ages", lambda age: age >= days_back))

    counts = pushdown_barrier(
        observed=count_visits_as_of(observed_until),
        prior_days=count_visits_as_of(cutoff),
        older=count_visits_as_of(cutoff + YEAR_DAYS),
        oldest=count_visits_as_of(cutoff + 2 * YEAR_DAYS),
    )
    prior_days = col("prior_days")
    return (
        visit_ages.withColumn("horizon", explode(lit(list(horizons))))
        .filter(get("ages", 0) >= cutoff)
        .select("*", counts)
        .select(
            "donor_id",
            "horizon",
            prior_days,
            (get("ages", prior_days - 1) - cutoff).alias("away"),
            (get("ages", 0) - cutoff).alias("since_first"),
            (prior_days - col("older")).alias("last_year"),
            (col("older") - col("oldest")).alias("year_before"),
            (col("observed") - prior_days).alias("actual_days"),
        )
    )


def _features() -> dict[str, Column]:
    def quantise_log1p(value: Column, steps_per_doubling: int) -> Column:
        step = math.log(2) / steps_per_doubling
        return rint(log1p(value) / step) * step

    absence = quantise_log1p(col("away") / YEAR_DAYS, 10)
    loyalty = quantise_log1p(col("prior_days") - 1, 3)
    # Smooth with one extra half-year interval so the mean is also defined for one-time donors.
    mean_interval = (col("since_first") - col("away") + 180) / col("prior_days")
    return {
        "absence": absence,
        "early_absence": least(expm1(absence), lit(4.0)),
        "loyalty": loyalty,
        "loyal_but_absent": loyalty * absence,
        "came_once": (col("prior_days") == 1).cast("double"),
        "seniority": quantise_log1p(col("since_first") / YEAR_DAYS, 3),
        "last_year_pace": quantise_log1p(col("last_year"), 5),
        "year_before_pace": quantise_log1p(col("year_before"), 3),
        "usual_pace": quantise_log1p(YEAR_DAYS / mean_interval, 4),
        "overdue": quantise_log1p(col("away") / mean_interval, 3),
    }


def donor_return_model_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the one-year return model, backtest on the last year, and save model and metrics."""
    model, predictions = backtest(load_histories(spark, data_dir), "binomial")
    scores = predictions.select(
        "donor_id",
        "prior_days",
        (col("actual_days") > 0).alias("returned"),
        col("predicted").alias("score"),
    )
    metrics = evaluate_probabilities(scores, "score", "returned")
    outputs = {"return_model": model.to_table(spark), "return_model_accuracy": metrics}
    publish_all(outputs, output_dir)
    return scores


def donor_visit_forecast_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the annual visit count model, backtest on the last year, and save the metrics."""
    _, predictions = backtest(load_histories(spark, data_dir), "poisson")
    forecasts = predictions.select(
        "donor_id", "prior_days", "actual_days", col("predicted").alias("expected_days")
    )
    metrics = evaluate_counts(forecasts, "expected_days", "actual_days")
    publish(metrics, output_dir, "visit_forecast_accuracy")
    return forecasts


def donor_outlook_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both donor models' predictions for the coming year."""
    return donor_outlook(load_histories(spark, data_dir))
