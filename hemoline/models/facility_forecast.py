"""Forecast each hospital's daily donations four weeks ahead.

The forecast is the hospital's weekday profile, scaled by the ratio of its recent totals to their
profile values. Profiles use geometric means and recent totals are capped, which limits the
influence of blood drives and data entry errors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    map_from_entries,
    sequence,
    struct,
    try_divide,
)

from hemoline.functions.records import make_struct
from hemoline.operators.series import latest_value
from hemoline.plans.facilities.counts import sum_by_hospital_day
from hemoline.runtime.parallel import run_concurrently
from hemoline.runtime.workspace import materialize, create_temp_folder
from hemoline.sources.store import publish
from hemoline.sources.tables import load

HORIZON_DAYS = 28


def fit_profiles(
    daily_df: DataFrame, origin: Column, half_life: int = 21, min_dates: int = 28
) -> DataFrame:
    """Fit each hospital's weekday profile and recent ``level`` on data up to ``origin``.

    Level weights decay with a half-life of ``half_life`` days and drop to 0 after eight half-lives.
    """
    history = daily_df.withColumns(
        {"origin": origin, "weekday": F.weekday("report_date")}
    )
    history = history.filter(col("report_date") <= col("origin"))
    value = greatest("day_total", lit(0))
    weekday_stats = history.groupBy("hospital", "origin", "weekday").agg(
        count("*").alias("dates"),
        F.sum("day_total").alias("donations"),
        expm1(avg(log1p(value))).alias("usual"),
    )
    profiles = weekday_stats.groupBy("hospital").agg(
        F.max("origin").alias("origin"),
        F.sum("dates").alias("dates"),
        (F.sum("donations") / F.sum("dates")).alias("mean"),
        map_from_entries(collect_list(struct("weekday", "usual"))).alias("by_weekday"),
        (F.sum(col("usual") * col("dates")) / F.sum("dates")).alias("any_day"),
    )

    half_lives = datediff("origin", "report_date") / half_life
    weighted = make_struct(
        weekday=col("weekday"), value=value, weight=F.pow(0.5, half_lives)
    )
    by_hospital = history.filter(half_lives < 8).groupBy("hospital")
    recent = by_hospital.agg(collect_list(weighted).alias("days"))

    def weighted_sum(term: Callable[[Column], Column]) -> Column:
        return aggregate(
            "days", lit(0.0), lambda acc, day: acc + day["weight"] * term(day)
        )

    observed = weighted_sum(
        lambda day: least(day["value"], 3 * _weekday_profile(day["weekday"]) + 3)
    )
    expected = weighted_sum(lambda day: _weekday_profile(day["weekday"]))
    return (
        profiles.filter(col("dates") >= min_dates)
        .join(recent, "hospital", "left")
        .withColumn("level", coalesce(try_divide(observed, expected), lit(1.0)))
        .drop("days")
    )


def backtest(daily_df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the last ``horizon`` days of ``sum_by_hospital_day`` output from earlier data.

    ``baseline`` is a naive forecast for comparison: the hospital's mean over the training period.
    """
    cutoff = daily_df.agg(date_sub(F.max("report_date"), horizon)).scalar()
    holdout = daily_df.filter(col("report_date") > cutoff)
    return holdout.join(fit_profiles(daily_df, cutoff), "hospital").select(
        "hospital",
        "report_date",
        col("day_total").alias("actual"),
        _forecast().alias("forecast"),
        col("mean").alias("baseline"),
    )


def forecast_ahead(daily_df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast ``horizon`` days past the end of the data, assuming each hospital reports."""
    dates = sequence(date_add("origin", 1), date_add("origin", horizon))
    profiles = fit_profiles(daily_df, latest_value(daily_df, "report_date"))
    future_df = profiles.withColumn("report_date", explode(dates))
    return future_df.select("hospital", "report_date", _forecast().alias("forecast"))


def evaluate_forecast(backtest_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of a ``backtest`` forecast and its baseline."""
    return backtest_df.agg(
        count("*").alias("cases"),
        avg(F.abs(col("actual") - col("forecast"))).alias("absolute_error"),
        avg(F.abs(col("actual") - col("baseline"))).alias("baseline_absolute_error"),
    )


def _weekday_profile(weekday: Column) -> Column:
    return coalesce(col("by_weekday")[weekday], "any_day")


def _forecast() -> Column:
    return _weekday_profile(F.weekday("report_date")) * col("level")


def facility_forecast_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write four weeks of forecasts per hospital and backtest on the last four weeks."""
    folder = output_dir or create_temp_folder(spark)
    daily_df = materialize(sum_by_hospital_day(load(spark, data_dir, "facility_daily")))
    backtest_df, _ = run_concurrently(
        spark,
        lambda: publish(backtest(daily_df), folder, "facility_forecast_test"),
        lambda: publish(forecast_ahead(daily_df), folder, "facility_forecast"),
    )
    publish(evaluate_forecast(backtest_df), folder, "facility_forecast_accuracy")
    return backtest_df.drop("baseline")
