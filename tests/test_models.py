"""Test model accuracy on holdout data and on synthetic series with known components."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from hemoline.catalog import discover_queries
from hemoline.models import donor_outlook, facility_forecast
from hemoline.models.seasonal import seasonal_adjustment
from hemoline.models.segments import donor_segments
from hemoline.plans.donors.visit_log import donor_histories, load_histories
from hemoline.plans.facilities.counts import sum_by_hospital_day
from hemoline.sources.store import Table
from hemoline.sources.tables import load
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

QUERIES = discover_queries()

VISIT_DAYS_SQL = """
    SELECT DISTINCT donor_id, visit_date, max(visit_date) OVER () AS today
    FROM visits WHERE donor_id IS NOT NULL AND year(visit_date) - birth_date <= 65
"""
HOLDOUT_YEAR_SQL = f"""
    SELECT donor_id, (count(*) FILTER (visit_date <= today - 365))::INT AS prior_days,
        count(*)::INT - prior_days AS actual_days,
        max(visit_date - today) FILTER (visit_date <= today - 365) AS last_seen
    FROM ({VISIT_DAYS_SQL}) GROUP BY donor_id HAVING prior_days > 0
"""


@pytest.fixture(params=["sf0.001", "sf0.01"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


def roc_area(labels, scores):
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~labels).sum()
    )


def poisson_deviance(actual, expected):
    return 2 * np.mean(
        actual * np.log(np.maximum(actual, 1) / expected) - actual + expected
    )


def test_return_model_beats_recency_baseline_and_scores_match_after_reload(
    spark, data, tmp_path
):
    result = QUERIES["donor_return_model"](spark, data, str(tmp_path))
    sql = f"SELECT donor_id, prior_days, actual_days > 0 AS returned FROM ({HOLDOUT_YEAR_SQL})"
    assert_matches_sql(result.drop("score"), sql, data)

    scored = result.toPandas()
    last_seen = {row[0]: row[3] for row in run_sql(HOLDOUT_YEAR_SQL, data)[1]}
    auc = roc_area(scored.returned, scored.score)
    brier = np.mean((scored.score - scored.returned) ** 2)
    assert auc > roc_area(scored.returned, scored.donor_id.map(last_seen))
    assert brier < 0.6 * scored.returned.var(ddof=0)
    metrics = Table(spark, f"{tmp_path}/return_model_accuracy").read().first()
    assert metrics == pytest.approx(
        (len(scored), auc, brier, scored.returned.var(ddof=0)), 1e-3
    )

    model = donor_outlook.DonorModel.from_table(
        Table(spark, f"{tmp_path}/return_model").read()
    )
    features = donor_outlook.build_donor_features(
        load_histories(spark, data), days_back=365
    )
    rescored = features.select("donor_id", model.predict())
    assert_same_rows(rescored.collect(), zip(scored.donor_id, scored.score))


def test_visit_forecast_beats_mean_baseline_and_approximates_total(
    spark, data, tmp_path
):
    result = QUERIES["donor_visit_forecast"](spark, data, str(tmp_path))
    sql = f"SELECT * EXCLUDE (last_seen) FROM ({HOLDOUT_YEAR_SQL})"
    assert_matches_sql(result.drop("expected_days"), sql, data)

    actual, expected = (
        result.select("actual_days", "expected_days").toPandas().to_numpy().T
    )
    deviance = poisson_deviance(actual, expected)
    baseline = poisson_deviance(actual, actual.mean())
    assert 0 < expected.min() and expected.max() <= 365
    assert deviance < 0.45 * baseline
    assert expected.sum() == pytest.approx(actual.sum(), rel=0.15)
    metrics = Table(spark, f"{tmp_path}/visit_forecast_accuracy").read().first()
    assert metrics[-2:] == pytest.approx((deviance, baseline))


@pytest.mark.parametrize("family", ["binomial", "poisson"])
def test_donor_models_have_no_holdout_leakage(spark, data_root, family):
    def collect_predictions(visits):
        _, holdout = donor_outlook.backtest(donor_histories(visits), family)
        return holdout.select("donor_id", "predicted").collect()

    past = load(spark, f"{data_root}/sf0.001", "visits").where(
        "visit_date <= '2022-12-31'"
    )
    one_visit = make_df(spark, "visits", [("late", day("2023-12-31"), 1990)])
    all_returned = past.withColumn("visit_date", lit(day("2023-01-01"))).union(
        one_visit
    )
    assert_same_rows(
        collect_predictions(past.union(one_visit)),
        collect_predictions(past.union(all_returned)),
    )


def test_outlook_scores_recent_regular_donors_above_lapsed_donors(spark, small_data):
    outlook = QUERIES["donor_outlook"](spark, small_data).toPandas()
    regulars = outlook.query("visit_days >= 8 and recency_days < 180")
    lapsed = outlook.query("recency_days > 1500")
    assert regulars.return_chance.mean() > 0.6 > 0.05 > lapsed.return_chance.mean()
    assert regulars.expected_days.median() > 1 > lapsed.expected_days.max()


def test_segments_are_compact_clusters_with_matching_profiles(spark, data, tmp_path):
    result = QUERIES["donor_segments"](spark, data, str(tmp_path))
    sql = f"""
        SELECT donor_id, count(*)::INT AS visit_days, min(today - visit_date)::INT AS recency_days,
            (max(visit_date) - min(visit_date))::INT AS tenure_days
        FROM ({VISIT_DAYS_SQL}) GROUP BY donor_id
    """
    assert_matches_sql(result.drop("segment"), sql, data)

    donors = result.toPandas()
    raw = np.column_stack(
        [np.log(donors.visit_days), donors.recency_days, donors.tenure_days]
    )
    points = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    labels = donors.segment.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[labels]) ** 2).sum() < 0.21 * (points**2).sum()
    assert np.mean(distances.argmin(axis=1) == labels) > 0.97
    profiles = sorted(Table(spark, f"{tmp_path}/segment_profiles").read().collect())
    assert [profile.donors for profile in profiles] == np.bincount(labels).tolist()


@pytest.mark.parametrize("dates, segments", [(1, 1), (3, 3)])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, dates, segments):
    rows = [(f"D{n}", day("2024-01-01") + timedelta(n % dates), 1990) for n in range(9)]
    segmented = donor_segments(donor_histories(make_df(spark, "visits", rows)))
    actual = set(collect_sorted_rows(segmented, "recency_days", "segment"))
    assert sorted(segment for _, segment in actual) == list(range(segments))


def test_facility_forecast_beats_mean_baseline_and_covers_next_28_days(
    spark, data, tmp_path
):
    result = QUERIES["facility_forecast"](spark, data, str(tmp_path))
    holdout_sql = """
        SELECT hospital, report_date, sum(daily)::BIGINT AS actual,
            avg(actual) FILTER (report_date <= cutoff) OVER (PARTITION BY hospital) AS mean
        FROM (
            SELECT *, max(report_date) OVER () - 28 AS cutoff FROM facility_daily
            WHERE hospital IS NOT NULL AND report_date IS NOT NULL AND daily IS NOT NULL
        )
        GROUP BY hospital, report_date, cutoff
        QUALIFY report_date > cutoff
            AND count(*) FILTER (report_date <= cutoff) OVER (PARTITION BY hospital) >= 28
    """
    assert_matches_sql(
        result.drop("forecast"), f"SELECT * EXCLUDE (mean) FROM ({holdout_sql})", data
    )

    holdout = result.toPandas()
    mae = (holdout.actual - holdout.forecast).abs().mean()
    baseline = np.mean(
        [abs(actual - mean) for *_, actual, mean in run_sql(holdout_sql, data)[1]]
    )
    assert holdout.forecast.min() >= 0 and mae < 0.7 * baseline
    metrics = Table(spark, f"{tmp_path}/facility_forecast_accuracy").read().first()
    assert metrics == pytest.approx((len(holdout), mae, baseline))
    forecast = Table(spark, f"{tmp_path}/facility_forecast").read().toPandas()
    assert set(forecast.groupby("hospital").report_date.nunique()) == {28}
    assert forecast.report_date.min() == holdout.report_date.max() + timedelta(1)


def test_facility_forecast_has_no_holdout_leakage(spark, awkward_data):
    def collect_forecasts(totals):
        return facility_forecast.backtest(totals).drop("actual").collect()

    totals = sum_by_hospital_day(load(spark, awkward_data, "facility_daily"))
    inflated = when(col("report_date") > "2024-04-02", 999).otherwise(col("day_total"))
    assert_same_rows(
        collect_forecasts(totals),
        collect_forecasts(totals.withColumn("day_total", inflated)),
    )


def test_seasonal_components_are_recovered_despite_outliers_and_gap(spark):
    rng = np.random.default_rng(0)
    offset = np.delete(np.arange(1200), slice(500, 560))
    trend = 80 + 0.05 * offset
    weekly_factor = np.array([0.6, 0.9, 1.0, 1.0, 0.7, 1.5, 1.3])[offset % 7]
    yearly_factor = 1 + 0.2 * np.sin(2 * np.pi * offset / 365.25)
    totals = rng.poisson(trend * weekly_factor * yearly_factor)
    outlier_indices = rng.choice(len(offset), 30, replace=False)
    totals[outlier_indices] *= np.resize([10, 4, -1], 30)
    rows = [
        (day("2021-01-04") + timedelta(int(o)), "H", int(n))
        for o, n in zip(offset, totals)
    ]

    counts = make_df(spark, "facility_daily", rows)
    components = seasonal_adjustment(counts).orderBy("report_date").toPandas()
    np.testing.assert_allclose(components.trend, trend, rtol=0.05)
    assert np.abs(components.weekly - trend * (weekly_factor - 1)).mean() < 2
    assert (
        np.abs(components.yearly - trend * weekly_factor * (yearly_factor - 1)).mean()
        < 2
    )
    assert set(np.flatnonzero(components.outlier)) == set(outlier_indices)


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_seasonal_components_sum_to_observed_totals(spark, request, tables):
    counts = load(spark, request.getfixturevalue(tables), "facility_daily")
    components = seasonal_adjustment(counts).toPandas()
    assert len(components) == sum_by_hospital_day(counts).count()
    reconstructed = (
        components.trend + components.weekly + components.yearly + components.remainder
    )
    np.testing.assert_allclose(reconstructed, components.day_total, atol=1e-6)
    series_max = components.groupby("hospital").day_total.transform("max").clip(lower=1)
    assert components.trend.between(0, 1.5 * series_max).all()


def test_short_and_degenerate_series_have_no_seasonality(spark):
    series = {
        "one day": [7],
        "steady": [5] * 40,
        "zeros": [0] * 40,
        "negative": [-3, -4],
    }
    rows = [
        (day("2024-01-01") + timedelta(offset), hospital, value)
        for hospital, values in series.items()
        for offset, value in enumerate(values)
    ]
    components = seasonal_adjustment(make_df(spark, "facility_daily", rows)).toPandas()
    np.testing.assert_allclose(
        components.trend, components.day_total.clip(lower=0), atol=0.01
    )
    np.testing.assert_allclose(components[["weekly", "yearly"]], 0, atol=0.01)


def test_insufficient_history_yields_default_model_with_zero_training_cases(
    spark, tmp_path
):
    rows = [("A", day("2023-01-01"), 1990), ("A", day("2024-03-01"), 1990)]
    data = write_tables(tmp_path / "data", visits=rows)
    assert collect_sorted_rows(
        QUERIES["donor_return_model"](spark, data, str(tmp_path))
    ) == [("A", 1, True, 0.5)]
    assert collect_sorted_rows(QUERIES["donor_visit_forecast"](spark, data)) == [
        ("A", 1, 1, 1.0)
    ]
    assert Table(spark, f"{tmp_path}/return_model").read().first().cases == 0


# With two years of history every donor is recent, so even a model fitted on the holdout year
# only reduces the error to 85% of the baseline.
@pytest.mark.parametrize(
    "since, error_share", [("2021-04-18", 0.75), ("2022-04-25", 0.93)]
)
def test_donor_models_beat_baselines_with_short_history(
    spark, small_data, since, error_share
):
    histories = donor_histories(
        load(spark, small_data, "visits").where(f"visit_date >= '{since}'")
    )
    probabilities, counts = (
        donor_outlook.backtest(histories, family)[1].toPandas()
        for family in ("binomial", "poisson")
    )
    returned = probabilities.actual_days > 0
    actual = counts.actual_days
    assert roc_area(returned, probabilities.predicted) > roc_area(
        returned, -probabilities.away
    )
    assert np.mean(
        (probabilities.predicted - returned) ** 2
    ) <= error_share * returned.var(ddof=0)
    assert poisson_deviance(actual, counts.predicted) <= 0.6 * poisson_deviance(
        actual, actual.mean()
    )
    assert counts.predicted.sum() == pytest.approx(actual.sum(), rel=0.25)
