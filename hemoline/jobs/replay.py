"""Reconstruct the headline metrics of each past daily run, as of the time it ran.

No run is re-executed. Each version of a visit date or facility report has a validity interval
``[since, until)``, from the first run that saw it to the first run that saw a newer version. Rows
are aggregated by interval, so the cost does not grow with the number of runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from hemoline.functions.dates import clock_text
from hemoline.functions.numbers import total, column_totals
from hemoline.functions.records import explode_records, make_struct
from hemoline.operators.joins import join_lookup
from hemoline.operators.series import cumulative_window, trailing_days
from hemoline.operators.summaries import sum_by_key, drop_null_keys
from hemoline.plans.donors.visit_log import filter_eligible_visits
from hemoline.plans.facilities.counts import with_state
from hemoline.rules import ACCEPTED_STATUS, DAILY_RUN_TIME, WINDOW_DAYS
from hemoline.runtime.workspace import materialize
from hemoline.sources.store import publish
from hemoline.sources.tables import load_all

# Sentinel bounds for open-ended intervals, in days since the Unix epoch.
_ALWAYS, _NEVER = -(2**40), 2**40
_INPUTS = (
    "deliveries",
    "visits",
    "visit_deliveries",
    "facility_daily",
    "facility_updates",
    "facility_state",
)


def replay_daily_runs(
    deliveries: DataFrame,
    visits: DataFrame,
    delivered_visits: DataFrame,
    facility_counts: DataFrame,
    updates: DataFrame,
    state_lookup: DataFrame,
) -> DataFrame:
    """Return point-in-time metrics for each day with a download attempt.

    Each row reflects only the deliveries that had landed before that day's run. It contains the
    state map's ``window_end`` and ``window_total``, the latest ``visit_date`` with its
    ``day_visits``, and the counts of ``one_time`` donors and ``repeaters``.
    """
    landed_day = unix_date(col("landed_at").cast("date")).cast("bigint")
    missed_cutoff = (clock_text(col("landed_at")) >= DAILY_RUN_TIME).cast("int")
    runs = deliveries.select(landed_day.alias("run")).distinct()
    first_seen = deliveries.filter(col("http_status") == ACCEPTED_STATUS).select(
        "delivery_id", (landed_day + missed_cutoff).alias("since")
    )
    spans = _visit_spans(visits, delivered_visits, first_seen)
    metrics = runs
    for metric_df in (
        _window_totals(facility_counts, updates, state_lookup, first_seen, runs),
        _latest_day_visits(spans, runs),
        _retention(spans, runs),
    ):
        metrics = metrics.join(metric_df, "run", "left")
    return (
        metrics.select(date_from_unix_date("run").alias("run_date"), "*")
        .drop("run")
        .fillna(0)
    )


def _with_validity_end(versions: DataFrame, order_col: str, *keys: str) -> DataFrame:
    """Add ``until``: the earliest ``since`` per ``keys`` among rows with a higher ``order_col``."""
    newer_rows = (
        Window.partitionBy(*keys)
        .orderBy(desc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return versions.withColumn(
        "until", coalesce(F.min("since").over(newer_rows), lit(_NEVER))
    )


def _expand_spans_to_runs(spans: DataFrame, runs: DataFrame) -> DataFrame:
    """Explode per-date totals to one row per ``run`` in their validity interval.

    The size of both inputs is bounded by the date range, not by the data volume.
    """
    active_runs = F.filter(
        "runs", lambda run: run.between(col("since"), col("until") - 1)
    )
    with_runs = spans.withColumn("runs", runs.agg(collect_set("run")).scalar())
    return with_runs.withColumn("run", explode(active_runs)).drop("runs")


def _visit_spans(
    visits: DataFrame, delivered: DataFrame, first_seen: DataFrame
) -> DataFrame:
    """Return the eligible visits visible to any run, with their validity intervals."""
    delivered = join_lookup(
        drop_null_keys(delivered, "visit_date"), first_seen, "delivery_id"
    )
    versions = delivered.select("visit_date", "delivery_id", "since").distinct()
    baseline = versions.select("visit_date", lit(None), lit(_ALWAYS)).distinct()
    # Stored rows have a null delivery_id; wrapping the join key in a struct makes it null-safe.
    version_key = struct("visit_date", "delivery_id").alias("version")
    ends = _with_validity_end(
        versions.union(baseline), "delivery_id", "visit_date"
    ).select(version_key, "until")

    stored = visits.withColumn("since", lit(_ALWAYS))
    eligible = filter_eligible_visits(
        delivered.unionByName(stored, allowMissingColumns=True)
    )
    spans = join_lookup(
        eligible.select("*", version_key), materialize(ends), "version", how="left"
    )
    return spans.fillna({"until": _NEVER}).filter("since < until")


def _latest_day_visits(spans: DataFrame, runs: DataFrame) -> DataFrame:
    daily_counts = _expand_spans_to_runs(
        spans.groupBy("visit_date", "since", "until").count(), runs
    )
    return daily_counts.groupBy("run").agg(
        F.max("visit_date").alias("visit_date"),
        max_by("count", "visit_date").alias("day_visits"),
    )


def _retention(spans: DataFrame, runs: DataFrame) -> DataFrame:
    """Count one-time and repeat donors per run as a running sum of segment transitions."""
    events = make_struct(run=col("since"), change=1), make_struct(
        run=col("until"), change=-1
    )
    changes = spans.select("donor_id", explode_records(events)).filter(
        col("run") < _NEVER
    )
    running_count = F.sum("change").over(cumulative_window("run", "donor_id"))

    def segment_delta(low: int, high: int) -> Column:
        was_in_segment = (running_count - col("change")).between(low, high)
        return running_count.between(low, high).cast("int") - was_in_segment.cast("int")

    deltas = {"one_time": segment_delta(1, 1), "repeaters": segment_delta(2, 2**62)}
    transitions = sum_by_key(changes, ["donor_id", "run"], ["change"]).withColumns(
        deltas
    )
    by_run = (
        transitions.unionByName(runs, allowMissingColumns=True)
        .groupBy("run")
        .agg(*column_totals(deltas))
    )
    return by_run.withColumns(
        {name: F.sum(name).over(cumulative_window("run")) for name in deltas}
    )


def _window_totals(
    counts: DataFrame,
    updates: DataFrame,
    lookup: DataFrame,
    first_seen: DataFrame,
    runs: DataFrame,
) -> DataFrame:
    keys = ("report_date", "hospital")
    # Updates only move the window forward, so older stored rows can never fall inside it.
    stored = (
        trailing_days(counts, "report_date", WINDOW_DAYS)
        .groupBy(*keys, lit(_ALWAYS).alias("since"))
        .agg(total("daily").alias("daily"))
    )
    updated = (
        join_lookup(drop_null_keys(updates, *keys), first_seen, "delivery_id")
        .groupBy(*keys, "since")
        .agg(
            max_by("daily", "update_id").alias("daily"),
            F.max("update_id").alias("update_id"),
        )
    )
    versions = _with_validity_end(
        updated.unionByName(stored, allowMissingColumns=True), "update_id", *keys
    )
    daily_totals = (
        with_state(versions, lookup)
        .groupBy("report_date", "since", "until")
        .agg(total(when(isnotnull("state"), col("daily"))).alias("daily"))
    )
    return (
        _expand_spans_to_runs(daily_totals, runs)
        .withColumn("window_end", F.max("report_date").over(Window.partitionBy("run")))
        .filter(datediff("window_end", "report_date") <= WINDOW_DAYS)
        .groupBy("run", "window_end")
        .agg(total("daily").alias("window_total"))
    )


def replay_daily_runs_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and publish the point-in-time headline metrics of every past daily run."""
    return publish(
        replay_daily_runs(*load_all(spark, data_dir, *_INPUTS)), output_dir, "past_runs"
    )
