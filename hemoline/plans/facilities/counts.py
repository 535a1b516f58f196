"""Facility count transformations shared by the state and hospital analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hemoline.functions.records import explode_records, make_struct
from hemoline.functions.sequences import collect_sorted_periods
from hemoline.operators.joins import join_lookup
from hemoline.operators.summaries import collect_by_key, sum_by_key, drop_null_keys
from hemoline.rules import BLOOD_COLUMNS, BLOOD_TYPES
from hemoline.sources.tables import load_all


def with_state(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``state`` with a left join on the exact hospital name; null for unmatched hospitals."""
    return join_lookup(rows, lookup, "hospital", how="left")


def filter_dated_with_state(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add each hospital's ``state``, dropping rows with no ``report_date`` or no matching state."""
    return join_lookup(
        drop_null_keys(rows, "report_date"), drop_null_keys(lookup, "state"), "hospital"
    )


def sum_by_hospital(
    rows: DataFrame, lookup: DataFrame, measures: Sequence[str], **periods: Column
) -> DataFrame:
    """Sum ``measures`` by hospital and the named ``periods``, for hospitals with a ``state``.

    Aggregating before the join avoids shuffling the raw rows, even if the lookup is too large to
    broadcast.
    """
    totals = sum_by_key(rows.withColumns(periods), ["hospital", *periods], measures)
    return totals.join(drop_null_keys(lookup, "state"), "hospital")


def sum_by_state(
    rows: DataFrame, lookup: DataFrame, measures: Sequence[str], **periods: Column
) -> DataFrame:
    """Roll up the ``sum_by_hospital`` totals by ``state``."""
    hospital_totals = sum_by_hospital(rows, lookup, measures, **periods)
    return sum_by_key(hospital_totals, ["state", *periods], measures)


def sum_by_hospital_day(counts: DataFrame) -> DataFrame:
    """Compute each hospital's ``day_total`` for every date with a non-null count.

    The result has at most one row per hospital and calendar day regardless of input size, so a
    hospital's full time series fits in a single task.
    """
    valid_counts = drop_null_keys(counts, "hospital", "report_date", "daily")
    return valid_counts.groupBy("hospital", "report_date").agg(
        F.sum("daily").alias("day_total")
    )


def reporting_days(counts: DataFrame) -> DataFrame:
    """Return one row per hospital with the sorted distinct ``days`` that have any report."""
    days = collect_sorted_periods("report_date").alias("days")
    return collect_by_key(drop_null_keys(counts, "hospital"), ["hospital"], days)


def unpivot_blood_types(rows: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each row into four (``blood_type``, ``donations``) rows, keeping ``id_columns``."""
    records = (
        make_struct(blood_type=blood_type, donations=col(column))
        for blood_type, column in zip(BLOOD_TYPES, BLOOD_COLUMNS)
    )
    return rows.select(*id_columns, explode_records(records))


def blood_type_long(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return one row per report and blood type, with the hospital's state."""
    return unpivot_blood_types(
        with_state(counts, lookup), "report_date", "hospital", "state"
    )


def blood_type_long_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full count history in long format, with one row per report and blood type."""
    return blood_type_long(
        *load_all(spark, data_dir, "facility_daily", "facility_state")
    )
