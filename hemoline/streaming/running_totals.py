"""Incremental aggregates with a few rows per key. Each batch reads and upserts only its own keys.

Per-key state is small: a few sums, or a set of dates bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    flatten,
    get,
    size,
    sort_array,
)

from hemoline.functions.dates import week_start
from hemoline.functions.numbers import sum_across_columns, or_zero, percent, total
from hemoline.functions.sequences import collect_sorted_periods, run_starts
from hemoline.operators.joins import prefilter
from hemoline.operators.series import explode_with_neighbours, latest_value
from hemoline.plans.donors.visit_log import filter_donor_visits
from hemoline.plans.facilities.counts import filter_dated_with_state, reporting_days
from hemoline.plans.quality.deliveries import filter_accepted_rows
from hemoline.rules import AGE_BANDS, FREQUENCY_BANDS, NEW_DONOR_COLUMNS
from hemoline.runtime.workspace import materialize, create_temp_folder
from hemoline.sources.incremental import KeyedTable
from hemoline.sources.store import Table, stored_schema
from hemoline.sources.tables import load
from hemoline.streaming.runner import (
    DeliveryLog,
    process_available,
    process_available_deliveries,
    read_table_stream,
)

_DONORS_SCHEMA = (
    "donor_id string, visit_days int, added_days int, last_visit date, frequency_band string, "
    "days array<date>"
)
_SPELLS_SCHEMA = "hospital string, first_date date, last_date date, report_days int, days array<date>"


def track_donor_counts(
    visit_log: DataFrame,
    visit_stream: DataFrame,
    load_delivery_log: DeliveryLog,
    output_dir: str,
) -> DataFrame:
    """Maintain the lifetime visit day count and frequency band of every donor in the stream.

    ``visit_log`` holds the historical visits. It is aggregated to visit days per donor on the first
    run and never read again. Each batch joins only its own donors to that history.
    """
    spark = visit_stream.sparkSession
    history_table = Table(spark, f"{output_dir}/logged_visit_days")
    donor_table = KeyedTable(
        spark, f"{output_dir}/donor_counts", ["donor_id"], _DONORS_SCHEMA
    )
    if not history_table.exists():
        history_table.replace(
            _collect_visit_days(visit_log).withColumnRenamed("days", "logged")
        )

    def process_batch(batch_df: DataFrame, delivery_log: DataFrame) -> None:
        incoming_df = materialize(
            _collect_visit_days(filter_accepted_rows(batch_df, delivery_log))
        )
        historical_days = coalesce("logged", array())
        all_days = array_union(historical_days, "days")
        history_df = prefilter(history_table.read(), incoming_df, "donor_id")
        streamed_days_df = _with_stored_days(incoming_df, donor_table, "donor_id")
        counts_df = streamed_days_df.join(history_df, "donor_id", "left").select(
            "donor_id",
            size(all_days).alias("visit_days"),
            (size(all_days) - size(historical_days)).alias("added_days"),
            array_max(all_days).alias("last_visit"),
            FREQUENCY_BANDS.label(size(all_days)).alias("frequency_band"),
            "days",
        )
        donor_table.upsert(counts_df)

    process_available_deliveries(
        visit_stream, load_delivery_log, output_dir, "donor_counts", process_batch
    )
    return donor_table.read().drop("days")


def track_weekly_new_donors(
    new_donor_stream: DataFrame, state_lookup: DataFrame, output_dir: str
) -> DataFrame:
    """Maintain weekly first-time donor counts per state, with the youngest age band's share."""
    total_donors = F.sum(sum_across_columns(map(or_zero, NEW_DONOR_COLUMNS.values())))
    youngest_donors = total(NEW_DONOR_COLUMNS[AGE_BANDS.labels[0]])
    weekly_df = (
        filter_dated_with_state(new_donor_stream, state_lookup)
        .groupBy("state", week_start("report_date").alias("week_start"))
        .agg(
            count("*").alias("reports"),
            total_donors.alias("donors"),
            percent(youngest_donors, total_donors).alias("young_pct"),
        )
    )
    path = f"{output_dir}/weekly_new_donors"
    keys = ["state", "week_start"]
    table = KeyedTable(weekly_df.sparkSession, path, keys, stored_schema(weekly_df))
    process_available(
        weekly_df,
        output_dir,
        "weekly_new_donors",
        lambda batch_df, _: table.upsert(batch_df),
    )
    return table.read()


def track_reporting_spells(
    update_stream: DataFrame,
    load_delivery_log: DeliveryLog,
    output_dir: str,
    max_gap_days: int = 14,
) -> DataFrame:
    """Sessionize each hospital's reports into spells with gaps of at most ``max_gap_days``.

    All of a hospital's spells are rewritten together, since a late report may merge two of them.
    ``ended`` depends on the latest date across all hospitals, so it is computed at read time.
    """
    table = KeyedTable(
        update_stream.sparkSession,
        f"{output_dir}/reporting_spells",
        ["hospital"],
        _SPELLS_SCHEMA,
    )

    def process_batch(batch_df: DataFrame, delivery_log: DataFrame) -> None:
        incoming_df = materialize(
            reporting_days(filter_accepted_rows(batch_df, delivery_log, "report_date"))
        )
        report_days_df = _with_stored_days(incoming_df, table, "hospital")
        hospitals_df = report_days_df.withColumn(
            "starts", run_starts(col("days"), max_gap_days)
        )
        end_index = coalesce("following", size("days"))
        spells_df = explode_with_neighbours(hospitals_df, "starts", "start").select(
            "hospital",
            get("days", "start").alias("first_date"),
            get("days", end_index - 1).alias("last_date"),
            (end_index - col("start")).alias("report_days"),
            F.slice("days", col("start") + 1, end_index - col("start")).alias("days"),
        )
        table.upsert(spells_df)

    process_available_deliveries(
        update_stream, load_delivery_log, output_dir, "reporting_spells", process_batch
    )
    stored_df = table.read().drop("days")
    inactive_days = datediff(latest_value(stored_df, "last_date"), "last_date")
    return stored_df.withColumn("ended", inactive_days > max_gap_days)


def _collect_visit_days(visits_df: DataFrame) -> DataFrame:
    return (
        filter_donor_visits(visits_df)
        .groupBy("donor_id")
        .agg(collect_sorted_periods("visit_date").alias("days"))
    )


def _with_stored_days(incoming_df: DataFrame, table: KeyedTable, key: str) -> DataFrame:
    """Merge each key's incoming ``days`` with those already stored in ``table``."""
    stored_by_key = prefilter(table.read(), incoming_df, key).groupBy(key)
    stored_days_df = stored_by_key.agg(flatten(collect_list("days")).alias("earlier"))
    merged_days = sort_array(array_union("days", coalesce("earlier", array())))
    return incoming_df.join(stored_days_df, key, "left").select(
        key, merged_days.alias("days")
    )


def stream_donor_counts_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new visits and update each donor's visit days and frequency band."""
    return track_donor_counts(
        load(spark, data_dir, "visits"),
        read_table_stream(spark, data_dir, "visit_deliveries"),
        lambda: load(spark, data_dir, "deliveries"),
        output_dir or create_temp_folder(spark),
    )


def stream_weekly_new_donors_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new reports of first-time donors and update each state's weekly totals."""
    return track_weekly_new_donors(
        read_table_stream(spark, data_dir, "new_donors"),
        load(spark, data_dir, "facility_state"),
        output_dir or create_temp_folder(spark),
    )


def stream_reporting_spells_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new facility updates and track which hospitals have stopped reporting."""
    return track_reporting_spells(
        read_table_stream(spark, data_dir, "facility_updates"),
        lambda: load(spark, data_dir, "deliveries"),
        output_dir or create_temp_folder(spark),
    )
