"""Visit log storage: full deliveries overwrite the log and partial deliveries are merged in."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    date_format,
    explode,
    from_json,
    get,
    isnull,
    lit,
    shiftright,
    struct,
    trunc,
    xxhash64,
)

from hemoline.functions.numbers import or_zero, total
from hemoline.jobs.quarantine import quarantine_by_batch
from hemoline.operators.joins import prefilter
from hemoline.operators.summaries import sum_by_key, drop_null_keys
from hemoline.plans.donors.visit_log import (
    filter_eligible_visits,
    compute_visit_frequency,
)
from hemoline.plans.quality.deliveries import filter_accepted_rows, filter_rejected_rows
from hemoline.rules import MAX_DONOR_AGE
from hemoline.runtime.parallel import run_concurrently
from hemoline.runtime.workspace import materialize, create_temp_folder
from hemoline.sources.incremental import (
    DEFAULT_PERIOD,
    NULL_PARTITION,
    DatePartitionedTable,
    Period,
)
from hemoline.sources.parquet_delivery import read_delivery
from hemoline.sources.store import Table
from hemoline.sources.tables import SCHEMAS, load, load_all, table_path

_COMPACT_EVERY = 16


class VisitStore:
    """The visit log stored under ``store_dir``, partitioned by ``period``.

    Each row records the id of the partial delivery it came from, if any.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, period: Period = DEFAULT_PERIOD
    ) -> None:
        self.spark = spark
        self.quarantine = Table(spark, f"{store_dir}/visit_quarantine")
        self._count_changes = Table(spark, f"{store_dir}/visit_count_changes")
        self._path = f"{store_dir}/visit_log"
        self._period = period

    def exists(self) -> bool:
        """Return whether a log has been stored."""
        return self._log().exists()

    def read(self) -> DataFrame:
        """Read the current log."""
        return self._log().read()

    def latest_period(self) -> DataFrame:
        """Read the partition that contains the latest eligible visit."""
        log = self._log()
        return latest_period(log.read, log.parts())

    def frequency(self, visits: DataFrame | None = None) -> DataFrame:
        """Refresh and return the stored per-donor counts (see ``compute_visit_frequency``).

        If ``visits`` is given, donors that do not appear in it may be omitted.
        """
        self._update_counts()
        changes = self._count_changes.read()
        if visits is not None:
            changes = prefilter(changes, visits, "donor_id")
        return self._counts(changes)

    def distribution(self) -> DataFrame:
        """Return the number of ``donors`` per ``donation_count``, from the count table's metadata."""
        self._update_counts()
        json_col = lit(json.dumps(self._count_changes.note("distribution")))
        pairs = self.spark.range(1).select(
            explode(from_json(json_col, "array<array<bigint>>"))
        )
        return pairs.select(
            get("col", 0).alias("donation_count"), get("col", 1).alias("donors")
        )

    def replace(self, visits: DataFrame) -> None:
        """Atomically overwrite the entire log with ``visits``."""
        null_delivery_id = lit(None).cast("bigint").alias("delivery_id")
        log = self._log()
        log.period = self._period
        log.replace(
            visits.select(null_delivery_id, "donor_id", "visit_date", "birth_date"),
            sources={},
        )

    def replace_from(self, delivery_path: str) -> None:
        """Overwrite the log with a full Parquet delivery.

        An invalid delivery raises ``DeliveryError`` and leaves the log unchanged.
        """
        self.replace(read_delivery(self.spark, delivery_path, SCHEMAS["visits"]))

    def merge(self, delivered_visits: DataFrame, deliveries: DataFrame) -> None:
        """Overwrite each date's rows with the latest accepted delivery for that date.

        A delivery consists of all rows of ``delivered_visits`` with its id, across any number of
        files. Deliveries may arrive out of order or be replayed in later calls. A delivery that
        has gained rows replaces its earlier version.
        """
        accepted = filter_accepted_rows(delivered_visits, deliveries, "visit_date")
        rejected = filter_rejected_rows(delivered_visits, deliveries, "visit_date")
        run_concurrently(
            self.spark,
            lambda: self._replace_dates(accepted),
            lambda: quarantine_by_batch(self.quarantine, rejected, "delivery_id"),
        )

    def _replace_dates(self, accepted: DataFrame) -> None:
        """Overwrite the dates that have a newer or changed delivery.

        The log's metadata stores one delivery id and fingerprint per date, so its size is bounded
        by the date range.
        """
        log = self._log()
        sources = log.note("sources") or {}
        candidates = (
            accepted.groupBy("visit_date", "delivery_id")
            .agg(fingerprint().alias("fingerprint"))
            .groupBy(col("visit_date").cast("string"))
            .agg(F.max(struct("delivery_id", "fingerprint")))
        )
        updates = {
            day: list(candidate)
            for day, candidate in candidates.collect()
            if day not in sources
            or (candidate[0] >= sources[day][0] and list(candidate) != sources[day])
        }
        if updates:
            keys_sql = ", ".join(
                f"'{day} {delivery_id}'" for day, (delivery_id, _) in updates.items()
            )
            new_rows = accepted.filter(
                f"concat_ws(' ', visit_date, delivery_id) IN ({keys_sql})"
            )
            log.replace_days(new_rows, list(updates), sources=sources | updates)

    def _update_counts(self) -> None:
        log, counts = self._log(), self._count_changes
        processed_version = counts.note("log_version")
        sources = log.note("sources") or {}
        if processed_version == log.version():
            return
        metadata = {"log_version": log.version(), "sources": sources}
        changes = log.changes_since(processed_version) if processed_version else None
        if changes:
            old_sources = counts.note("sources")
            is_changed = log.on_days(
                [day for day in sources if sources[day] != old_sources.get(day)]
            )
            self._add_counts(*(df.filter(is_changed) for df in changes), metadata)
        else:
            staged = counts.stage(compute_visit_frequency(log.read()), **metadata)
            staged.commit(
                distribution=staged.read().groupBy("donation_count").count().collect()
            )

    def _add_counts(self, added: DataFrame, removed: DataFrame, metadata: dict) -> None:
        """Append non-zero per-donor deltas and update the distribution, compacting periodically."""
        counts = self._count_changes
        count_col = col("donation_count")
        retractions = compute_visit_frequency(removed).withColumn(
            "donation_count", -count_col
        )
        deltas = materialize(
            self._counts(compute_visit_frequency(added).union(retractions))
        )
        old_counts = self._counts(prefilter(counts.read(), deltas, "donor_id"))
        transitions = deltas.join(
            old_counts.toDF("donor_id", "before"), "donor_id", "left"
        )

        distribution = Counter(dict(counts.note("distribution")))
        for old_count, delta, donors in (
            transitions.groupBy(or_zero("before"), count_col).count().collect()
        ):
            distribution.update({old_count: -donors, old_count + delta: donors})
        del distribution[0]
        metadata |= {"distribution": list((+distribution).items())}
        if counts.version() % _COMPACT_EVERY:
            counts.append(deltas, **metadata)
        else:
            counts.replace(self._counts(counts.read().union(deltas)), **metadata)

    @staticmethod
    def _counts(changes: DataFrame) -> DataFrame:
        return sum_by_key(changes, ["donor_id"], ["donation_count"]).filter(
            "donation_count != 0"
        )

    def _log(self) -> DatePartitionedTable:
        schema = SCHEMAS["visit_deliveries"]
        return DatePartitionedTable(
            self.spark, self._path, "visit_date", self._period, schema
        )


def fingerprint() -> Column:
    """Aggregate visit rows into an order-independent checksum string."""
    row_hash = xxhash64(isnull("visit_date"), "visit_date", "birth_date", "donor_id")
    sums = (
        F.sum(shiftright(row_hash, shift).bitwiseAND(2**21 - 1))
        for shift in (0, 21, 42)
    )
    return concat_ws(" ", count("*"), *sums)


def latest_period(
    read: Callable[[Sequence[str]], DataFrame],
    partitions: Sequence[str],
    max_age: int = MAX_DONOR_AGE,
) -> DataFrame:
    """Read the latest date partition with an eligible visit, without scanning older ones."""
    partition_dfs = (
        read([name])
        for name in sorted(partitions, reverse=True)
        if name != NULL_PARTITION
    )
    with_visits = (
        df for df in partition_dfs if not filter_eligible_visits(df, max_age).isEmpty()
    )
    return next(with_visits, read([]))


def open_visit_store(spark: SparkSession, data_dir: str, store_dir: str) -> VisitStore:
    """Open the store in ``store_dir``, initialising it from the ``visits`` table if it is new."""
    store = VisitStore(spark, store_dir)
    if not store.exists():
        store.replace(load(spark, data_dir, "visits"))
    return store


def daily_control_totals(log: DataFrame) -> DataFrame:
    """Count visits and distinct donors per visit date and source delivery."""
    by_date = drop_null_keys(log, "visit_date").groupBy("visit_date", "delivery_id")
    return by_date.agg(
        count("*").alias("visits"), count_distinct("donor_id").alias("donors")
    )


def monthly_control_totals(log: DataFrame) -> DataFrame:
    """Compute monthly control totals over every visit column, to reconcile two copies of a log."""
    monthly_totals = log.groupBy(trunc("visit_date", "month").alias("visit_month")).agg(
        count("*").alias("visits"),
        count_distinct("donor_id").alias("donors"),
        total("birth_date").alias("birth_sum"),
    )
    month_label = coalesce(date_format("visit_month", "yyyy-MM"), lit("none"))
    return monthly_totals.withColumn("visit_month", month_label)


def replace_snapshot_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the delivered snapshot and overwrite the stored visit log with it."""
    store = VisitStore(spark, output_dir or create_temp_folder(spark))
    store.replace_from(table_path(data_dir, "visits"))
    return monthly_control_totals(store.read())


def merge_visit_deliveries_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, late-arriving and corrected days into the stored visit log."""
    store = open_visit_store(spark, data_dir, output_dir or create_temp_folder(spark))
    delivered_visits, deliveries = load_all(
        spark, data_dir, "visit_deliveries", "deliveries"
    )
    store.merge(delivered_visits, deliveries)
    return daily_control_totals(store.read())
