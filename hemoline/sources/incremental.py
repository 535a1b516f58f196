"""Table layouts that keep incremental writes small."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress
from typing import Any, Literal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    lit,
    rank,
    trunc,
)

from hemoline.sources.store import PARTITION_COLUMN, PartitionFolders, Manifest, Table

Period = Literal["day", "month", "year"]
DEFAULT_PERIOD: Period = "month"

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_NUMPY_PERIODS = {
    "day": "datetime64[D]",
    "month": "datetime64[M]",
    "year": "datetime64[Y]",
}
_REVISION = "revision"


class DatePartitionedTable(Table):
    """A table partitioned by calendar period, using each period's first day as the partition value.

    An existing table keeps its stored ``period``. Only change it when overwriting the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str,
        period: Period = DEFAULT_PERIOD,
        schema: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.date_column = date_column
        self.period = self.note("period") or period

    def part_of(self, date: Column) -> Column:
        """Return the partition value for ``date``."""
        return coalesce(self._start(date).cast("string"), lit(NULL_PARTITION))

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partitions of ``rows``. The date range bounds the result size."""
        partitions = collect_set(self.part_of(col(self.date_column)))
        return sorted(rows.agg(partitions).first()[0])

    def parts_near(
        self, partitions: Sequence[str], before: int = 0, after: int = 0
    ) -> list[str]:
        """List stored partitions overlapping ``partitions`` padded by ``before``/``after`` days."""
        stored_partitions = [
            partition for partition in self.parts() if partition != NULL_PARTITION
        ]
        stored_start, stored_end = self._spans(stored_partitions)
        start, end = self._spans(
            [partition for partition in partitions if partition != NULL_PARTITION]
        )
        overlaps = (start - before <= stored_end[:, None]) & (
            stored_start[:, None] <= end + after
        )
        return list(compress(stored_partitions, overlaps.any(axis=1)))

    def latest_parts(self, lookback_days: int) -> list[str]:
        """List the partitions that may hold rows within ``lookback_days`` of the latest date."""
        return self.parts_near(
            [partition for partition in self.parts() if partition != NULL_PARTITION][
                -1:
            ],
            lookback_days,
        )

    def days_of(self, rows: DataFrame) -> list[str]:
        """Collect distinct dates in ``rows`` as strings. The date range bounds the result size."""
        return sorted(
            rows.agg(collect_set(self.date_column).cast("array<string>")).first()[0]
        )

    def parts_on(self, dates: Sequence[str]) -> list[str]:
        """Return the distinct partition values for ``dates``."""
        return np.unique(self._spans(dates)[0]).astype(str).tolist()

    def on_days(self, dates: Sequence[str]) -> Column:
        """Build a predicate matching ``dates`` that can be pushed down to the scan."""
        literals = ", ".join(f"DATE '{date}'" for date in dates)
        return expr(f"`{self.date_column}` IN ({literals})") if dates else lit(False)

    def replace_days(self, rows: DataFrame, dates: Sequence[str], **notes: Any) -> None:
        """Overwrite the data for ``dates`` with ``rows``, which must cover each of those dates.

        Rows for other dates in the affected partitions are copied without a shuffle.
        """
        manifest = self._manifest()
        retained_df = self._with_part(
            self.read(self.parts_on(dates)).filter(~self.on_days(dates))
        )
        incoming_df = (
            self._with_part(rows)
            .select(*retained_df.columns)
            .hint("rebalance", PARTITION_COLUMN)
        )
        new_folders = super()._write(retained_df.union(incoming_df))
        self._commit(manifest, retained_df, manifest["folders"] | new_folders, notes)

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PARTITION_COLUMN, self._start(col(self.date_column)))

    def _start(self, date: Column) -> Column:
        return date if self.period == "day" else trunc(date, self.period)

    def _spans(self, dates: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        periods = np.array(dates, dtype="datetime64[D]").astype(
            _NUMPY_PERIODS[self.period]
        )
        return (
            periods.astype("datetime64[D]"),
            (periods + 1).astype("datetime64[D]") - 1,
        )

    def _write(self, rows: DataFrame) -> PartitionFolders:
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        return super()._write(self._with_part(rows).hint("rebalance", PARTITION_COLUMN))

    def _commit(
        self,
        previous: Manifest,
        rows: DataFrame,
        folders: PartitionFolders,
        notes: dict,
    ) -> None:
        super()._commit(previous, rows, folders, notes | {"period": self.period})


class KeyedTable:
    """A merge-on-read table in which the latest rows for a key supersede all earlier ones.

    Changes are appended and merged at read time. Every ``compact_every``-th write compacts the
    table instead, which keeps reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        compact_every: int = 16,
    ) -> None:
        self._table = Table(spark, path, schema)
        self._keys = keys
        self._compact_every = compact_every

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        rows = self._table.read()
        return (self._newest(rows) if self._table.note("layered") else rows).drop(
            _REVISION
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows`` by key. This operation is idempotent."""
        revision = (self._table.note(_REVISION) or 0) + 1
        changes_df = rows.withColumn(_REVISION, lit(revision))
        if revision > 1 and revision % self._compact_every == 0:
            compacted_df = self._newest(self._table.read().unionByName(changes_df))
            self._table.replace(compacted_df, revision=revision, layered=False)
        else:
            self._table.append(changes_df, revision=revision, layered=revision > 1)

    def _newest(self, rows: DataFrame) -> DataFrame:
        revision_rank = rank().over(
            Window.partitionBy(*self._keys).orderBy(desc(_REVISION))
        )
        return (
            rows.withColumn("_age", revision_rank).filter(col("_age") == 1).drop("_age")
        )
