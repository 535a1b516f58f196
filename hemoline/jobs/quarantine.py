"""Helpers for quarantining rejected rows for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hemoline.operators.joins import join_lookup, drop_existing_keys
from hemoline.runtime.workspace import materialize
from hemoline.sources.store import Table


def quarantine_by_key(quarantine: Table, rejected_df: DataFrame, key: str) -> None:
    """Append rejected rows whose ``key`` is not yet quarantined, so replays are idempotent."""
    if quarantine.exists():
        rejected_df = drop_existing_keys(rejected_df, quarantine.read(), key)
    quarantine.append(rejected_df)


def quarantine_by_batch(
    quarantine: Table, rejected_df: DataFrame, batch_column: str
) -> None:
    """Append rejected rows that are not yet quarantined for their batch.

    Use instead of ``quarantine_by_key`` for rows without a unique key. Assumes that rows are only
    replayed with their entire batch.
    """
    if quarantine.exists():
        batch_ids = materialize(rejected_df.select(batch_column).distinct())
        existing_df = join_lookup(
            quarantine.read(), batch_ids, batch_column, how="left_semi"
        )
        rejected_df = rejected_df.exceptAll(existing_df.select(*rejected_df.columns))
    quarantine.append(rejected_df)
