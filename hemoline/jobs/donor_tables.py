"""Job that publishes the donor history analyses with a single shuffle of the visit log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from hemoline.plans.donors.intervals import (
    donor_regularity,
    return_survival,
    visit_intervals,
)
from hemoline.plans.donors.profiles import (
    donor_recall_list,
    donor_summary,
    spaced_visit_counts,
)
from hemoline.plans.donors.visit_log import load_histories
from hemoline.runtime.workspace import create_temp_folder
from hemoline.sources.store import publish, publish_all

ANALYSES = (
    donor_summary,
    donor_recall_list,
    spaced_visit_counts,
    donor_regularity,
    visit_intervals,
    return_survival,
)


def publish_donor_tables(histories: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write ``donor_histories``, which the models can reuse, and publish each derived analysis."""
    stored_histories = publish(histories, output_dir, "donor_histories")
    return publish_all(
        {analysis.__name__: analysis(stored_histories) for analysis in ANALYSES},
        output_dir,
    )


def publish_donor_tables_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish six donor tables with one shuffle of the visit log, and return their row counts."""
    tables = publish_donor_tables(
        load_histories(spark, data_dir), output_dir or create_temp_folder(spark)
    )
    row_counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, row_counts)
