"""A stratified sample of donors with their full visit histories, for exploratory analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year

from hemoline.operators.joins import join_counted
from hemoline.operators.sampling import stratified_sample
from hemoline.plans.donors.visit_log import filter_donor_visits, compute_visit_frequency
from hemoline.runtime.workspace import materialize, create_temp_folder
from hemoline.sources.store import publish
from hemoline.sources.tables import load


def materialize_donors(visits: DataFrame) -> DataFrame:
    """Materialize each donor's ``cohort_year`` and ``donation_count`` for reuse downstream."""
    by_donor = filter_donor_visits(visits).groupBy("donor_id")
    donors = by_donor.agg(
        year(F.min("visit_date")).alias("cohort_year"),
        count("*").alias("donation_count"),
    )
    return materialize(donors)


def donor_panel(
    visits: DataFrame, one_in: int = 10, seed: int = 0, donors: DataFrame | None = None
) -> DataFrame:
    """Sample one in ``one_in`` donors from each yearly cohort, regardless of visit frequency.

    To aggregate only once, pass the result of ``materialize_donors(visits)`` as ``donors`` both
    here and to ``get_panel_visits``.
    """
    donors = materialize_donors(visits) if donors is None else donors
    return stratified_sample(donors, "donor_id", "cohort_year", one_in, seed)


def get_panel_visits(
    visits: DataFrame, panel: DataFrame, donors: DataFrame | None = None
) -> DataFrame:
    """Return all eligible visits for the donors in ``panel``.

    The join needs counts for all ``donors`` because the hot keys are rarely in the sample.
    """
    donors = compute_visit_frequency(visits) if donors is None else donors
    return join_counted(
        filter_donor_visits(visits),
        panel,
        "donor_id",
        "donation_count",
        "left_semi",
        all_counts=donors,
    )


def donor_panel_sample_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 10% sample of each cohort's donors, along with their visits."""
    target_dir = output_dir or create_temp_folder(spark)
    visits = load(spark, data_dir, "visits")
    donors = materialize_donors(visits)
    panel = publish(donor_panel(visits, donors=donors), target_dir, "donor_panel")
    publish(get_panel_visits(visits, panel, donors), target_dir, "donor_panel_visits")
    return panel
