"""Estimate donations by state and age band: hospital reports lack age, the visit log lacks state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, greatest, lit, map_from_arrays

from hemoline.functions.numbers import or_zero
from hemoline.operators.raking import rake
from hemoline.operators.summaries import conditional_counts
from hemoline.plans.donors.visit_log import with_age
from hemoline.plans.facilities.counts import sum_by_state
from hemoline.rules import AGE_BANDS, NEW_DONOR_COLUMNS
from hemoline.runtime.parallel import run_concurrently
from hemoline.runtime.workspace import materialize
from hemoline.sources.tables import load_all


def state_age_estimate(
    counts: DataFrame, lookup: DataFrame, new_donors: DataFrame, visits: DataFrame
) -> DataFrame:
    """Rake a state-by-age-band table to the state totals and the visit log's age distribution.

    Each state's first-time donor ages seed the table, capturing the differences between states.
    """
    age_columns = [NEW_DONOR_COLUMNS[label] for label in AGE_BANDS.labels]
    donation_totals = sum_by_state(counts, lookup, ["daily"])
    new_donor_totals = sum_by_state(new_donors, lookup, age_columns)
    seed = array(*(1.0 + greatest(or_zero(name), lit(0)) for name in age_columns))
    states = (
        donation_totals.filter(col("daily") > 0)
        .join(new_donor_totals, "state", "left")
        .select("state", col("daily").alias("target"), seed.alias("seed"))
    )
    age_counts = conditional_counts(
        with_age(visits), AGE_BANDS.conditions(col("donor_age"))
    )
    states, age_marginals = run_concurrently(
        counts.sparkSession, partial(materialize, states), age_counts.first
    )
    if any(age_marginals):
        fitted = rake(states, age_marginals)
    else:
        fitted = states.withColumnRenamed("seed", "fitted").filter(lit(False))
    by_band = map_from_arrays(lit(list(AGE_BANDS.labels)), "fitted")
    return fitted.select("state", explode(by_band).alias("age_band", "donations"))


def state_age_estimate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate donations by state and age band."""
    tables = load_all(
        spark, data_dir, "facility_daily", "facility_state", "new_donors", "visits"
    )
    return state_age_estimate(*tables)
