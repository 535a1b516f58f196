"""Multi-year projections of the donor base.

Each analysis shuffles the visit log once, by donor. Its windows then run over a few rows per year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
    year,
)

from hemoline.functions.numbers import sum_across_columns, or_zero, percent, total
from hemoline.operators.series import (
    explode_with_neighbours,
    cumulative_window,
    trailing_days,
)
from hemoline.plans.donors.visit_log import filter_donor_visits, count_year_patterns
from hemoline.rules import MAX_DONOR_AGE
from hemoline.sources.tables import load


def donors_ageing_out(
    visits: DataFrame, years: int = 10, lookback_days: int = 730
) -> DataFrame:
    """Count recent donors who pass the age limit each year, with their share of recent visits."""
    donors = (
        trailing_days(filter_donor_visits(visits), "visit_date", lookback_days)
        .groupBy("donor_id")
        .agg(
            (F.max("birth_date").cast("bigint") + MAX_DONOR_AGE + 1).alias("leaves_in"),
            count("*").alias("visits"),
            F.max("visit_date").alias("last_visit"),
        )
    )
    exits_by_year = donors.groupBy("leaves_in").agg(
        count("*").alias("leavers"),
        F.sum("visits").alias("visits"),
        year(F.max("last_visit")).alias("year"),
    )
    global_window = Window.partitionBy()
    future_years = sequence(col("this_year") + 1, col("this_year") + years)
    is_exit_year = col("leaves_in") == col("exit_year")
    cumulative_lost_visits = F.sum("recent_visits").over(cumulative_window("exit_year"))
    return (
        exits_by_year.withColumns(
            {
                "this_year": F.max("year").over(global_window),
                "whole": F.sum("visits").over(global_window),
            }
        )
        .withColumn("exit_year", explode(future_years))
        .groupBy("exit_year", "whole")
        .agg(
            total(when(is_exit_year, col("leavers"))).alias("donors"),
            total(when(is_exit_year, col("visits"))).alias("recent_visits"),
        )
        .withColumn("cumulative_pct", percent(cumulative_lost_visits, "whole"))
        .drop("whole")
    )


def donor_base_projection(
    visits: DataFrame, years: int = 10, max_idle: int = 3
) -> DataFrame:
    """Project how many donors will have been inactive for 0 to ``max_idle`` years.

    Starting from the last full year, donors at each inactivity level return at its historical rate
    and the rest stay inactive for another year. New donor intake is held at that last year's count.
    """
    rates = col("rates")

    def project_next_year(donors: Column, _: Column) -> Column:
        returning = [donors[level] * rates[level] for level in range(max_idle + 1)]
        inactive = [donors[level] * (1 - rates[level]) for level in range(max_idle + 1)]
        return array(
            col("newcomers") + sum_across_columns(returning),
            *inactive[:-2],
            inactive[-2] + inactive[-1],
        )

    projected = aggregate(sequence(lit(1), "ahead"), col("start"), project_next_year)
    return (
        _compute_inactivity_stats(visits, max_idle)
        .withColumn("ahead", explode(sequence(lit(1), lit(years))))
        .select(
            (col("base_year") + col("ahead")).alias("projected_year"),
            posexplode(projected).alias("idle_years", "donors"),
        )
    )


def _compute_inactivity_stats(visits: DataFrame, max_idle: int) -> DataFrame:
    """Return one row: the base year, its new donors, and per-level donor counts and return rates.

    Each active year starts an interval that ends at the donor's next active year or is censored at
    the base year. Its duration determines the years of exposure at each inactivity level.
    """
    base_year = col("base_year")
    intervals = (
        explode_with_neighbours(count_year_patterns(visits), "years", "year")
        .groupBy("year", "following", isnull("previous").alias("first"))
        .agg(F.sum("donors").alias("donors"))
        .withColumn("base_year", F.max("year").over(Window.partitionBy()) - 1)
    )
    donors = when(col("year") <= base_year, col("donors"))
    has_returned = coalesce(col("following") <= base_year, lit(False))
    duration = least("following", "base_year") - col("year")

    def count_initial_donors(level: int) -> Column:
        is_at_level = ~has_returned & (least(duration, lit(max_idle)) == level)
        return total(when(is_at_level, donors)).cast("double")

    def compute_return_rate(level: int) -> Column:
        returned_from_level = has_returned & (
            least(duration - 1, lit(max_idle)) == level
        )
        exposure = when(
            duration > level, duration - level if level == max_idle else lit(1)
        )
        return or_zero(
            try_divide(
                total(when(returned_from_level, donors)), F.sum(exposure * donors)
            )
        )

    levels = range(max_idle + 1)
    return intervals.groupBy("base_year").agg(
        total(when(col("first") & (col("year") == base_year), donors)).alias(
            "newcomers"
        ),
        array(*map(count_initial_donors, levels)).alias("start"),
        array(*map(compute_return_rate, levels)).alias("rates"),
    )


def donors_ageing_out_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active donors who pass the age limit in each of the next ten years."""
    return donors_ageing_out(load(spark, data_dir, "visits"))


def donor_base_projection_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project active and lapsed donors over the next ten years using historical return rates."""
    return donor_base_projection(load(spark, data_dir, "visits"))
