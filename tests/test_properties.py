"""Property-based tests of report invariants on small random tables."""

from collections import Counter
from datetime import date

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from hemoline.plans.donors.backfill import build_crosstab_history, retention_mix_history
from hemoline.plans.donors.visit_log import compute_visit_frequency
from hemoline.plans.reports.flows import flow_graph
from hemoline.plans.reports.latest_day import unpivot_crosstab, latest_day_crosstab
from hemoline.plans.reports.retention import retention_mix
from tests.support import make_df, collect_sorted_rows

few_examples = settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)

dates = st.sampled_from(
    [date(2024, 2, 29), date(2024, 1, 31), date(2022, 12, 31), None]
)
birth_years = st.sampled_from([1990, 1958, 1959, 2006, 2007, None])
visit_logs = st.lists(
    st.tuples(st.sampled_from([*"aaabbcde", None]), dates, birth_years), min_size=30
)
counts = [st.integers(-5, 50) | st.none()] * 5
reports = st.lists(
    st.tuples(dates, st.sampled_from([*"abo", None]), *counts), min_size=15
)


@few_examples
@given(visit_logs)
def test_retention_rings_and_latest_backfill_count_all_donors(spark, rows):
    visits = make_df(spark, "visits", rows).repartition(3)
    frequency = compute_visit_frequency(visits)
    segments = dict(collect_sorted_rows(retention_mix(frequency), "segment", "donors"))
    band_counts = tuple(segments[name] for name in ("1", "2-3", "4-7", "8+"))
    assert (
        segments["Repeater"] + segments["One Time"]
        == sum(band_counts)
        == frequency.count()
    )
    history = collect_sorted_rows(retention_mix_history(visits))
    assert (history[-1][1:5] if history else (0, 0, 0, 0)) == band_counts


@few_examples
@given(visit_logs)
def test_latest_day_crosstab_matches_last_day_of_backfill(spark, rows):
    visits = make_df(spark, "visits", rows)
    columns = ("visit_date", "age_band", "frequency_band", "visits")
    cells = collect_sorted_rows(unpivot_crosstab(latest_day_crosstab(visits)), *columns)
    backfill_cells = [
        row
        for row in collect_sorted_rows(build_crosstab_history(visits))
        if row[0] == cells[0][0]
    ]
    assert backfill_cells == [cell for cell in cells if cell[-1]]


@few_examples
@given(reports)
def test_hospital_inflow_equals_outflow_despite_label_collisions(spark, rows):
    lookup = make_df(spark, "facility_state", [("a", "a"), ("b", "a")])
    nodes, edges = flow_graph(make_df(spark, "facility_daily", rows), lookup)
    levels = dict(collect_sorted_rows(nodes, "id", "level"))
    assert list(levels) == list(range(len(levels)))
    net_flow, degree = Counter(), Counter()
    for source, target, donations in collect_sorted_rows(
        edges, "source_id", "target_id", "donations"
    ):
        net_flow.update({source: -donations, target: donations})
        degree.update([source, target])
    hospitals = [node for node, level in levels.items() if level == "hospital"]
    assert all((net_flow[node], degree[node]) == (0, 5) for node in hospitals)
