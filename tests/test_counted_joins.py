"""Test skew handling and task size when joining visits to a donor table too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit

from hemoline.operators.joins import join_counted
from hemoline.plans.basics.visits import join_entity_totals_query
from hemoline.plans.donors import panel
from hemoline.runtime.workspace import materialize
from hemoline.sources.store import Table
from hemoline.sources.tables import load
from tests.support import day, append_rows, collect_sorted_rows

WALK_IN = "00000000"
WALK_IN_VISITS = 56_000


@pytest.fixture(scope="module")
def session(spark):
    """Create a session that broadcasts hot keys but not donor tables and reads one file per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    return session


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Write synthetic visits for 8,000 donors and the shared walk-in ID across eight files."""
    data_dir = tmp_path_factory.mktemp("walk_ins")
    for file_index in range(8):
        donor_ids = [f"D{file_index}-{n}" for n in range(1_000)] + [WALK_IN] * (
            WALK_IN_VISITS // 8
        )
        append_rows(
            data_dir,
            "visits",
            [(donor_id, day("2023-05-01"), 1990) for donor_id in donor_ids],
        )
    return str(data_dir)


def max_group_size(df, group_col):
    return df.groupBy(group_col).count().agg(F.max("count")).first()[0]


def test_hot_key_outside_panel_is_distributed_across_tasks(
    session, data, tmp_path, monkeypatch
):
    def force_anti_join(facts, summary, key, count, how, **options):
        return join_counted(facts, summary, key, count, "left_anti", **options)

    # An anti join keeps the visits that would be dropped, showing which task they were sent to.
    monkeypatch.setattr(panel, "join_counted", force_anti_join)
    sampled_donors = panel.donor_panel_sample_query(session, data, str(tmp_path))
    written_df = Table(session, f"{tmp_path}/donor_panel_visits").read()
    standalone_df = materialize(
        panel.get_panel_visits(load(session, data, "visits"), sampled_donors)
    )
    for unmatched_df in (written_df, standalone_df):
        walk_ins = unmatched_df.filter(col("donor_id") == WALK_IN)
        assert walk_ins.count() == WALK_IN_VISITS
        assert max_group_size(walk_ins, input_file_name()) <= WALK_IN_VISITS / 2


def test_hot_key_in_panel_keeps_each_visit_exactly_once(session, data):
    visits = load(session, data, "visits")
    all_donors = materialize(panel.donor_panel(visits, one_in=1))
    assert collect_sorted_rows(
        panel.get_panel_visits(visits, all_donors), *visits.columns
    ) == collect_sorted_rows(visits)


def test_visit_joins_use_shuffled_hash_join_without_sort(session, data, capsys):
    visits = load(session, data, "visits")
    panel_visits = panel.get_panel_visits(
        visits, materialize(panel.donor_panel(visits))
    )
    for joined in (panel_visits, join_entity_totals_query(session, data)):
        joined.explain()
        plan = capsys.readouterr().out
        assert "Sort" not in plan and re.search("ShuffledHashJoin.*BuildRight", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("keys", [5_000, 20_000])
def test_partition_size_stays_bounded_as_key_count_grows(session, keys, how):
    facts = session.range(keys).toDF("key")
    summary = facts.withColumn("count", lit(1))
    joined = materialize(
        join_counted(facts, summary, "key", "count", how, task_keys=500)
    )
    assert collect_sorted_rows(joined, "key") == collect_sorted_rows(facts)
    assert max_group_size(joined, input_file_name()) <= 600
