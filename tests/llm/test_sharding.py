import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col, xxhash64

from hemoline.llm.queries import ring_shards_query
from hemoline.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_sorted_rows


def get_shard_row_counts(assignments):
    """Assert that each shard's slots are contiguous and return the sorted row counts."""
    row_counts = Counter()
    for shard, slot in sorted((row.shard, row.slot) for row in assignments):
        assert slot == row_counts[shard]
        row_counts[shard] += 1
    return sorted(row_counts.values())


def test_matches_sequential_assignment_with_hot_key(cramped_spark):
    ring = HashRing(shards=5, virtual_nodes=4)
    docs = documents(
        cramped_spark, ["hot" if n % 3 == 0 else str(n % 900) for n in range(1003)]
    )
    assignments = (
        assign_shards(docs, col("text"), ring)
        .withColumn("point", xxhash64("text"))
        .collect()
    )
    assert get_shard_row_counts(assignments) == [200, 200, 201, 201, 201]

    node_hashes, node_shards = zip(*ring.nodes())
    key_counts = Counter(row.text for row in assignments)
    remaining_capacity = ring.capacities(len(assignments))
    sort_keys = [
        (
            key_counts[row.text] == 1,
            bisect_left(node_hashes, row.point) % 20,
            row.point,
            row.doc_id,
            row.shard,
        )
        for row in assignments
    ]
    for _, node, _, _, shard in sorted(sort_keys):
        while not remaining_capacity[node_shards[node % 20]]:
            node += 1
        assert shard == node_shards[node % 20]
        remaining_capacity[shard] -= 1


def test_adding_shard_reassigns_few_rows(spark):
    docs = spark.range(9000).toDF("doc_id")
    before, after = (
        set(
            collect_sorted_rows(
                assign_shards(docs, col("doc_id"), HashRing(num_shards)),
                "doc_id",
                "shard",
            )
        )
        for num_shards in (8, 9)
    )
    # At least 1/9 of the rows must move; hashing modulo the shard count would move 8/9.
    assert 1000 <= len(after - before) < 1500


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(70, "again")] * 3,
        (None, None),
        (None, "no id"),
    ]
    path = tmp_path / "shards"
    write_shards(
        with_conflicting_columns(documents(spark, rows)),
        str(path),
        col("text"),
        HashRing(3),
    )
    written_rows = spark.read.parquet(str(path)).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert get_shard_row_counts(written_rows) == [7, 7, 7] and {
        row["count"] for row in written_rows
    } == {"mine"}
    for shard_dir in path.glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == [*range(7)]


def test_empty_table_with_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, []))
    assignments = assign_shards(docs, col("text"))
    assert assignments.collect() == [] and assignments.columns == docs.columns


def test_query_on_sample_data(spark, small_data, sample_texts):
    assignments = ring_shards_query(spark, small_data).collect()
    assert get_shard_row_counts(assignments) == [len(sample_texts) // 8] * 8
    assert {row.doc_id: (row.size, row.text_crc32) for row in assignments} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts.items()
    }
    text_shard_pairs = {(sample_texts[row.doc_id], row.shard) for row in assignments}
    assert len(text_shard_pairs) == len(set(sample_texts.values()))
