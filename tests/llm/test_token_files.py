import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, spark_partition_id
from tokenizers import Tokenizer

from hemoline.llm.queries import token_files_query
from hemoline.llm.token_files import (
    OrcLayout,
    read_manifest,
    read_token_files,
    write_token_files,
)
from hemoline.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def encode_with_reference(tokenizer_path, texts, end_id):
    reference = Tokenizer.from_file(tokenizer_path)
    return [
        [*reference.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_edge_case_rows_are_read_back_in_doc_id_order(
    cramped_spark, tmp_path, vocabulary
):
    rows = [
        (-5, make_random_text(1, 100_000)),
        *enumerate(EDGE_CASE_TEXTS),
        *[(70, "again")] * 9,
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(cramped_spark, rows[::-1]))
    write_token_files(docs, str(tmp_path), vocabulary, end_id=50256, files=5)

    expected = encode_with_reference(vocabulary, [text for _, text in rows], 50256)
    starts = accumulate(map(len, expected), initial=0)
    assert read_token_files(cramped_spark, str(tmp_path)).orderBy(
        "start"
    ).collect() == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]
    files = sorted((tmp_path / "tokens").glob("*.orc"))
    assert [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ] == expected
    assert read_manifest(cramped_spark, str(tmp_path)).count() == len(files) > 1


def test_stripes_are_split_across_partitions_and_indexes_skip_rows(
    spark, tmp_path, vocabulary
):
    docs = spark.range(20_000).select(
        (2 * col("id")).alias("doc_id"), md5(F.hex("id")).alias("text")
    )
    layout = OrcLayout(stripe_bytes=2**16, bloom_false_positives=1e-4)
    write_token_files(docs, str(tmp_path), vocabulary, 0, layout, files=1)
    [orc_file] = map(orc.ORCFile, (tmp_path / "tokens").glob("*.orc"))
    assert orc_file.nstripes > 4 and orc_file.row_index_stride == 1000

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    tokens = read_token_files(session, str(tmp_path))
    assert tokens.select(spark_partition_id()).distinct().count() > 4
    assert 0 < count_scanned_rows(tokens.filter("doc_id = 12346")) <= 1000
    # This odd ID is absent but within a row group's min/max range, so skipping needs the Bloom filter.
    assert count_scanned_rows(tokens.filter("doc_id = 12345")) == 0


def test_empty_table_writes_empty_corpus_that_is_not_overwritten(
    spark, tmp_path, vocabulary
):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary, 0)
    with pytest.raises(AnalysisException):
        write_token_files(documents(spark, ["more"]), str(tmp_path), vocabulary, 0)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_on_sample_data(spark, small_data, sample_texts, vocabulary):
    doc_ids = sorted(sample_texts)
    expected = encode_with_reference(vocabulary, map(sample_texts.get, doc_ids), 0)
    assert collect_sorted_rows(token_files_query(spark, small_data)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(
            doc_ids, accumulate(map(len, expected), initial=0), expected
        )
    ]
