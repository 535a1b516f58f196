import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from hemoline.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpora import documents, make_random_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows


def write_data_folder(spark, folder, rows, labels):
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", length("text")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    passage = make_random_text("passage", 60)
    clean = {n: make_random_text(n, 80) for n in range(100)} | {
        100: f"{make_random_text(100, 80)} {passage}"
    }
    # The insult is made up for the test.
    toxic = {
        n: f"{make_random_text(n, 40)} grobnik {make_random_text(-n, 40)}"
        for n in range(200, 230)
    }
    low_quality = {300: None, 301: "", 302: "buy now " * 50}
    duplicates = {
        400: clean[1],
        401: f"{clean[2].upper().replace('É', 'é')} postscript",
    }
    repeated_passages = {500: f"{passage} {make_random_text(500, 80)}", 501: passage}
    rows = [
        *(clean | toxic | low_quality | duplicates | repeated_passages).items(),
        (3, clean[3]),
    ]
    labels = [(n, 0) for n in range(80)] + [(n, 1) for n in range(200, 225)]
    folder = write_data_folder(spark, tmp_path, rows, labels)

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    remaining_ids = set(dict(rows))
    schema = docs.schema
    for (name, stage), removed in zip(
        cleaning_stages, [low_quality, toxic, duplicates, [501]]
    ):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs, remaining_ids = spark.read.parquet(
            f"{folder}/{name}"
        ), remaining_ids - set(removed)
        assert (
            docs.schema == schema
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )

    expected_texts = clean | {500: make_random_text(500, 80)}
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in expected_texts.items()
    ]
    reference = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    pieces = pack(spark, docs, folder).collect()
    packed_ids = {
        piece.doc_id: np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces
    }
    assert packed_ids == {
        n: [*reference.encode(text).ids, 1] for n, text in expected_texts.items()
    }


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [])).collect()
        == []
    )
