"""Pipeline that converts raw documents into packed training sequences using ``hemoline.llm``.

Run it as ``spark-submit corpus_pipeline.py DATA OUTPUT``, or call ``run``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from hemoline.llm.corpus import read_table
from hemoline.llm.host_rules import drop_low_quality
from hemoline.llm.jaccard_join import drop_near_duplicates
from hemoline.llm.packing import pack_documents
from hemoline.llm.queries import train_tagger_from_dir
from hemoline.llm.shingle_sets import SimilarityConfig
from hemoline.llm.substring_dedup import remove_repeated_passages
from hemoline.llm.tokenization import resolve_tokenizer_path
from hemoline.llm.toxicity import drop_toxic
from hemoline.runtime.workspace import materialize, scratch_space
from hemoline.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive or empty documents, and all documents from low-quality hosts."""
    return drop_low_quality(docs)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a tagger trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_tagger_from_dir(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the first occurrence."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier 20-word passages, dropping documents that this leaves empty."""
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    is_unchanged = col("n_removed") == 0
    return (
        deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
        .select(when(is_unchanged, col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into 4096-token sequences."""
    return pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, writing intermediate results to Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_space(spark) as scratch:
        tables = [read_table(spark, sf_dir, "documents")]
        for _, stage in cleaning_stages:
            tables.append(scratch.store(stage(spark, tables[-1], sf_dir)))
            if len(tables) > 2:
                scratch.discard(tables[-2])
        return materialize(final_stage(spark, tables[-1], sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a text corpus."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
