"""Queries that run each operator with production parameters on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    xxhash64,
)

from hemoline.llm import token_files, toxicity
from hemoline.llm.corpus import read_table, text_or_empty
from hemoline.llm.host_rules import evaluate_documents
from hemoline.llm.jaccard_join import find_near_duplicate_groups
from hemoline.llm.packing import pack_documents
from hemoline.llm.prefix_forest import nearest_neighbours
from hemoline.llm.sentencepiece_codec import SentencePieceCodec
from hemoline.llm.sharding import HashRing, assign_shards
from hemoline.llm.shingle_sets import SimilarityConfig
from hemoline.llm.substring_dedup import remove_repeated_passages
from hemoline.llm.suffix_dedup import remove_repeated_bytes
from hemoline.llm.tokenization import resolve_tokenizer_path
from hemoline.llm.toxic_tagger import ToxicTagger
from hemoline.llm.words import WHITESPACE_CHARS
from hemoline.runtime.workspace import create_temp_folder


def sentencepiece_ids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode documents as SentencePiece ids, with reference parity and round-trip checks."""
    codec = SentencePieceCodec(spark, resolve_tokenizer_path("piece_bpe_32k.model"))
    encoded = codec.encode(read_table(spark, data_dir, "documents"), verify=True)
    return encoded.select("doc_id", "n_tokens", "ids", "same_ids", "round_trip")


def repeated_bytes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and summarise each document."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def train_tagger_from_dir(spark: SparkSession, data_dir: str) -> ToxicTagger:
    """Train a toxic span tagger on the labels in ``data_dir``, excluding the held-out third."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    train_labels = labels.filter(~toxicity.held_out(col("doc_id")))
    return toxicity.train_tagger(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_tagger_from_dir(spark, data_dir)).select(
        "doc_id",
        toxicity.held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word sequences, keeping first occurrences, and summarise each document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    single_spaced = trim(regexp_replace("kept_text", f"[{WHITESPACE_CHARS}]+", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def token_files_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids as ORC, read them back and return per-document metadata and checksums."""
    path = output_dir or create_temp_folder(spark)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, path, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return token_files.with_checksums(token_files.read_token_files(spark, path)).drop(
        "ids"
    )


def packed_pieces_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token training sequences and return each piece's position."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def ring_shards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count, co-locating identical texts."""
    text = text_or_empty()
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    return assign_shards(doc_metadata, col("text_hash"), HashRing(shards=8)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding among all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def jaccard_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a 90% Jaccard threshold on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, percent=90)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def host_quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its host pass the filters."""
    return evaluate_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
    )
