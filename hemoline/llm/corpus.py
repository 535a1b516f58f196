"""Corpus tables and document identity.

A document is identified by its ``doc_id`` and ``text``. Ids should be unique, but duplicate or null
ids cause no errors or data loss:

- Rows with the same id and the same text are one document.
- Rows with the same id and different texts are different documents, ordered by hash.
- Documents with a null id sort last.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from hemoline.operators.joins import join_lookup
from hemoline.runtime.workspace import materialize
from hemoline.sources.tables import table_path

# Composite key that identifies a document and defines the corpus order. Both columns are non-null.
DOC_KEY = ["doc_order", "doc_hash"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_key_columns(names: list[str] = DOC_KEY) -> list[Column]:
    """Derive the ``DOC_KEY`` columns from ``doc_id`` and ``text``."""
    doc_id = col("doc_id").cast("long")
    key_exprs = coalesce(doc_id, lit(2**63 - 1)), xxhash64(doc_id, text_or_empty())
    return [expr.alias(name) for expr, name in zip(key_exprs, names)]


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per document. Text hashes are compared only for rows with duplicate ids."""
    order_col, hash_col = _temp_key_names()
    keyed = docs.select("*", *doc_key_columns([order_col, hash_col]))
    duplicate_ids = materialize(
        keyed.groupBy(order_col).count().filter("count > 1").select(order_col)
    )
    if duplicate_ids.isEmpty():
        return docs
    unique_docs = join_lookup(keyed, duplicate_ids, order_col, how="left_anti")
    deduplicated = join_lookup(
        keyed, duplicate_ids, order_col, how="left_semi"
    ).dropDuplicates([order_col, hash_col])
    return unique_docs.unionByName(deduplicated).drop(order_col, hash_col)


def get_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id``, the ``DOC_KEY`` and a non-null ``text``."""
    doc_id = col("doc_id").cast("long")
    text = text_or_empty().alias("text")
    return deduplicate_documents(docs.select(doc_id, text)).select(
        "doc_id", *doc_key_columns(), "text"
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``docs`` to stored ``results``, which must have at most one row per ``DOC_KEY``.

    In a left join, non-key columns of ``results`` replace those of the same name in ``docs``.
    Results grow with the corpus, so they are never broadcast.
    """
    join_keys = _temp_key_names()
    keyed = docs.select("*", *doc_key_columns(join_keys))
    if how == "left":
        keyed = keyed.drop(*results.drop(*DOC_KEY).columns)
    renamed = results.withColumnsRenamed(dict(zip(DOC_KEY, join_keys)))
    return keyed.join(renamed.hint("merge"), join_keys, how).drop(*join_keys)


def _temp_key_names() -> list[str]:
    return [f"{name}_{uuid.uuid4().hex}" for name in DOC_KEY]
