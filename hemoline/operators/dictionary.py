"""Dictionary-encode labels as integer ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from hemoline.functions.records import explode_records, make_struct
from hemoline.operators.joins import join_lookup
from hemoline.operators.ordering import ascending, with_row_numbers


def encode_labels(
    df: DataFrame, labels: Mapping[str, tuple[Column | int, Column]]
) -> tuple[DataFrame, DataFrame]:
    """Encode several label columns with a shared dictionary and add their ids to ``df``.

    ``labels`` maps each output column to a depth and a label. Ids start at 0, ordered by depth and
    then label, and null is encoded like any other label. Returns the dictionary (``id``,
    ``depth``, ``label``) and the encoded DataFrame.
    """
    entries = {
        name: make_struct(depth=depth, label=label)
        for name, (depth, label) in labels.items()
    }
    distinct_entries = df.select(explode_records(entries.values())).distinct()
    dictionary = with_row_numbers(distinct_entries, ascending("depth", "label"), "id")
    for name, entry in entries.items():
        # A struct join key makes the label comparison null-safe.
        ids = dictionary.select(
            struct("depth", "label").alias("_entry"), col("id").alias(name)
        )
        df = join_lookup(df.withColumn("_entry", entry), ids, "_entry", salts=4).drop(
            "_entry"
        )
    return dictionary, df
