"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to
a new folder, and a numbered manifest then lists the folders that make up the table. Readers use
the latest manifest, so they never see a partial write, even if a job is interrupted. Files are
never deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import Any, NamedTuple, TypedDict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hemoline.runtime.files import create_text, list_names, read_text
from hemoline.runtime.parallel import run_concurrently
from hemoline.runtime.workspace import create_temp_folder

# DataFrames with this column are partitioned by it on write, and can be read back by partition.
PARTITION_COLUMN = "table_part"

PartitionFolders = dict[str, list[str]]


class Manifest(TypedDict):
    """The metadata stored for one table version."""

    number: int
    schema: str | None
    folders: PartitionFolders
    notes: dict[str, Any]


class StagedWrite(NamedTuple):
    """Written data that is available through ``read`` but not in the table until ``commit``."""

    parts: list[str]
    read: Callable[..., DataFrame]
    commit: Callable[..., None]


class Table:
    """A versioned table at ``path``. Given a ``schema``, it reads as empty until first written."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._empty_schema = schema

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._manifest()["number"]

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return self.version() > 0

    def parts(self) -> list[str]:
        """List the ``PARTITION_COLUMN`` values that contain data."""
        return sorted(self._manifest()["folders"])

    def note(self, key: str) -> Any:
        """Return the commit metadata value for ``key``, or ``None`` if it is not set."""
        return self._manifest()["notes"].get(key)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given ``partitions``, unaffected by later writes."""
        manifest = self._manifest()
        if manifest["schema"] is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._scan(
            _list_folder_names(manifest["folders"], partitions), manifest["schema"]
        )

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows of the folders added and of those removed since ``version``.

        Returns ``None`` if that version shares no folders with the current one, or has expired.
        """
        previous = self._manifest(version)
        current = self._manifest()
        old = set(_list_folder_names(previous["folders"]))
        new = set(_list_folder_names(current["folders"]))
        if not old & new:
            return None
        try:
            return self._scan(new - old, current["schema"]), self._scan(
                old - new, previous["schema"]
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def stage(self, rows: DataFrame, **notes: Any) -> StagedWrite:
        """Stage ``rows`` as a full overwrite that takes effect when the result is committed."""
        manifest = self._manifest()
        folders = self._write(rows)

        def read(partitions: Iterable[str] | None = None) -> DataFrame:
            return self._scan(
                _list_folder_names(folders, partitions), stored_schema(rows)
            )

        def commit(**extra_notes: Any) -> None:
            self._commit(manifest, rows, folders, notes | extra_notes)

        return StagedWrite(sorted(folders), read, commit)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the whole table with ``rows``."""
        self.stage(rows, **notes).commit()

    def replace_parts(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others untouched."""
        manifest = self._manifest()
        self._commit(manifest, rows, manifest["folders"] | self._write(rows), {})

    def append(
        self, rows: DataFrame, token: str | None = None, **notes: Any
    ) -> DataFrame:
        """Append ``rows`` and read them back. Retrying with the same ``token`` is idempotent."""
        manifest = self._manifest()
        if token is not None and token == manifest["notes"].get("token"):
            return self._scan(manifest["notes"]["appended"], manifest["schema"])
        added = self._write(rows)
        existing = manifest["folders"]
        folders = existing | {
            partition: existing.get(partition, []) + new
            for partition, new in added.items()
        }
        self._commit(
            manifest,
            rows,
            folders,
            notes | {"token": token, "appended": _list_folder_names(added)},
        )
        return self._scan(_list_folder_names(added), stored_schema(rows))

    def unused_folders(self) -> list[str]:
        """List folders of superseded or uncommitted writes, which a retention policy may delete."""
        referenced = set(_list_folder_names(self._manifest()["folders"]))
        partly_referenced = {name.partition("/")[0] for name in referenced} - referenced
        folder_names = []
        for name in list_names(self.spark, f"{self.path}/data"):
            folder_names += (
                _list_folder_names(self._parts_in(name))
                if name in partly_referenced
                else [name]
            )
        return [
            f"{self.path}/data/{name}"
            for name in folder_names
            if name not in referenced
        ]

    def _manifest(self, version: int | None = None) -> Manifest:
        if version is None:
            names = list_names(self.spark, f"{self.path}/versions")
            versions = (
                int(name.partition(".")[0]) for name in names if name.endswith(".json")
            )
            version = max(versions, default=0)
        if version == 0:
            return Manifest(number=0, schema=self._empty_schema, folders={}, notes={})
        return json.loads(read_text(self.spark, self._manifest_path(version)))

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _write(self, rows: DataFrame) -> PartitionFolders:
        write_id = uuid.uuid4().hex
        folder = f"{self.path}/data/{write_id}"
        if PARTITION_COLUMN not in rows.columns:
            rows.write.parquet(folder)
            return {"all": [write_id]}
        rows.write.partitionBy(PARTITION_COLUMN).parquet(folder)
        return self._parts_in(write_id)

    def _parts_in(self, write_id: str) -> PartitionFolders:
        return {
            child.removeprefix(f"{PARTITION_COLUMN}="): [f"{write_id}/{child}"]
            for child in list_names(self.spark, f"{self.path}/data/{write_id}")
            if child.startswith(f"{PARTITION_COLUMN}=")
        }

    def _commit(
        self,
        previous: Manifest,
        rows: DataFrame,
        folders: PartitionFolders,
        notes: dict,
    ) -> None:
        manifest = Manifest(
            number=previous["number"] + 1,
            schema=stored_schema(rows),
            folders=folders,
            notes=previous["notes"] | notes,
        )
        create_text(
            self.spark, self._manifest_path(manifest["number"]), json.dumps(manifest)
        )

    def _scan(self, folder_names: Iterable[str], schema: str) -> DataFrame:
        paths = [f"{self.path}/data/{name}" for name in folder_names]
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        fields = StructType.fromDDL(schema)
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in fields
        ]
        return self.spark.range(1).select(*null_columns).filter(lit(False))


def _list_folder_names(
    folders: PartitionFolders, partitions: Iterable[str] | None = None
) -> list[str]:
    return [
        name
        for partition in (folders if partitions is None else partitions)
        for name in folders.get(partition, [])
    ]


def stored_schema(rows: DataFrame) -> str:
    """Return the DDL schema used to read ``rows`` back, excluding the partition column."""
    return ", ".join(
        f"`{name}` {dtype}" for name, dtype in rows.dtypes if name != PARTITION_COLUMN
    )


def stage_all(
    dfs_by_name: Mapping[str, DataFrame], output_dir: str | None
) -> dict[str, StagedWrite]:
    """Stage one table per name concurrently, in ``output_dir`` or a new temporary folder."""
    spark = next(iter(dfs_by_name.values())).sparkSession
    folder = output_dir or create_temp_folder(spark)
    writes = [
        partial(Table(spark, f"{folder}/{name}").stage, rows)
        for name, rows in dfs_by_name.items()
    ]
    return dict(zip(dfs_by_name, run_concurrently(spark, *writes)))


def commit_all(staged_writes: Mapping[str, StagedWrite]) -> dict[str, DataFrame]:
    """Commit staged writes in order and return their DataFrames by table name."""
    for write in staged_writes.values():
        write.commit()
    return {name: write.read() for name, write in staged_writes.items()}


def publish_all(
    dfs_by_name: Mapping[str, DataFrame], output_dir: str | None
) -> dict[str, DataFrame]:
    """Overwrite one table per name, committing only after all are staged, and read them back."""
    return commit_all(stage_all(dfs_by_name, output_dir))


def publish(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite table ``name`` in ``output_dir`` or a new temporary folder, and read it back."""
    table = Table(
        rows.sparkSession,
        f"{output_dir or create_temp_folder(rows.sparkSession)}/{name}",
    )
    table.replace(rows)
    return table.read()
