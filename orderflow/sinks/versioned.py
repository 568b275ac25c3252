"""Versioned Parquet tables with atomic commits, for state that persists between loads.

Plain Parquet can't be overwritten while it is being read, and an interrupted write corrupts it. Each load therefore
writes new data folders, then a small commit file listing the folders that make up the table. Readers use the latest
commit. Concurrent writers are not supported. Nothing is deleted here: ``unused_folders`` lists what can be vacuumed.
"""

import json
import uuid
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.operators.skew import prefilter_by_keys
from orderflow.sinks.tables import empty_table
from orderflow.sources.tables import LARGE_TABLE_BYTES, STRICT_READ_OPTIONS
from orderflow.storage import Location

MAX_SMALL_FOLDERS = 30

_PARTITION_COLUMN = "part"

# Load progress marker: a streaming batch ID or an ISO timestamp string.
Position = int | str | None


class _Folder(NamedTuple):
    part: str
    path: str
    size: int


class _Commit(NamedTuple):
    version: int
    position: Position
    folders: list[_Folder]
    schema: dict


class VersionedTable:
    """A versioned table at ``path``, optionally split into partitions that can be overwritten independently.

    ``part`` is a string partition expression, such as the row's month. It must be low-cardinality and never null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        part: Column | None = None,
    ) -> None:
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._has_parts = part is not None
        self._part = F.lit("all") if part is None else part
        self._root = Location(spark, path)
        self._seen = _Commit(0, None, [], {})

    @staticmethod
    def open(spark: SparkSession, path: str) -> "VersionedTable":
        """Open an existing table for reading, using the schema from its latest commit."""
        table = VersionedTable(spark, path, StructType())
        if not table.exists():
            raise FileNotFoundError(f"There is no versioned table at {path}")
        table._schema = StructType.fromJson(table._newest().schema)
        return table

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._newest().version > 0

    def position(self) -> Position:
        """Return the position recorded in the latest commit."""
        return self._newest().position

    def has_reached(self, position: int | str) -> bool:
        """Return whether the load at ``position`` is already committed, so replaying it would double-count rows."""
        committed_position = self.position()
        return committed_position is not None and committed_position >= position

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the table or of the given partitions. Later commits don't affect the result."""
        return self._read(self._folders(parts))

    def read_for(self, df: DataFrame, key: str) -> DataFrame:
        """Read the table for a join with ``df`` on ``key``, prefiltering it if large to avoid shuffling all history."""
        is_large = (
            sum(folder.size for folder in self._newest().folders) > LARGE_TABLE_BYTES
        )
        return prefilter_by_keys(self.read(), df, key) if is_large else self.read()

    def parts_of(self, df: DataFrame, key: str | None = None) -> set[str]:
        """Return the partitions that ``df`` maps to and, if ``key`` is given, those currently holding matching keys."""
        partitions_df = df.select(self._part)
        if key:
            matched_df = self.read_for(df, key).join(
                df.select(key).distinct(), key, "left_semi"
            )
            partitions_df = partitions_df.union(matched_df.select(self._part))
        return {partition for (partition,) in partitions_df.distinct().collect()}

    def append(self, df: DataFrame, position: Position = None) -> None:
        """Append ``df``. Once enough small folders accumulate, they are compacted together with the new rows."""
        small_folders = [
            folder
            for folder in self._newest().folders
            if folder.size < LARGE_TABLE_BYTES
        ]
        folders_to_compact = (
            small_folders if len(small_folders) >= MAX_SMALL_FOLDERS else []
        )
        self._commit(
            self._read(folders_to_compact).unionByName(df.select(*self._schema.names)),
            folders_to_compact,
            position,
        )

    def replace(
        self,
        df: DataFrame,
        position: Position = None,
        parts: Collection[str] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``."""
        self._commit(df, self._folders(parts), position)

    def upsert(
        self, df: DataFrame, key: str, position: Position = None
    ) -> set[str] | None:
        """Upsert ``df`` by ``key``. Return the rewritten partitions, or None if the whole table was written."""
        parts = self.parts_of(df, key) if self._has_parts and self.exists() else None
        unchanged_df = self.read(parts).join(
            df.select(key).distinct(), key, "left_anti"
        )
        self.replace(unchanged_df.unionByName(df), position, parts)
        return parts

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        parts: Collection[str],
        position: Position = None,
    ) -> None:
        """Rewrite ``parts`` by applying ``merge_fn`` to their union with ``df``. Other partitions are not read."""
        self.replace(
            merge_fn(self.read(parts).unionByName(df.select(*self._schema.names))),
            position,
            parts,
        )

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and failed loads. Delete them only while no reader or writer is active."""
        active_paths = {folder.path for folder in self._newest().folders}
        data_dir = self._root / "data"
        all_paths = (
            f"data/{load_id}/{partition_dir}"
            for load_id in data_dir.names()
            for partition_dir in (data_dir / load_id).names()
        )
        return [f"{self.path}/{path}" for path in all_paths if path not in active_paths]

    def _folders(self, parts: Collection[str] | None) -> list[_Folder]:
        return [
            folder
            for folder in self._newest().folders
            if parts is None or folder.part in parts
        ]

    def _read(self, folders: Collection[_Folder]) -> DataFrame:
        if not folders:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).options(**STRICT_READ_OPTIONS)
        return reader.parquet(*(f"{self.path}/{folder.path}" for folder in folders))

    def _commit(
        self, df: DataFrame, replaced_folders: Collection[_Folder], position: Position
    ) -> None:
        """Write ``df`` to new folders, then write a commit that lists them in place of ``replaced_folders``."""
        previous_commit = self._seen
        load_dir = f"data/{uuid.uuid4().hex}"
        output_df = df.select(*self._schema.names, self._part.alias(_PARTITION_COLUMN))
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.path}/{load_dir}"
        )
        folders = [
            folder
            for folder in previous_commit.folders
            if folder not in replaced_folders
        ]
        for name in (self._root / load_dir).names():
            path = f"{load_dir}/{name}"
            folders.append(
                _Folder(
                    name.removeprefix(f"{_PARTITION_COLUMN}="),
                    path,
                    (self._root / path).size(),
                )
            )
        new_commit = _Commit(
            previous_commit.version + 1, position, folders, self._schema.jsonValue()
        )
        self._commit_file(new_commit.version).create(json.dumps(new_commit._asdict()))
        self._seen = new_commit

    def _commit_file(self, version: int) -> Location:
        return self._root / f"commits/{version:012d}.json"

    def _newest(self) -> _Commit:
        """Return the latest commit. Versions are contiguous, so exponential search avoids listing them all."""
        latest_version, step = self._seen.version, 1
        while step:
            if self._commit_file(latest_version + step).exists():
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version > self._seen.version:
            metadata = json.loads(self._commit_file(latest_version).read_text())
            folders = [_Folder(*folder) for folder in metadata["folders"]]
            self._seen = _Commit(
                latest_version, metadata["position"], folders, metadata["schema"]
            )
        return self._seen
