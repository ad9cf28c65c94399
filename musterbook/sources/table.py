"""Versioned Parquet tables with atomic writes.

Overwriting Parquet in place deletes the old files first, so a job that fails midway loses the table.
Instead, each change is written to a new subfolder and committed through a small version file that lists
the table's active subfolders. Files are never deleted, so a job can read the table that it is overwriting.
Each table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from musterbook.operators.frames import (
    broadcast_if_small,
    fits_broadcast,
    last_per_key,
    union_all,
)
from musterbook.sources.folder import Folder

VERSION_FILE = "_versions/{:010d}.json"


@dataclass
class Version:
    """A snapshot of a table's metadata after a commit."""

    number: int
    schema: dict
    folders: list[str] = field(default_factory=list)
    sizes: dict[str, int] = field(default_factory=dict)
    adopted: str | None = None
    rows: int = 0
    highest: dict[str, int] = field(default_factory=dict)
    last_batch: dict[str, int] = field(default_factory=dict)
    dropped: bool = False

    def size_of(self, folders: Sequence[str]) -> int:
        return sum(self.sizes.get(folder, 0) for folder in folders)


class Table:
    """A versioned table at ``path`` with the given ``schema``. A table that does not exist yet reads as empty.

    ``lineage`` defines optional extra columns that record each row's source. The table tracks a high-water
    mark for each column in ``ids``. ``partition_by`` must be an id column. If an append leaves more than
    ``max_folders`` folders, the newest and smallest of them are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        lineage: StructType | None = None,
        ids: Sequence[str] = (),
        partition_by: str | None = None,
        max_folders: int | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema.toNullable()
        self._lineage = lineage.fields if lineage else []
        self._ids = ids
        self._partition_by = partition_by
        self._max_folders = max_folders
        self._folder = Folder(spark, self.path)

    def exists(self) -> bool:
        version = self._current()
        return version.number > 0 and not version.dropped

    def highest(self, id_column: str) -> int:
        """Return the highest value ever stored in an id column, or 0. Reads only metadata."""
        return self._current().highest.get(id_column, 0)

    def max_rows(self) -> int:
        """Return the row count from metadata. This is an upper bound if rows were replaced by key or partition."""
        return self._current().rows

    def data_folders(self) -> list[str]:
        """Return the plain Parquet folders that the table has written and currently uses."""
        return [f"{self.path}/{folder}" for folder in self._current().folders]

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted folders, which a retention job may delete while no job is running."""
        active_folders = {
            folder.partition("/")[0] for folder in self._current().folders
        }
        write_folders = (
            name for name in self._folder.names() if name.startswith("write=")
        )
        return [
            f"{self.path}/{name}"
            for name in write_folders
            if name not in active_folders
        ]

    def read(
        self, lineage: bool = False, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current snapshot, isolated from later writes. Pass ``partitions`` to prune the file listing."""
        return self._rows(self._current(), lineage, partitions)

    def create(self) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        if self.exists():
            return False
        self._publish(self._next())
        return True

    def adopt(self, path: str) -> None:
        """Register existing Parquet data as the table's contents, without copying or modifying it."""
        version = self._next(keep_rows=False)
        version.adopted = path
        observation = Observation()
        ids = (
            self._scan(version)
            .select(*self._ids)
            .observe(observation, *self._measurements())
        )
        ids.write.format("noop").mode("append").save()
        self._note(version, observation.get)
        self._publish(version)

    def append(self, df: DataFrame, batch: tuple[str, int] | None = None) -> int:
        """Append rows and return their count. Pass ``batch`` as (stream name, batch id) to make replays idempotent."""
        if self._partition_by:
            raise ValueError(
                "A partitioned table is changed with overwrite or overwrite_partitions."
            )
        version = self._next()
        if batch:
            stream_name, batch_id = batch
            if batch_id <= version.last_batch.get(stream_name, -1):
                return 0
            version.last_batch[stream_name] = batch_id
        count, folders = self._write(version, df)
        version.folders += folders
        self._publish(version)
        if self._max_folders and len(version.folders) > self._max_folders:
            self._merge_newest()
        return count

    def overwrite(self, df: DataFrame, schema: StructType | None = None) -> int:
        """Replace all rows, and the schema if one is given. Return the number of rows written."""
        version = self._next(keep_rows=False)
        if schema:
            version.schema = schema.toNullable().jsonValue()
        count, version.folders = self._write(version, df)
        self._publish(version)
        return count

    def overwrite_partitions(self, df: DataFrame, rebalance: bool = True) -> int:
        """Overwrite only the partitions present in ``df``. A single-partition write does not need ``rebalance``."""
        version = self._next()
        # Always rebalance adopted data, where even a single partition is scattered across all files.
        count, folders = self._write(
            version, df, rebalance or version.adopted is not None
        )
        replaced = set(map(_parse_partition_value, folders))
        version.folders = [
            name
            for name in version.folders
            if _parse_partition_value(name) not in replaced
        ] + folders
        self._publish(version)
        return count

    def compact(self) -> int:
        """Rewrite the table in a single write, which also removes its dependency on adopted data."""
        return self.overwrite(self.read(lineage=True))

    def truncate(self) -> None:
        """Remove all rows, preserving the id high-water marks."""
        self._publish(self._next(keep_rows=False))

    def drop(self) -> None:
        """Mark the table as dropped, resetting its rows, schema and id high-water marks."""
        if self.exists():
            self._publish(
                Version(
                    self._current().number + 1, self.schema.jsonValue(), dropped=True
                )
            )

    def _rows(
        self, version: Version, lineage: bool, partitions: Collection[int] | None = None
    ) -> DataFrame:
        return self._scan(version, lineage, partitions).drop("write")

    def _merge_newest(self) -> None:
        """Compact the newest folders into one.

        To limit write amplification, an older folder is included only if it is no larger than the newer ones combined.
        """
        version = self._next()
        to_merge = [version.folders.pop(), version.folders.pop()]
        while version.folders and version.size_of(
            version.folders[-1:]
        ) <= version.size_of(to_merge):
            to_merge.append(version.folders.pop())
        version.rows -= version.size_of(to_merge)
        version.folders += self._write(
            version, self._rows(replace(version, folders=to_merge, adopted=None), True)
        )[1]
        self._publish(version)

    def _current(self) -> Version:
        # Version numbers are contiguous, so exponential search finds the latest without an expensive listing.
        number, stride = 0, 1
        while stride:
            if self._folder.has(VERSION_FILE.format(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if not number:
            return Version(0, self.schema.jsonValue())
        return Version(
            **json.loads(self._folder.read_text(VERSION_FILE.format(number)))
        )

    def _next(self, keep_rows: bool = True) -> Version:
        version = self._current()
        version.number, version.dropped = version.number + 1, False
        if not keep_rows:
            version.folders, version.adopted, version.rows = [], None, 0
        return version

    def _publish(self, version: Version) -> None:
        self._folder.publish_text(
            VERSION_FILE.format(version.number), json.dumps(asdict(version))
        )

    def _measurements(self) -> list[Column]:
        return [
            expr("count(*) AS rows"),
            *(expr(f"max({column}) AS {column}") for column in self._ids),
        ]

    def _note(self, version: Version, metrics: dict) -> None:
        version.rows += metrics["rows"]
        for column in self._ids:
            version.highest[column] = max(
                version.highest.get(column, 0), metrics[column] or 0
            )

    def _write(
        self, version: Version, df: DataFrame, rebalance: bool = True
    ) -> tuple[int, list[str]]:
        lineage = [column for column in self._lineage if column.name in df.columns]
        schema = StructType(StructType.fromJson(version.schema).fields + lineage)
        if missing := set(schema.names) - set(df.columns):
            raise ValueError(
                f"Rows for {self.path} lack the columns {sorted(missing)}."
            )
        name = f"write={version.number:010d}_{uuid.uuid4().hex[:12]}"
        observation = Observation()
        df = df.to(schema)
        if self._partition_by and rebalance:
            # Rebalancing avoids small files while still splitting a large partition across many tasks.
            df = df.hint("rebalance", self._partition_by)
        writer = df.observe(observation, *self._measurements()).write
        writer.parquet(f"{self.path}/{name}", partitionBy=self._partition_by)
        metrics = observation.get
        self._note(version, metrics)
        if self._partition_by:
            partition_dirs = (
                entry
                for entry in self._folder.names(name)
                if entry.startswith(f"{self._partition_by}=")
            )
            return metrics["rows"], [
                f"{name}/{partition_dir}" for partition_dir in partition_dirs
            ]
        version.sizes = {
            folder: version.size_of([folder]) for folder in version.folders
        } | {name: metrics["rows"]}
        return metrics["rows"], [name] if metrics["rows"] else []

    def _scan(
        self,
        version: Version,
        lineage: bool = False,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        schema = StructType(
            StructType.fromJson(version.schema).fields
            + (self._lineage if lineage else [])
        )
        folders = [
            name
            for name in version.folders
            if partitions is None or _parse_partition_value(name) in partitions
        ]
        dfs = []
        if folders:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            dfs.append(reader.parquet(*(f"{self.path}/{name}" for name in folders)))
        if version.adopted:
            dfs.append(
                self._still_adopted(
                    version, self.spark.read.schema(schema).parquet(version.adopted)
                )
            )
        if not dfs:
            null_columns = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in schema
            ]
            return self.spark.range(0).selectExpr(*null_columns).filter("false")
        df = union_all(dfs).selectExpr(*schema.names, *(["write"] if folders else []))
        return df if partitions is None else df.filter(self._in_partitions(partitions))

    def _still_adopted(self, version: Version, adopted_df: DataFrame) -> DataFrame:
        if self._partition_by and version.folders:
            return adopted_df.filter(
                f"NOT ({self._in_partitions(set(map(_parse_partition_value, version.folders)))})"
            )
        return adopted_df

    def _in_partitions(self, partitions: Collection[int | None]) -> str:
        """Build a SQL predicate that matches rows in the given partitions and never evaluates to null."""
        column = self._partition_by
        values = ", ".join(str(int(value)) for value in partitions if value is not None)
        predicate = (
            f"{column} IS NOT NULL AND {column} IN ({values})" if values else "false"
        )
        return f"{column} IS NULL OR {predicate}" if None in partitions else predicate


def _parse_partition_value(folder: str) -> int | None:
    value = folder.rpartition("=")[2]
    return int(value) if value.lstrip("-").isdigit() else None


class KeyedTable(Table):
    """A merge-on-read table with one row per ``key``, designed for frequent small upserts.

    An upsert writes only the changed rows, which supersede older ones at read time until the next compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_folders: int = 32,
        **options,
    ):
        super().__init__(spark, path, schema, max_folders=max_folders, **options)
        self._key = key

    def upsert(self, df: DataFrame) -> int:
        """Insert or replace the rows of ``df``, which must have unique keys. The operation is idempotent."""
        return self.append(df)

    def _rows(
        self, version: Version, lineage: bool, partitions: Collection[int] | None = None
    ) -> DataFrame:
        df = self._scan(version, lineage)
        latest_df = (
            last_per_key(df, self._key, ["write"]) if len(version.folders) > 1 else df
        )
        return latest_df.select(df.columns).drop("write")


class PatchedTable(Table):
    """A large partitioned table that supports small upserts without rewriting a partition each time.

    Pending changes are stored in a separate table, keyed by the first column in ``ids``, and merged on read.
    They are compacted into the base table before any rewrite, or once their ids are too large to broadcast,
    so that reads never shuffle the base table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, **options):
        super().__init__(spark, path, schema, **options)
        self._id = self._ids[0]

    @property
    def changes(self) -> KeyedTable:
        schema = StructType.fromJson(self._current().schema)
        options = {"lineage": StructType(self._lineage)}
        return KeyedTable(
            self.spark,
            f"{self.path}_changes",
            schema,
            [self._id],
            ids=self._ids,
            **options,
        )

    def highest(self, id_column: str) -> int:
        return max(super().highest(id_column), self.changes.highest(id_column))

    def unused_folders(self) -> list[str]:
        return super().unused_folders() + self.changes.unused_folders()

    def read(
        self, lineage: bool = False, partitions: Collection[int] | None = None
    ) -> DataFrame:
        base_df = super().read(lineage, partitions)
        changes = self.changes
        if not (pending_count := changes.max_rows()):
            return base_df
        changes_df = changes.read(lineage).filter(
            "true" if partitions is None else self._in_partitions(partitions)
        )
        changed_ids = broadcast_if_small(changes_df.select(self._id), pending_count)
        return (
            base_df.join(changed_ids, self._id, "left_anti")
            .select(base_df.columns)
            .unionByName(changes_df)
        )

    def patch(self, df: DataFrame) -> int:
        """Upsert rows by id and return their count. Updates must not change a row's partition."""
        changes = self.changes
        count = changes.upsert(df)
        if not fits_broadcast(df.select(self._id), changes.max_rows()):
            self.fold()
        return count

    def fold(self) -> None:
        """Rewrite the partitions that have pending changes. If interrupted, the changes are safely reapplied."""
        changes = self.changes
        if changes.max_rows():
            changed_partitions = [
                value
                for (value,) in changes.read()
                .select(self._partition_by)
                .distinct()
                .collect()
            ]
            super().overwrite_partitions(
                self.read(lineage=True, partitions=changed_partitions)
            )
        changes.drop()

    def overwrite(self, df: DataFrame, schema: StructType | None = None) -> int:
        self.fold()
        return super().overwrite(df, schema)

    def overwrite_partitions(self, df: DataFrame, rebalance: bool = True) -> int:
        self.fold()
        return super().overwrite_partitions(df, rebalance)

    def widen(self, schema: StructType) -> None:
        """Widen the column types in the table's metadata, without converting existing data files."""
        self.fold()
        self._publish(replace(self._next(), schema=schema.toNullable().jsonValue()))

    def truncate(self) -> None:
        self.changes.truncate()
        super().truncate()

    def drop(self) -> None:
        self.changes.drop()
        super().drop()
