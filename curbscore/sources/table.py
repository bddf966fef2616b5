"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete, and its append mode
leaves partial output when a job is interrupted. Each write therefore goes to a new directory, is
validated, and is then published by a small manifest in ``_commits`` that lists the active
directories. The manifest also stores commit markers (``marks``), such as the deliveries already
merged, so data and progress stay consistent. A table supports one writer at a time, and a writer
only deletes directories that it created.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbscore.operators.constraints import Constraint, enforce_constraints
from curbscore.operators.joins import null_safe_anti_join
from curbscore.sources.filesystem import FileSystem, OwnedFolder
from curbscore.sources.partitioned import create_concurrent_writer

# Predicate on partition values, which are passed as strings: {"month": "2017-03-01"}.
PartitionFilter = Callable[[Mapping[str, str | None]], bool]
CommitMarkers = Mapping[str, int | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Retain replaced directories for this many commits so that in-flight readers can finish.
_RETAINED_COMMITS = 4


def everything(_partition: Mapping[str, str | None]) -> bool:
    return True


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(c.dataType).alias(c.name) for c in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*null_columns).limit(0)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``partitioning`` maps each partition column to a SQL expression.

    Rows are shuffled by partition before writing, unless ``arrive_grouped`` is set.
    If ``holds_changes`` is set, the table stores change records and cannot be read without its spec.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    partitioning: Mapping[str, str] = field(default_factory=dict)
    rules: Sequence[Constraint] = ()
    arrive_grouped: bool = False
    holds_changes: bool = False

    def open(self, spark: SparkSession, output: str) -> "Table":
        """Open this table under the ``output`` directory. The table does not need to exist yet."""
        return Table(spark, f"{output.rstrip('/')}/{self.name}", self)


class Table:
    """A snapshot of a table taken when it was opened, plus commits made through this instance.

    Without a ``spec`` the table is read-only.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self._files = FileSystem(spark, path)
        self._last_live: dict[OwnedFolder, int] = {}
        self._commit = {
            "version": 0,
            "schema": spec and spec.schema,
            "folders": [],
            "marks": {},
        }
        if latest_commit_path := self._files.last_match(f"{self.path}/_commits/*.json"):
            self._commit = json.loads(self._files.read_text(latest_commit_path))

    @property
    def version(self) -> int:
        """The table version, equal to the number of commits."""
        return self._commit["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def marks(self) -> CommitMarkers:
        return self._commit["marks"]

    def published(self) -> "Table":
        """Return this table, or raise ``FileNotFoundError`` if it has no commits."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.path} yet")
        return self

    def read(self, partition_filter: PartitionFilter = everything) -> DataFrame:
        """Read the matching partitions. Pruned partitions are neither listed nor opened."""
        if self.spec is None and self.published()._commit.get("holds_changes"):
            raise ValueError(
                f"{self.path} holds changes; read it with jobs.tables.read_stored"
            )
        return self._scan(self._folders(partition_filter))

    def touched_by(self, df: DataFrame, *partition_cols: str) -> PartitionFilter:
        """Build a filter for partitions that match ``df`` on ``partition_cols`` (default: all)."""
        partition_cols = partition_cols or tuple(self.spec.partitioning)
        if not partition_cols or not self._commit["folders"]:
            return everything
        values = df.selectExpr(
            *[f"{self.spec.partitioning[c]} AS {c}" for c in partition_cols]
        )
        string_values = values.distinct().selectExpr(
            *[f"nullif(string({c}), '')" for c in partition_cols]
        )
        affected_partitions = set(map(tuple, string_values.collect()))
        return (
            lambda partition: tuple(partition[name] for name in partition_cols)
            in affected_partitions
        )

    def replace(
        self,
        df: DataFrame,
        partition_filter: PartitionFilter = everything,
        marks: CommitMarkers | None = None,
    ) -> DataFrame:
        """Atomically drop the matching partitions and add ``df``. Return the written rows.

        ``marks`` are updated in the same commit; a value of None removes the marker.
        """
        return self._swap(self._folders(partition_filter), df, marks)

    def append(self, df: DataFrame, marks: CommitMarkers | None = None) -> DataFrame:
        """Append ``df`` without deduplication."""
        return self.replace(df, lambda _partition: False, marks)

    def unstored(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table, using null-safe equality."""
        return null_safe_anti_join(df, self.read(self.touched_by(df)), self.spec.key)

    def append_new(
        self, df: DataFrame, marks: CommitMarkers | None = None
    ) -> DataFrame:
        """Append only rows whose key is not in the table, making reruns idempotent."""
        return self.append(self.unstored(df), marks)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        marks: CommitMarkers | None = None,
    ) -> DataFrame:
        """Overwrite only the affected partitions with ``merge_fn(existing, changes)``."""
        partition_filter = self.touched_by(changes)
        return self.replace(
            merge_fn(self.read(partition_filter), changes), partition_filter, marks
        )

    def upsert(self, df: DataFrame, marks: CommitMarkers | None = None) -> DataFrame:
        """Insert the rows of ``df``, replacing existing rows with the same key."""

        def apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return null_safe_anti_join(existing, updates, self.spec.key).unionByName(
                updates
            )

        return self.merge(df, apply_updates, marks)

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted data directories that are candidates for cleanup."""
        active_folders = set(self.published()._commit["folders"])
        depth = max((folder.count("/") for folder in active_folders), default=1)
        return [
            f"{self.path}/{f}"
            for f in self._list("data" + "/[!_.]*" * depth)
            if f not in active_folders
        ]

    def _folders(self, partition_filter: PartitionFilter) -> list[str]:
        return [
            folder
            for folder in self._commit["folders"]
            if partition_filter(_parse_partition_path(folder))
        ]

    def _swap(
        self,
        old_folders: Sequence[str],
        df: DataFrame,
        marks: CommitMarkers | None = None,
    ) -> DataFrame:
        new_folders = self._write(df)
        removed_folders = set(old_folders)
        written_df = self._scan(new_folders)
        enforce_constraints(written_df, self.spec.rules, self.spec.name)
        marks = {**self.marks, **(marks or {})}
        commit = {
            "version": self.version + 1,
            "schema": " ".join(self.spec.schema.split()),
            "holds_changes": self.spec.holds_changes,
            "folders": [f for f in self._commit["folders"] if f not in removed_folders]
            + new_folders,
            "marks": {
                name: value for name, value in marks.items() if value is not None
            },
        }
        path = f"{self.path}/_commits/{commit['version']:012d}.json"
        self._files.create_text(path, json.dumps(commit, indent=1))
        self._commit = commit
        self._retire_own_folders()
        return written_df

    def _retire_own_folders(self) -> None:
        active_names = {folder.split("/")[1] for folder in self._commit["folders"]}
        for folder, last_active_version in list(self._last_live.items()):
            if folder.name in active_names:
                self._last_live[folder] = self.version
            elif self.version - last_active_version > _RETAINED_COMMITS:
                folder.remove()
                del self._last_live[folder]

    def _write(self, df: DataFrame) -> list[str]:
        partitioning = self.spec.partitioning
        output_df = df.select(
            *[
                F.col(c.name).cast(c.dataType)
                for c in StructType.fromDDL(self.spec.schema)
            ],
            *[
                F.expr(expression).alias(name)
                for name, expression in partitioning.items()
            ],
        )
        if partitioning and not self.spec.arrive_grouped:
            # Rebalance to write one file per small partition and split large ones across tasks.
            output_df = output_df.hint("rebalance", *partitioning)
        folder = OwnedFolder(self.spark, f"{self.path}/data", "rows")
        self._last_live[folder] = self.version
        # Rebalanced tasks are small enough to sort. Pre-grouped tasks are as large as their input,
        # so they use concurrent writers to avoid the sort.
        if self.spec.arrive_grouped:
            create_concurrent_writer(output_df, *partitioning).parquet(
                folder.path, mode="append"
            )
        else:
            output_df.write.partitionBy(*partitioning).parquet(
                folder.path, mode="append"
            )
        return self._list(
            f"data/{folder.name}" + "".join(f"/{name}=*" for name in partitioning)
        )

    def _list(self, pattern: str) -> list[str]:
        depth = len(pattern.split("/"))
        return [
            "/".join(p.split("/")[-depth:])
            for p in self._files.glob(f"{self.path}/{pattern}")
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = self.spec.schema if self.spec else self._commit["schema"]
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{f}" for f in folders]
        )


def _parse_partition_path(folder: str) -> dict[str, str | None]:
    pairs = (part.split("=", 1) for part in folder.split("/") if "=" in part)
    return {
        name: None if value == _NULL_PARTITION else unquote(value)
        for name, value in pairs
    }
