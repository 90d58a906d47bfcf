"""A versioned store for a job's Parquet tables, with atomic multi-table commits.

Overwriting a table in place loses data if the job fails midway. Instead, every write goes to a new
folder, and a small numbered JSON manifest, written last, lists the folders that make up each table.
Readers use the latest manifest, so they never see uncommitted data from a failed run. Nothing is
deleted or overwritten. A store supports only one writer at a time.

A table's parts have partition labels, such as a month, that readers can use for pruning. Appended
parts are named `LABEL@LEVEL.VERSION`. When a label has sixteen parts on one level, they are
compacted into one on the next, so a stream's part count grows logarithmically with its batches.
"""

import json
import uuid
from bisect import bisect
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsieve.runtime import run_concurrently
from cardsieve.schema import to_ddl
from cardsieve.sources.folders import Folder

_VERSIONS_DIR = "_versions"
_PART = "part"
_UNPARTITIONED_LABEL = "whole"
_PARTS_PER_LEVEL = 16


@dataclass
class Version:
    """A snapshot of a store's tables and the job metadata (`notes`) committed with them.

    `tables` maps each table name to its `schema` and its `parts`, a mapping of labels to folders.
    Version 0 represents a store with no commits.
    """

    spark: SparkSession
    root: Folder
    number: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def require(self, table: str) -> None:
        """Raise if the table does not exist in this version."""
        if table not in self.tables:
            raise FileNotFoundError(f"{self.root.path()} holds no complete '{table}'.")

    def parts(self, table: str) -> dict[str, str]:
        """Return the full path of each part of a table, keyed by label."""
        self.require(table)
        return {
            label: self.root.path(path)
            for label, path in self.tables[table]["parts"].items()
        }

    def labels(self, table: str) -> set[str]:
        """Return a table's partition labels, or an empty set if the table does not exist."""
        return set(
            map(_parse_partition_label, self.tables.get(table, {}).get("parts", ()))
        )

    def folder(self, table: str) -> str:
        """Return the path of an unpartitioned table."""
        return self.parts(table)[_UNPARTITIONED_LABEL]

    def read(self, table: str, labels: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the parts with the given labels."""
        self.require(table)
        paths = [
            self.root.path(folder)
            for name, folder in self.tables[table]["parts"].items()
            if labels is None
            or name in labels
            or _parse_partition_label(name) in labels
        ]
        return self.spark.read.schema(self.tables[table]["schema"]).parquet(*paths)


@dataclass
class Update(Version):
    """The next, uncommitted version. Writes are queued and run concurrently on flush."""

    _writes: list[Callable[[], None]] = field(default_factory=list)

    def _parts_of(self, table: str, df: DataFrame) -> dict[str, str]:
        entry = self.tables.setdefault(table, {"parts": {}})
        entry["schema"] = to_ddl(dict(df.dtypes))
        return entry["parts"]

    def append(self, table: str, df: DataFrame, label: str | None = None) -> None:
        """Append rows to a table as a new part. Parts with a custom `label` are not compacted."""
        path = self._parts_of(table, df)[label or f"@0.{self.number}"] = (
            _new_table_path(table)
        )
        self._writes.append(lambda: df.write.parquet(self.root.path(path)))

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace a table's contents with `df`."""
        self.tables.pop(table, None)
        self.append(table, df, _UNPARTITIONED_LABEL)

    def replace_parts(
        self, table: str, df: DataFrame, by: str, only: Collection[str] | None = None
    ) -> None:
        """Write `df` partitioned on the column `by`, replacing all parts or just those in `only`."""
        self._parts_of(table, df)
        self.forget(table, self.labels(table) if only is None else only)
        self._write_parts(table, df, col(by), "")

    def append_parts(self, table: str, df: DataFrame, label: Column) -> None:
        """Append rows partitioned by `label`, which must be a non-null number or date."""
        rebalanced = df.withColumn(_PART, label).hint("rebalance", _PART).drop(_PART)
        self._write_parts(table, rebalanced, label, f"@0.{self.number}")

    def _write_parts(
        self, table: str, df: DataFrame, label: Column, suffix: str
    ) -> None:
        parts = self._parts_of(table, df)
        path = _new_table_path(table)

        def write() -> None:
            df.withColumn(_PART, label).write.partitionBy(_PART).parquet(
                self.root.path(path)
            )
            for child in self.root.names(path):
                if child.startswith(f"{_PART}="):
                    parts[child.removeprefix(f"{_PART}=") + suffix] = f"{path}/{child}"

        self._writes.append(write)

    def forget(self, table: str, labels: Collection[str]) -> None:
        """Drop parts from this version. Their files remain for readers of earlier versions."""
        parts = self.tables[table]["parts"]
        for name in [
            name
            for name in parts
            if name in labels or _parse_partition_label(name) in labels
        ]:
            del parts[name]

    def fold(self) -> None:
        """Compact each full level of appended parts into one part on the next level."""
        for table, entry in self.tables.items():
            parts_by_level = defaultdict(list)
            for name in entry["parts"]:
                if "@" in name:
                    parts_by_level[name.rpartition(".")[0]].append(name)
            for level_key, names in parts_by_level.items():
                if len(names) >= _PARTS_PER_LEVEL:
                    (label, level), df = level_key.split("@"), Version.read(
                        self, table, names
                    )
                    self.forget(table, names)
                    self.append(table, df, f"{label}@{int(level) + 1}.{self.number}")
        self.flush()

    def link(self, table: str, path: str) -> None:
        """Register external Parquet data as a table's entire contents, without copying it."""
        self.tables.pop(table, None)
        parts = self._parts_of(table, self.spark.read.parquet(path))
        parts[_UNPARTITIONED_LABEL] = Folder(self.spark, path).path()

    def new_folder(self, table: str) -> str:
        """Allocate a path for the caller to write a non-Parquet artifact, such as a model."""
        self.tables[table] = {"parts": {_UNPARTITIONED_LABEL: _new_table_path(table)}}
        return self.folder(table)

    def read(self, table: str, labels: Collection[str] | None = None) -> DataFrame:
        """Read a table, including this update's uncommitted changes."""
        self.flush()
        return super().read(table, labels)

    def flush(self) -> None:
        """Run all pending writes."""
        writes, self._writes = self._writes, []
        run_concurrently(self.spark, writes)


def get_partition_labels(df: DataFrame, label: Column) -> set[str]:
    """Return the labels that `append_parts` would assign to `df`, for partition pruning."""
    return {value for (value,) in df.select(label.cast("string")).distinct().collect()}


def _parse_partition_label(part_name: str) -> str:
    return part_name.partition("@")[0]


def _new_table_path(table: str) -> str:
    return f"{table}/{uuid.uuid4().hex}"


def _version_file_path(number: int) -> str:
    return f"{_VERSIONS_DIR}/{number:012d}.json"


class Store:
    """A folder of versioned tables belonging to a single job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    def latest(self) -> Version:
        """Return the latest committed version. It remains readable after later writes."""

        def is_missing(number: int) -> bool:
            return not self.root.exists(_version_file_path(number))

        # Version numbers are contiguous, so exponential search avoids listing every manifest.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self.version(
            bisect(range(1, upper_bound), False, upper_bound // 2, key=is_missing)
        )

    def version(self, number: int) -> Version:
        """Load a specific version. Committed versions are numbered from 1."""
        manifest = (
            json.loads(self.root.read_text(_version_file_path(number)))
            if number
            else {}
        )
        return Version(self.spark, self.root, number, **manifest)

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest committed version."""
        return self.latest().read(table)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Build the next version, and commit it if the `with` block exits without an error."""
        base = self.latest()
        update = Update(self.spark, self.root, base.number + 1, base.tables, base.notes)
        yield update
        update.flush()
        update.fold()
        temp_path = f"_draft-{uuid.uuid4().hex}.json"
        manifest = {"tables": update.tables, "notes": update.notes}
        self.root.write_text(temp_path, json.dumps(manifest, indent=1))
        self.root.make(_VERSIONS_DIR)
        self.root.rename(temp_path, _version_file_path(update.number))

    def consolidate(self, table: str) -> None:
        """Compact a table's many small parts from streaming appends into a single part."""
        with self.update() as update:
            update.replace(table, update.read(table))

    def unused_folders(self) -> list[str]:
        """List superseded or partially written folders not referenced by the latest version."""
        tables = self.latest().tables
        parts = (
            folder for entry in tables.values() for folder in entry["parts"].values()
        )
        referenced = {"/".join(folder.split("/")[:2]) for folder in parts}
        existing = (
            f"{table}/{name}" for table in tables for name in self.root.names(table)
        )
        return [
            self.root.path(folder) for folder in existing if folder not in referenced
        ]


def save_stage(df: DataFrame, path: str, table: str = "transactions") -> None:
    """Save a table to the store at `path`, replacing its previous contents."""
    with Store(df.sparkSession, path).update() as update:
        update.replace(table, df)


def load_stage(
    spark: SparkSession, path: str, table: str = "transactions"
) -> DataFrame:
    """Load the latest committed version of a table from the store at `path`."""
    return Store(spark, path).read(table)
