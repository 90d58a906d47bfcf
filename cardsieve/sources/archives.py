"""Read zip archives of JSON Lines files.

The operators take a DataFrame with `zip_bytes` and a unique `archive_id` that defines load order.
Each of these archives is decompressed by a single task. A large archive in a folder is never loaded
into memory: its entries are distributed across tasks, which stream them from storage using the
session's configuration. If only Spark can access the storage, large archives are read whole like
the others. In both cases, lines are repartitioned before the much more expensive parsing step.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lit,
    min_by,
    regexp_replace,
    sha2,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.functions import json_text
from cardsieve.functions.values import is_blank
from cardsieve.operators.skew import broadcast_if_small, with_group_totals
from cardsieve.runtime import checkpoint, materialize, get_shuffle_partitions
from cardsieve.schema import RECORD_TYPES
from cardsieve.sources import unzip
from cardsieve.sources.folders import list_input_files, small_file_reader
from cardsieve.sources.inference import resolve_field_types
from cardsieve.sources.json_lines import infer_json_schema, parse_json_lines
from cardsieve.sources.records import REASON_DETAIL, RAW_TEXT, REASON
from cardsieve.sources.storage import STORAGE_ROOT, get_arrow_filesystem

ARCHIVE_ID = "archive_id"
ZIP_BYTES = "zip_bytes"
LINE_NUMBER = "line_number"

WHOLE_ARCHIVE_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class ArchiveInputs:
    """Archives to load into memory (`whole`), and IDs and sizes of those to stream (`in_place`)."""

    whole: DataFrame
    in_place: DataFrame | None = None
    storage: FileSystem | None = None
    run_bytes: int = WHOLE_ARCHIVE_BYTES

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        whole_archive_bytes: int = WHOLE_ARCHIVE_BYTES,
        handled: DataFrame | None = None,
    ) -> Self:
        """Find `.zip` files recursively, excluding those in `handled`. Paths serve as IDs."""
        files = small_file_reader(spark).load(
            folder,
            "binaryFile",
            pathGlobFilter="*.[zZ][iI][pP]",
            recursiveFileLookup=True,
        )
        # Spark lists zero-byte files but does not scan them. Keep them to report failed uploads.
        scanned = files.select("path")
        empty = (
            list_input_files(files).join(scanned, "path", "left_anti").hint("rebalance")
        )
        if handled is not None:
            # This filter is pushed down to the file listing, so older files are never opened.
            modified_at = unix_micros("_metadata.file_modification_time")
            listing = files.select(
                col("path").alias(ARCHIVE_ID), modified_at.alias("modified")
            )
            new_files = listing.join(handled, ARCHIVE_ID, "left_anti")
            min_modified_at = new_files.agg(F.min("modified")).first()[0]
            files = files.where(modified_at >= lit(min_modified_at))

        is_large = col("length") > whole_archive_bytes
        large_files = files.where(is_large).select(
            col("path").alias(ARCHIVE_ID), "length"
        )
        storage = get_arrow_filesystem(spark, folder) if large_files.count() else None
        whole = (files.where(~is_large) if storage else files).select("path", "content")
        whole = whole.unionByName(empty, allowMissingColumns=True).toDF(
            ARCHIVE_ID, ZIP_BYTES
        )
        inputs = cls(
            whole, large_files if storage else None, storage, whole_archive_bytes
        )
        return inputs if handled is None else inputs.without(handled)

    def without(self, excluded: DataFrame) -> Self:
        """Exclude archives whose `archive_id` appears in a saved table."""
        ids = broadcast_if_small(excluded.select(ARCHIVE_ID))
        in_place = (
            self.in_place.join(ids, ARCHIVE_ID, "left_anti") if self.storage else None
        )
        return replace(
            self, whole=self.whole.join(ids, ARCHIVE_ID, "left_anti"), in_place=in_place
        )

    def digests(self) -> DataFrame:
        """Return each archive's SHA-256 `digest`, or null if it has no content."""
        digests = self.whole.select(ARCHIVE_ID, sha2(ZIP_BYTES, 256).alias("digest"))
        if not self.storage:
            return digests
        digest_fn = partial(unzip.stored_digest, self.storage)
        return digests.union(
            _expand(self.in_place, digest_fn, [_storage_path()], "digest string")
        )

    def lines(self) -> DataFrame:
        """Return each archive's non-blank lines, numbered across its files, plus a metadata row.

        The metadata row is line 0 and has no text. It holds `n_files` and, if the archive is not
        fully readable, a fixed error code in `reason` with the details in `reason_detail`.
        """
        lines = _expand(
            self.whole, unzip.archive_lines, [ZIP_BYTES], unzip.LINE_COLUMNS
        )
        if self.storage:
            lines = lines.unionByName(
                _unzip_from_storage(self.in_place, self.storage, self.run_bytes)
            )
        return lines.where((col(LINE_NUMBER) == 0) | ~is_blank(col(RAW_TEXT)))

    def records(
        self, types: Mapping[str, str] | None = RECORD_TYPES, in_order: bool = False
    ) -> DataFrame:
        """One row of `records.type_records` per non-blank line and per unreadable archive.

        `types=None` infers the types first. With `in_order`, the result is partitioned into even
        ranges of (`archive_id`, `line_number`). Both read the lines twice, and so save them first.
        """
        lines = self.lines().where((col(LINE_NUMBER) > 0) | col(REASON).isNotNull())
        lines = lines.drop("n_files")
        if in_order or not types:
            lines = materialize(lines)
        partition_args = (
            get_shuffle_partitions(lines.sparkSession),
            ARCHIVE_ID,
            LINE_NUMBER,
        )
        types = types or resolve_field_types(
            infer_json_schema(lines.repartition(*partition_args))
        )
        partitioned = (
            lines.repartitionByRange(*partition_args)
            if in_order
            else lines.repartition(*partition_args)
        )
        return parse_json_lines(partitioned, types)


def _storage_path() -> Column:
    return regexp_replace(ARCHIVE_ID, STORAGE_ROOT, "").alias("path")


def _expand(
    df: DataFrame, expand: Callable[..., Iterable[tuple]], arguments: list, columns: str
) -> DataFrame:
    """Flat-map rows with `expand(*arguments)` on executors, giving `archive_id` and `columns`."""
    schema = StructType.fromDDL(
        f"{ARCHIVE_ID} {dict(df.dtypes)[ARCHIVE_ID]}, {columns}"
    )
    map_fn = partial(unzip.expand_batches, expand, to_arrow_schema(schema))
    return df.select(ARCHIVE_ID, *arguments).mapInArrow(map_fn, schema)


def _unzip_from_storage(
    files: DataFrame, storage: FileSystem, min_split_bytes: int
) -> DataFrame:
    """Stream archive lines from storage, with one task per split (a run of consecutive entries).

    All splits are validated first, to determine whether the entire archive is readable and to find
    each split's line offset. Splits per archive are capped at roughly the shuffle partition count.
    """
    n_tasks = get_shuffle_partitions(files.sparkSession)
    plan_splits, validate, read_lines = (
        partial(func, storage)
        for func in (unzip.entry_runs, unzip.checked_run, unzip.run_lines)
    )
    split_cols = [_storage_path(), "first_entry", "end_entry"]
    split_bytes = greatest(lit(min_split_bytes), ceil(col("length") / n_tasks)).alias(
        "size"
    )
    splits = _expand(
        files, plan_splits, [_storage_path(), split_bytes], unzip.RUN_COLUMNS
    )
    checked = checkpoint(
        _expand(
            splits.repartition(n_tasks), validate, split_cols, unzip.CHECKED_RUN_COLUMNS
        )
    )
    corrupt_split_start = when(col(REASON).isNotNull(), col("first_entry"))
    metadata_rows = checked.groupBy(ARCHIVE_ID).agg(
        lit(0).alias(LINE_NUMBER),
        when(count(REASON) == 0, F.sum("n_files")).otherwise(0).alias("n_files"),
        *(
            min_by(name, corrupt_split_start).alias(name)
            for name in (REASON, REASON_DETAIL)
        ),
    )
    archive_window = Window.partitionBy(ARCHIVE_ID)
    line_offset = F.sum("n_lines").over(archive_window.orderBy("first_entry")) - col(
        "n_lines"
    )
    valid_splits = (
        checked.withColumns(
            {"lines_before": line_offset, REASON: F.min(REASON).over(archive_window)}
        )
        .where(col(REASON).isNull())
        .repartition(n_tasks)
    )
    lines = _expand(
        valid_splits, read_lines, [*split_cols, "lines_before"], unzip.LINE_COLUMNS
    )
    return lines.unionByName(metadata_rows, allowMissingColumns=True)


def read_zipped_json_lines(
    spark: SparkSession,
    folder: str,
    types: Mapping[str, str] | None = RECORD_TYPES,
    whole_archive_bytes: int = WHOLE_ARCHIVE_BYTES,
) -> DataFrame:
    """Recursively read a folder's `.zip` files of any size with `ArchiveInputs.records`."""
    return ArchiveInputs.in_folder(spark, folder, whole_archive_bytes).records(types)


def archive_load_report(archives: DataFrame) -> DataFrame:
    """Report each archive's readability, content counts, and any earlier archive it duplicates."""
    return _build_load_report(ArchiveInputs(archives))


def folder_load_report(
    spark: SparkSession, folder: str, whole_archive_bytes: int = WHOLE_ARCHIVE_BYTES
) -> DataFrame:
    """Build `archive_load_report` for `.zip` files of any size in a folder and its subfolders."""
    return _build_load_report(
        ArchiveInputs.in_folder(spark, folder, whole_archive_bytes)
    )


def _build_load_report(archives: ArchiveInputs) -> DataFrame:
    lines = archives.lines()
    digests = archives.digests()
    archive_stats = (
        lines.repartition(ARCHIVE_ID, LINE_NUMBER)
        .withColumn("object", json_text.parse_json_fields(col(RAW_TEXT), ()))
        .groupBy(ARCHIVE_ID)
        .agg(
            (count(REASON) == 0).alias("is_readable"),
            F.sum("n_files").alias("n_files"),
            count(RAW_TEXT).alias("n_lines"),
            count("object").alias("n_objects"),
        )
    )
    first_ids = with_group_totals(
        digests, ["digest"], ARCHIVE_ID, mins={"first": col(ARCHIVE_ID)}
    )
    copy_of = when(col("first") < col(ARCHIVE_ID), col("first"))
    return archive_stats.join(
        first_ids.select(ARCHIVE_ID, copy_of.alias("copy_of")), ARCHIVE_ID
    )
