"""Helpers for running this package's Python code in Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from cardsieve.llm.arrays import SLICE_BYTES, slice_text_batches
from cardsieve.runtime import new_unscoped_scratch_path
from cardsieve.sources.folders import Folder

_ARCHIVE_NAME = "cardsieve-tasks.zip"
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, after making this library available on the executors."""
    prepare_tasks(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to all rows, in batches containing about `slice_bytes` of `text` each."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches, slice_bytes)), schema
    )


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size.

    Several copies of each batch are held off-heap, and text batches quickly reach Spark's default
    limit of 64 MB. A lower limit is therefore set, unless the session already configures one.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, resources.files("cardsieve"), "cardsieve")
        folder = Folder(spark, new_unscoped_scratch_path(spark, "library"))
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(folder.path(_ARCHIVE_NAME))
        _shipped_contexts.add(sc)


def _add_sources(archive: zipfile.ZipFile, package: Traversable, prefix: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
