"""Spark session management, shared scratch storage and other runtime utilities."""

import atexit
import gc
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use a shuffled hash join when all build-side partitions are small, to avoid sorting wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Jobs run the same plans in every batch. These two settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 12

_scratch_lock = threading.Lock()
_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def build_session(
    app_name: str = "cardsieve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of `spark` plus overrides, leaving `spark` unchanged."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override settings. Other threads see them, so they must not affect results."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition a file scan only if it would leave at least half of the cores idle."""
    n_partitions = df.select(partition_column).rdd.getNumPartitions()
    needs_repartition = (
        2 * n_partitions <= df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(partition_column) if needs_repartition else df


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data, which survives executor loss.

    On a cluster, `spark.checkpoint.dir` must be set. A local session may leave it unset, and
    then falls back to a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _scratch_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_scratch_root(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_local_scratch_root(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="cardsieve-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that the enclosing `scratch_scope`, if any, deletes on exit."""
    scratch_dir = new_unscoped_scratch_path(spark, prefix)
    if (scoped_dirs := _scoped_scratch_dirs.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


def new_unscoped_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root that `scratch_scope` does not delete."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories created in a `with` block and delete them on exit.

    Results computed in the block must be saved or collected before it exits.
    """
    scoped_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_dir)
            fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
            fs.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared scratch storage, truncating its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` as Parquet, so later passes over a wide table can prune columns."""
    return materialize_and_clean_up(df.sparkSession, lambda: df)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, and delete its intermediate scratch tables."""
    result_dir = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        result_df = build_df()
        result_df.write.parquet(result_dir)
    return spark.read.schema(result_df.schema).parquet(result_dir)


def release_unused_resources(spark: SparkSession) -> None:
    """Trigger garbage collection to release unreferenced plans, broadcasts and shuffle files.

    Spark's ContextCleaner only detects them after a GC, which it requests every 30 minutes. A long
    sequence of jobs fills the heap well before that, and the heap does not shrink afterwards.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
