"""Restore exports stored in a table to a landing folder, where the loaders expect them.

The task function is pickled by value, so executors only need PyArrow.
"""

import sys
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    lit,
    lpad,
    regexp_extract,
    sha2,
)

from cardsieve.sources.folders import Folder
from cardsieve.sources.storage import get_arrow_filesystem, strip_storage_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINES_PER_PART = 200_000


def _write_files(
    storage: FileSystem, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            # Readers skip dot-prefixed files, so a failed task never exposes a partial file.
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with storage.open_output_stream(temp_path) as stream:
                stream.write(content.as_py() or b"")
            storage.move(temp_path, f"{root}/{name}")
        yield batch.select([0])


def land_files(
    files: DataFrame, id_col: str, content_col: str, suffix: str, folder: str
) -> None:
    """Write each row's `content_col` to a file, named to sort by the unique integer `id_col`.

    Null content produces an empty file.
    """
    target = Folder(files.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    target.make(".")
    storage = get_arrow_filesystem(files.sparkSession, folder)
    if storage is None:
        raise OSError(
            f"PyArrow cannot reach {folder} with the session's storage settings."
        )
    # Flip the sign bit so that the hex strings sort in signed numeric order.
    hex_id = lpad(F.hex(col(id_col).bitwiseXOR(-(2**63))), 16, "0")
    file_name = concat(hex_id, lit(suffix))
    named_files = files.select(file_name.alias("name"), col(content_col).cast("binary"))
    write_fn = partial(_write_files, storage, strip_storage_root(target.path()))
    named_files.mapInArrow(write_fn, "name string").write.format("noop").mode(
        "append"
    ).save()


def file_number_from_path(path: Column) -> Column:
    """Decode the source row's ID from a path written by `land_files`."""
    hex_id = regexp_extract(path, r"/([0-9A-F]{16})[^/]*\z", 1)
    return conv(hex_id, 16, -10).cast("bigint").bitwiseXOR(-(2**63))


def export_key(file_name: Column) -> Column:
    """Hash an arbitrary file name into a path-safe key."""
    return sha2(file_name, 256)


def export_key_from_path(path: Column) -> Column:
    """Extract the `export_key` from a path written by `land_lines`."""
    return regexp_extract(path, r"/export=([0-9a-f]+)/[^/]*\z", 1)


def land_lines(lines: DataFrame, folder: str) -> None:
    """Write (`line_id`, `file_name`, `line_text`) rows as text, with one subfolder per file name.

    Large exports are split into part files written by multiple tasks.
    """
    (
        lines.withColumn("export", export_key(col("file_name")))
        .repartition("export", floor(col("line_id") / _LINES_PER_PART))
        .sortWithinPartitions("export", "line_id")
        .select("export", "line_text")
        .write.partitionBy("export")
        .text(folder, lineSep="\n")
    )
