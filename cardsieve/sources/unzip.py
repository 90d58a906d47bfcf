"""Extract zip archives inside Spark tasks, since Spark has no built-in zip reader.

This module imports nothing from the package and is pickled by value with each task, so executors
need only PyArrow.
"""

import hashlib
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VERDICT_COLUMNS = "n_files bigint, reason string, reason_detail string"
LINE_COLUMNS = f"line_number bigint, raw_text string, {_VERDICT_COLUMNS}"
RUN_COLUMNS = "first_entry bigint, end_entry bigint"
CHECKED_RUN_COLUMNS = f"{RUN_COLUMNS}, n_lines bigint, {_VERDICT_COLUMNS}"

EMPTY = "unreadable archive: no bytes"
NO_ZIP = "unreadable archive: cut off or no zip file"
BAD_ENTRY = "unreadable archive: damaged or unsupported entry"
BAD_TEXT = "unreadable archive: text is not UTF-8"

_HELD_CHARACTERS = 64 * 1024 * 1024
_BATCH_CHARACTERS = 8 * 1024 * 1024
_ROW_OVERHEAD = 64
_READ_BYTES = 4 * 1024 * 1024

# Errors raised for truncated, corrupt, encrypted or unsupported archives, and for invalid UTF-8.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A storage read failed. The task should be retried, since the archive itself may be valid."""


class _StoredFile(io.RawIOBase):
    """A file on shared storage. Failed reads raise `StorageError` so they don't look like corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("an offset lies before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self._file.read_at(len(buffer), min(self._position, self._size))
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


def _open_buffered(storage: FileSystem, path: str) -> io.BufferedReader:
    return io.BufferedReader(_StoredFile(storage.open_input_file(path)), _READ_BYTES)


def _lines(archive: zipfile.ZipFile, entries: slice) -> Iterator[str]:
    for entry in archive.infolist()[entries]:
        if not entry.is_dir():
            with io.TextIOWrapper(
                archive.open(entry), encoding="utf-8", newline="\n"
            ) as reader:
                yield from reader


def _validate_entries(
    file: io.IOBase, entries: slice, room: int = 0
) -> tuple[int, tuple, list[str]]:
    """Read the entries in full and return the line count, validation result and buffered lines.

    `room` is the buffer limit in characters, including per-row overhead.
    """
    archive, n_lines, buffered_lines = None, 0, []
    try:
        archive = zipfile.ZipFile(file)
        for line in _lines(archive, entries):
            n_lines += 1
            if (room := room - len(line) - _ROW_OVERHEAD) >= 0:
                buffered_lines.append(line)
    except UnicodeDecodeError as error:
        return 0, (0, BAD_TEXT, error.reason), []
    except _DAMAGE as error:
        return 0, (0, BAD_ENTRY if archive else NO_ZIP, str(error)), []
    n_files = sum(not entry.is_dir() for entry in archive.infolist()[entries])
    return n_lines, (n_files, None, None), buffered_lines


def _enumerate_lines(lines: Iterable[str], lines_before: int) -> Iterator[tuple]:
    for line_number, line in enumerate(lines, lines_before + 1):
        yield line_number, line.removesuffix("\n"), None, None, None


def archive_lines(
    content: bytes | None, room: int = _HELD_CHARACTERS
) -> Iterator[tuple]:
    """Yield `LINE_COLUMNS` rows for an in-memory archive, with the validation result as line 0.

    All lines are validated before any is yielded, so a corrupt archive is rejected as a whole. The
    archive is decompressed a second time only if its lines exceed the buffer limit `room`.
    """
    if not content:
        yield 0, None, 0, EMPTY, None
        return
    file = io.BytesIO(content)
    all_entries = slice(None)
    n_lines, validation_result, buffered_lines = _validate_entries(
        file, all_entries, room
    )
    yield 0, None, *validation_result
    lines = (
        buffered_lines
        if len(buffered_lines) == n_lines
        else _lines(zipfile.ZipFile(file), all_entries)
    )
    yield from _enumerate_lines(lines, 0)


def entry_runs(storage: FileSystem, path: str, run_bytes: int) -> Iterator[tuple]:
    """Split an archive into entry ranges (`RUN_COLUMNS`) of about `run_bytes` compressed bytes.

    An empty or unreadable archive still yields one range, so that `checked_run` validates it.
    """
    with _open_buffered(storage, path) as file:
        try:
            entries = zipfile.ZipFile(file).infolist()
        except _DAMAGE:
            entries = []
    first = compressed_bytes = 0
    for index, entry in enumerate(entries):
        if compressed_bytes >= run_bytes:
            yield first, index
            first, compressed_bytes = index, 0
        compressed_bytes += entry.compress_size
    yield first, len(entries)


def checked_run(
    storage: FileSystem, path: str, first: int, end: int
) -> Iterator[tuple]:
    """Validate an entry range of a stored archive and yield one `CHECKED_RUN_COLUMNS` row."""
    with _open_buffered(storage, path) as file:
        n_lines, validation_result, _ = _validate_entries(file, slice(first, end))
    yield first, end, n_lines, *validation_result


def run_lines(
    storage: FileSystem, path: str, first: int, end: int, lines_before: int
) -> Iterator[tuple]:
    """Yield `LINE_COLUMNS` rows for an entry range that passed validation in `checked_run`."""
    with _open_buffered(storage, path) as file:
        yield from _enumerate_lines(
            _lines(zipfile.ZipFile(file), slice(first, end)), lines_before
        )


def stored_digest(storage: FileSystem, path: str) -> Iterator[tuple]:
    """Yield one row with the SHA-256 digest of a stored archive."""
    with _open_buffered(storage, path) as file:
        yield (hashlib.file_digest(file, "sha256").hexdigest(),)


def expand_batches(
    expand: Callable[..., Iterable[tuple]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flat-map each (key, *args) row to (key, *result) rows, in batches of bounded size."""

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema)

    rows, batch_size = [], 0
    for row in (row for batch in batches for row in zip(*batch.columns)):
        key, *args = (scalar.as_py() for scalar in row)
        for result in expand(*args):
            rows.append((key, *result))
            batch_size += _ROW_OVERHEAD + sum(
                len(value) for value in result if isinstance(value, str)
            )
            if batch_size >= _BATCH_CHARACTERS:
                yield to_record_batch(rows)
                rows, batch_size = [], 0
    if rows:
        yield to_record_batch(rows)
