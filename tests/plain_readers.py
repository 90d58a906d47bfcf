"""Unoptimized reference readers built on `json`, `csv` and `zipfile`, used as test oracles."""

import csv
import io
import json
import math
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterable

from cardsieve.schema import RECORD_TYPES

INVALID_VALUE = object()

# Null tokens, defined independently of the library's list so that tests catch errors in it.
MISSING_TOKENS = (
    "|NA|N/A|n/a|<NA>|#NA|#N/A|#N/A N/A|NULL|null|None|NaN|nan|-NaN|-nan"
    "|1.#IND|-1.#IND|1.#QNAN|-1.#QNAN"
).split("|")


def is_blank(line: str) -> bool:
    return not line.strip(" \t\r")


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def json_object(line: str) -> dict | None:
    """Parse a JSON object, keeping numbers and booleans as strings; return None for other input."""
    try:
        value = json.loads(
            line, parse_int=str, parse_float=str, parse_constant=_reject_json_constant
        )
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    return {
        name: str(v).lower() if isinstance(v, bool) else v for name, v in value.items()
    }


def convert(text, type_name: str):
    if text is None or text in MISSING_TOKENS:
        return None
    if not isinstance(text, str):
        return INVALID_VALUE
    if type_name == "string":
        return text
    if type_name == "boolean":
        return {"true": True, "false": False}.get(text.lower(), INVALID_VALUE)
    if type_name == "bigint":
        if not re.fullmatch(r"[+-]?[0-9]+(\.0)?", text):
            return INVALID_VALUE
        number = int(text.removesuffix(".0"))
        return number if -(2**63) <= number < 2**63 else INVALID_VALUE
    try:
        number = float(text)
    except ValueError:
        return INVALID_VALUE
    return (
        number
        if math.isfinite(number) and not set(text) - set("0123456789+-.eE")
        else INVALID_VALUE
    )


def cast_valid_records(
    records: Iterable[dict | None], types=RECORD_TYPES
) -> list[tuple]:
    rows = (
        tuple(convert(record.get(name), dtype) for name, dtype in types.items())
        for record in records
        if record is not None
    )
    return [row for row in rows if INVALID_VALUE not in row]


def inferred_schema(
    records: Iterable[dict | None], column_names: Iterable[str] = ()
) -> list[tuple]:
    values_by_column = defaultdict(list, {name: [] for name in column_names})
    for record in filter(None, records):
        for name, value in record.items():
            values_by_column[name].append(value)
    schema = []
    for name, texts in values_by_column.items():
        non_null = [text for text in texts if convert(text, "string") is not None]
        can_cast = {
            dtype: INVALID_VALUE not in [convert(text, dtype) for text in non_null]
            for dtype in ("boolean", "bigint", "double")
        }
        can_cast["bigint"] = can_cast["bigint"] and not any(
            "." in text for text in non_null
        )
        dtype = (
            next((dtype for dtype, is_valid in can_cast.items() if is_valid), "string")
            if non_null
            else "empty"
        )
        schema.append((name, len(texts), len(texts) - len(non_null), dtype))
    return schema


def csv_contents(text: str | None) -> tuple[list[str], list[dict | None]]:
    """Parse CSV text into a header and records; rows with the wrong field count become None."""
    rows = [row for row in csv.reader(io.StringIO(text or "", newline="")) if row]
    header, *records = rows or [[]]
    return header, [
        dict(zip(header, row)) if len(row) == len(header) else None for row in records
    ]


def archive_contents(content: bytes | None) -> tuple[int, list[str]] | None:
    """Return an archive's file count and non-blank lines, or None if any part is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        texts = [
            archive.read(entry).decode()
            for entry in archive.infolist()
            if not entry.is_dir()
        ]
    except (zipfile.BadZipFile, UnicodeDecodeError, zlib.error):
        return None
    return len(texts), [
        line for text in texts for line in text.split("\n") if not is_blank(line)
    ]
