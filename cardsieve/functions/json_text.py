"""Strict parsing of one JSON object per line, preserving each value's original text.

On its own, `from_json` is too permissive for a loader that must account for every line. It ignores
content after the first value, normalizes numbers (`1e3` becomes `1000.0`), and cannot distinguish
the string `"[1]"` from the array `[1]`. Two preprocessing steps fix this while keeping the parsing
in the JVM:

* Every string and number is rewritten as a prefixed string, which preserves its text. Only arrays,
  objects and booleans are returned without the prefix.
* The line is wrapped in an array and followed by a sentinel. The sentinel's key has no prefix, so
  input cannot forge it, and it is the second element only if the line was exactly one value.

A byte-order mark at the start of a line is ignored, regardless of the line's source.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    substr,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from cardsieve.functions.once import evaluate_once, let

_BYTE_ORDER_MARK = "\ufeff"
_VALUE_PREFIX = "="
_SENTINEL_KEY = "end"
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
_STRING_OR_NUMBER_VALUE = rf"{_STRING}|(?<![0-9]){_NUMBER}(?=[ \t\r\n]*+[,}}\]])"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def _parse_object(line: Column, object_type: DataType) -> Column:
    line = ltrim(line, lit(_BYTE_ORDER_MARK))
    prefixed = regexp_replace(line, _STRING_OR_NUMBER_VALUE, f'"{_VALUE_PREFIX}$1$2"')
    wrapped = concat(
        lit('{"items":['), prefixed, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    schema = (
        StructType().add("items", ArrayType(object_type)).add("error", StringType())
    )
    return evaluate_once(
        let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), _extract_single_object)
    )


def _extract_single_object(parsed: Column) -> Column:
    items = parsed["items"]
    return when(
        parsed["error"].isNull() & get(items, 1)[_SENTINEL_KEY].isNotNull(),
        get(items, 0),
    )


def parse_json_fields(line: Column, field_names: Iterable[str]) -> Column:
    """Parse a line into a struct to be read with `get_json_field`.

    Returns a generator expression that yields null unless the line is exactly one JSON object.
    """
    fields = [_VALUE_PREFIX + name for name in field_names] + [_SENTINEL_KEY]
    return _parse_object(
        line, StructType([StructField(name, StringType()) for name in fields])
    )


def get_json_field(json_object: Column, name: str) -> Column:
    """Return a field of a `parse_json_fields` result, using the last value of a duplicate key."""
    return json_object[_VALUE_PREFIX + name]


def parse_json_map(line: Column) -> Column:
    """Parse a line into a map to be read with `get_json_entries`.

    Returns a generator expression that yields null unless the line is exactly one JSON object.
    """
    return _parse_object(line, MapType(StringType(), StringType()))


def get_json_entries(json_object: Column) -> Column:
    """Return the (`key`, `value`) pairs of a `parse_json_map` result, keeping the last per key."""
    keys = map_keys(json_object)
    pairs = map_entries(json_object)
    deduplicated = F.filter(
        pairs,
        lambda pair, i: ~array_contains(F.slice(keys, i + 2, size(keys)), pair["key"]),
    )
    return when(size(array_distinct(keys)) == size(keys), pairs).otherwise(deduplicated)


def is_nested(value: Column) -> Column:
    """Return whether a value is a JSON array or object."""
    return value.startswith("[") | value.startswith("{")


def text_of(value: Column) -> Column:
    """Return the unprefixed text of a key or scalar value, or null for a JSON null."""
    return when(value.startswith(_VALUE_PREFIX), substr(value, lit(2))).otherwise(value)
