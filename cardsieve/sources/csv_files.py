"""Read CSV exports with varying headers, and write CSV that round-trips losslessly.

The parsing operators take a DataFrame with `file` and `csv_text` (a header plus complete records).
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_zip,
    col,
    get,
    inline,
    lit,
    posexplode,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from cardsieve.functions import csv_text
from cardsieve.functions.once import evaluate_once
from cardsieve.operators.columns import normalize_missing
from cardsieve.schema import RECORD_TYPES
from cardsieve.sources.csv_pieces import CSV_TEXT, read_csv_texts
from cardsieve.sources.inference import resolve_field_types, infer_types
from cardsieve.sources.records import FILE, RAW_TEXT, cast_records

# A file with quoted line breaks is read by a single task, so keep output files small.
ROWS_PER_FILE = 500_000

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which the reader would then strip from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a new folder of CSV files with headers. Missing values become empty fields."""
    normalize_missing(df).write.options(
        maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS
    ).csv(folder)


def read_written_csv(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_csv`. Raise if a header or value does not match the schema."""
    reader = spark.read.options(
        multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(folder, schema)


def _parse_records(files: DataFrame, column_names: Column) -> DataFrame:
    """Return one row per record, with `column_names` values in `texts` and any error in `fault`.

    `column_names` may reference the file's `header`. The header itself is the record at `place` 0.
    """
    text = col(CSV_TEXT)
    positions = transform(
        "names", lambda name: array_position("header", name).cast("int") - 1
    )
    field_count_diff = size("values") - size("header")
    parse_error = (
        when(csv_text.has_malformed_quotes(col(RAW_TEXT)), "broken quotes")
        .when(field_count_diff < 0, "too few fields")
        .when(field_count_diff > 0, "too many fields")
    )
    return (
        files.withColumn(CSV_TEXT, regexp_replace(text, _BYTE_ORDER_MARK, ""))
        .withColumn(
            "header", evaluate_once(csv_text.parse_fields(csv_text.first_record(text)))
        )
        .withColumn("names", column_names)
        .withColumn("positions", evaluate_once(positions))
        .select("*", posexplode(csv_text.records(text)).alias("place", RAW_TEXT))
        .withColumn("values", evaluate_once(csv_text.parse_fields(col(RAW_TEXT))))
        .withColumn(
            "texts", transform("positions", lambda position: get("values", position))
        )
        .select(FILE, "place", RAW_TEXT, "names", "texts", parse_error.alias("fault"))
    )


def parse_csv(files: DataFrame, types: Mapping[str, str] = RECORD_TYPES) -> DataFrame:
    """Parse CSV text into one `records.cast_records` row per record.

    Header names must match exactly, in any order. Unknown columns are ignored and missing ones are
    null. If a name is duplicated, the first occurrence is used.
    """
    records = _parse_records(files, lit(list(types))).filter(col("place") > 0)
    return cast_records(records, [FILE], col("texts"), types, col("fault"))


def read_csv(
    spark: SparkSession, folder: str, types: Mapping[str, str] | None = RECORD_TYPES
) -> DataFrame:
    """Recursively read a folder's files with `parse_csv`. `types=None` infers the schema first."""
    files = read_csv_texts(spark, folder)
    return parse_csv(files, types or resolve_field_types(infer_csv_schema(files)))


def infer_csv_schema(files: DataFrame) -> DataFrame:
    """Infer the type of every column found in any header, using all well-formed records."""
    is_record = col("place") > 0
    cells = (
        _parse_records(files, array_distinct("header"))
        .filter(~is_record | col("fault").isNull())
        .select(
            "place", inline(arrays_zip("names", "texts")).alias("column_name", "text")
        )
    )
    # Header rows contribute no values, but ensure that columns of header-only files are included.
    return infer_types(cells, "column_name", when(is_record, col("text")), is_record)
