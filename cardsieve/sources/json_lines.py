"""Read JSON Lines exports with a schema, or profile them when the schema is unknown.

The operators take a DataFrame with one line per row in `raw_text`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    inline,
    lit,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from cardsieve.functions import json_text
from cardsieve.functions.values import MISSING_TOKENS, is_blank
from cardsieve.schema import RECORD_TYPES
from cardsieve.sources.inference import resolve_field_types, infer_types
from cardsieve.sources.records import FILE, RAW_TEXT, REASON, cast_records

BLANK_LINE = "blank line"
NOT_AN_OBJECT = "not one JSON object"


def read_text_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Recursively read a folder's files as one (`file`, `raw_text`) row per line.

    LF is the only line separator. Spark splits large files across tasks.
    """
    lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        col("_metadata.file_path").alias(FILE), col("value").alias(RAW_TEXT)
    )


def parse_json_lines(
    lines: DataFrame, types: Mapping[str, str] = RECORD_TYPES
) -> DataFrame:
    """Parse each line, including blank ones, into a `records.cast_records` row.

    Fields match columns by exact name, and unknown fields are ignored. Other columns of `lines` are
    passed through; an existing non-null `reason` rejects its row.
    """
    parsed = lines.withColumn(
        "object", json_text.parse_json_fields(col(RAW_TEXT), types)
    )
    values = array(*(json_text.get_json_field(col("object"), name) for name in types))
    error = (
        when(is_blank(col(RAW_TEXT)), BLANK_LINE)
        .when(col("object").isNull(), NOT_AN_OBJECT)
        .when(exists(values, json_text.is_nested), "list or object in place of a value")
    )
    if REASON in lines.columns:
        error = coalesce(REASON, error)
    lineage_cols = [name for name in lines.columns if name not in (RAW_TEXT, REASON)]
    return cast_records(
        parsed, lineage_cols, transform(values, json_text.text_of), types, error
    )


def read_json_lines(
    spark: SparkSession, folder: str, types: Mapping[str, str] | None = RECORD_TYPES
) -> DataFrame:
    """Read a folder's non-blank lines with `parse_json_lines`. `types=None` infers the schema."""
    lines = read_text_lines(spark.read, folder).filter(~is_blank(col(RAW_TEXT)))
    return parse_json_lines(
        lines, types or resolve_field_types(infer_json_schema(lines))
    )


def _extract_top_level_fields(lines: DataFrame) -> DataFrame:
    """Return (`field_name`, `text`) for each field of each line that is a single JSON object."""
    return (
        lines.select(json_text.parse_json_map(col(RAW_TEXT)).alias("object"))
        .select(inline(json_text.get_json_entries(col("object"))))
        .select(
            json_text.text_of(col("key")).alias("field_name"),
            json_text.text_of(col("value")).alias("text"),
        )
    )


def infer_json_schema(lines: DataFrame) -> DataFrame:
    """Infer the type of every top-level field from all lines, without sampling."""
    return infer_types(
        _extract_top_level_fields(lines), "field_name", col("text"), lit(True)
    )


def missing_token_counts(lines: DataFrame) -> DataFrame:
    """Count occurrences of each missing-value token per field. JSON nulls are not counted."""
    return (
        _extract_top_level_fields(lines)
        .filter(col("text").isin(*MISSING_TOKENS))
        .groupBy("field_name", col("text").alias("token"))
        .agg(count("*").alias("n"))
    )
