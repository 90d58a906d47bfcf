"""Schema inference for exports that do not follow the declared schema."""

import re
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, when

from cardsieve.functions.values import convert_text, token_to_null
from cardsieve.schema import RECORD_TYPES

MAX_FIELDS = 1000

_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|\W+")


def infer_types(
    df: DataFrame, field_col: str, text: Column, is_present: Column
) -> DataFrame:
    """Return each field's present and missing counts, and the narrowest type for its values.

    The type is the first of `empty`, `boolean`, `bigint`, `double` and `string` that fits every
    non-missing value. `3000.0` can be loaded into a declared `bigint`, but is inferred as `double`.
    """
    value = col("value")

    def can_cast(type_name: str) -> Column:
        return convert_text(value, type_name).isNotNull()

    value_type = (
        when(value.isNull(), lit(None))
        .when(can_cast("bigint") & ~value.contains("."), "bigint")
        .when(can_cast("double"), "double")
        .when(can_cast("boolean"), "boolean")
        .otherwise("string")
    )

    def all_types_in(*type_names: str) -> Column:
        return bool_and(col("kind").isin(*type_names))

    inferred_type = (
        when(count("kind") == 0, "empty")
        .when(all_types_in("boolean"), "boolean")
        .when(all_types_in("bigint"), "bigint")
        .when(all_types_in("bigint", "double"), "double")
        .otherwise("string")
    )
    return (
        df.select(
            field_col,
            token_to_null(text).alias("value"),
            is_present.alias("is_present"),
        )
        .groupBy(field_col, value_type.alias("kind"))
        .agg(count_if("is_present").alias("n"))
        .groupBy(field_col)
        .agg(
            F.sum("n").alias("n_present"),
            F.sum(when(col("kind").isNull(), col("n")).otherwise(0)).alias("n_missing"),
            inferred_type.alias("inferred_type"),
        )
    )


def column_name(field: str) -> str:
    """Convert a field name to snake_case: `cardLast4Digits` becomes `card_last4_digits`."""
    return _WORD_BOUNDARY.sub("_", field).lower() or "_"


def resolve_field_types(inferred_schema: DataFrame) -> Mapping[str, str]:
    """Convert the result of `infer_types` into the field-to-type mapping used for loading.

    A field that maps to a declared column keeps that column's type and position, so an invalid value
    rejects its record instead of widening the column to string. Other fields follow, sorted by name.
    """
    rows = inferred_schema.take(MAX_FIELDS + 1)
    if len(rows) > MAX_FIELDS:
        raise ValueError(
            f"The exports have over {MAX_FIELDS} fields; declare the ones to load."
        )
    inferred = {row[0]: row.inferred_type.replace("empty", "string") for row in rows}
    column_counts = Counter(map(column_name, inferred))
    if collisions := sorted(
        field for field in inferred if column_counts[column_name(field)] > 1
    ):
        raise ValueError(
            f"Several fields would load into one column: {', '.join(collisions)}."
        )
    field_by_column = {column_name(field): field for field in sorted(inferred)}
    declared = {
        field_by_column.pop(name, name): dtype for name, dtype in RECORD_TYPES.items()
    }
    return declared | {field: inferred[field] for field in field_by_column.values()}
