"""Type casting and record validation shared by the JSON Lines and CSV readers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline_outer,
    lit,
    struct,
    transform,
    when,
)

from cardsieve.functions.once import let
from cardsieve.functions.values import convert_text, token_to_null
from cardsieve.sources.inference import column_name

FILE = "file"
RAW_TEXT = "raw_text"
REASON = "reason"
REASON_DETAIL = "reason_detail"


def cast_records(
    df: DataFrame,
    lineage_cols: Sequence[str],
    raw_values: Column,
    types: Mapping[str, str],
    error: Column,
) -> DataFrame:
    """Cast each record's `raw_values`, a string array ordered like `types`, to the declared types.

    Returns `lineage_cols`, the typed columns (see `inference.column_name`), and `reason`, which is
    null for valid records. For rejected records, `reason` is `error` or lists the columns that
    failed to cast, and `raw_text` is retained.
    """
    types = {column_name(field): type_name for field, type_name in types.items()}
    if reserved := sorted(
        types.keys() & {*lineage_cols, REASON, RAW_TEXT, REASON_DETAIL}
    ):
        raise ValueError(
            f"The loader needs these column names for itself: {', '.join(reserved)}."
        )

    def cast_and_validate(raw: Column) -> Column:
        values = (
            convert_text(raw[i], types[name]).alias(name)
            for i, name in enumerate(types)
        )
        return let(
            struct(*values),
            lambda record: struct(record, list_failed_casts(raw, record)),
        )

    def list_failed_casts(raw: Column, record: Column) -> Column:
        failed_cols = (
            when(raw[i].isNotNull() & record[name].isNull(), name)
            for i, name in enumerate(types)
            if types[name] != "string"
        )
        return concat_ws(", ", *failed_cols)

    cast_result = let(
        transform(raw_values, lambda text: token_to_null(text)), cast_and_validate
    )
    cast_error = when(col("unfit") != "", concat(lit("unfit "), "unfit"))
    rejected_text = when(col(REASON).isNotNull(), col(RAW_TEXT))
    return (
        df.select("*", inline_outer(array(cast_result)).alias("record", "unfit"))
        .withColumn(REASON, coalesce(error, cast_error))
        .select(*lineage_cols, "record.*", REASON, rejected_text.alias(RAW_TEXT))
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records from `cast_records`, with their lineage columns."""
    return records.filter(col(REASON).isNull()).drop(REASON, RAW_TEXT, REASON_DETAIL)


def get_rejected_records(
    records: DataFrame, lineage_cols: Sequence[str] = (FILE,)
) -> DataFrame:
    """Return the lineage columns, reason and raw text of records rejected by `cast_records`."""
    return records.filter(col(REASON).isNotNull()).select(
        *lineage_cols, REASON, RAW_TEXT
    )
