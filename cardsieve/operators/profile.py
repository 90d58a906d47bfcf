"""Exact column profiles and fraud rates by feature."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    stack,
    stddev_samp,
    struct,
    when,
)

from cardsieve.functions.cards import cvv_matches
from cardsieve.functions.cycles import ALL_CYCLES
from cardsieve.functions.values import finite_or_null
from cardsieve.operators.columns import (
    categorical_columns,
    column_kind,
    capped_distinct_counts,
    columns_of_kind,
    present,
    require_columns,
)
from cardsieve.operators.parsing import transaction_time
from cardsieve.runtime import create_small_df
from cardsieve.schema import CATEGORY, LABEL, LEAKAGE_COLUMNS, TXN_ID

MAX_ONE_HOT_LEVELS = 5

FRAUD_PATTERN_CATEGORIES = (CATEGORY, "entry_mode", "acquirer_region")


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with the table's `n_rows` and `n_cols`."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_cols"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` rows with the lowest `txn_id`."""
    return df.orderBy(TXN_ID).limit(n)


def column_cardinality(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the table shape, missing count and exact non-missing distinct count per column.

    All columns are counted in one scan. Each value is unpivoted into a narrow row with one slot per
    data type, whereas one `count_distinct` per column would duplicate the whole row for each column.
    """
    columns = df.columns if columns is None else list(columns)
    names_df = create_small_df(
        df.sparkSession, list(enumerate(columns)), "place int, column_name string"
    )
    dtypes = dict(df.dtypes)
    slot_types = sorted({dtypes[name] for name in columns})

    def build_stack_row(col_index: int, name: str) -> list[Column]:
        values = (
            present(df, name) if t == dtypes[name] else lit(None).cast(t)
            for t in slot_types
        )
        return [lit(col_index), *values]

    stack_args = [
        expr
        for col_index, name in enumerate(columns)
        for expr in build_stack_row(col_index, name)
    ]
    slot_names = [f"slot_{i}" for i in range(len(slot_types))]
    has_value = greatest(lit(False), *(col(slot).isNotNull() for slot in slot_names))
    counts_df = (
        df.select(stack(lit(len(columns)), *stack_args).alias("place", *slot_names))
        .groupBy("place", *slot_names)
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(~has_value, col("count"))).alias("n_missing"),
            count_if(has_value).alias("n_distinct"),
        )
    )
    n_cols = lit(len(df.columns)).alias("n_cols")
    return (
        names_df.join(counts_df, "place", "left")
        .select("column_name", "n_rows", n_cols, "n_missing", "n_distinct")
        .fillna(0)
    )


def classify_categoricals(
    df: DataFrame, max_levels: int = MAX_ONE_HOT_LEVELS
) -> DataFrame:
    """Classify string columns as `empty`, `one_hot` or `high_cardinality` by exact level count."""
    n_levels = col("n_distinct")
    treatment = (
        when(n_levels == 0, "empty")
        .when(n_levels <= max_levels, "one_hot")
        .otherwise("high_cardinality")
    )
    return column_cardinality(df, categorical_columns(df)).select(
        "column_name",
        n_levels.alias("n_levels"),
        (col("n_missing") > 0).alias("has_null"),
        treatment.alias("treatment"),
    )


def prune_columns(
    df: DataFrame, leakage: Sequence[str] = LEAKAGE_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Drop leakage and empty columns; return the result and a per-column decision report."""
    require_columns(df, leakage)
    report = []
    for name, n_distinct in capped_distinct_counts(df).items():
        decision = "leakage" if name in leakage else "kept" if n_distinct else "empty"
        report.append((name, column_kind(df, name), decision, n_distinct == 1))
    schema = "column_name string, kind string, decision string, is_constant boolean"
    retained_cols = [name for name, _, decision, _ in report if decision == "kept"]
    return df.select(retained_cols), create_small_df(df.sparkSession, report, schema)


def numeric_profile(df: DataFrame) -> DataFrame:
    """Return count, min, max, mean and stddev of finite values per numeric feature and class."""
    identifiers = (TXN_ID, *LEAKAGE_COLUMNS)
    features = [
        name for name in columns_of_kind(df, "numeric") if name not in identifiers
    ]

    def summarize_column(name: str) -> Column:
        value = finite_or_null(col(name).cast("double"))
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n_values"),
            (count("*") - count(value)).alias("n_missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
        )

    is_fraud = col(LABEL)
    label_class = (
        when(is_fraud, "fraud").when(~is_fraud, "honest").otherwise("unlabelled")
    )
    stats_df = (
        df.groupBy(label_class.alias("label_class"))
        .agg(array(*map(summarize_column, features)).alias("summaries"))
        .select("label_class", inline("summaries"))
    )
    report_keys = [
        (name, label)
        for name in features
        for label in ("fraud", "honest", "unlabelled")
    ]
    return (
        create_small_df(
            df.sparkSession, report_keys, "column_name string, label_class string"
        )
        .join(stats_df, ["column_name", "label_class"], "left")
        .fillna(0, ["n_values", "n_missing"])
    )


def fraud_rate_by_feature(
    df: DataFrame, categorical_cols: Sequence[str] = FRAUD_PATTERN_CATEGORIES
) -> DataFrame:
    """Return the fraud rate of labelled rows by calendar field, CVV match and category."""
    txn_time = transaction_time(df)
    features = {
        cycle.column.removeprefix("txn_"): cycle.extract(txn_time)
        for cycle in ALL_CYCLES
    }
    features["entered_cvv_match"] = cvv_matches()
    features |= {name: col(name) for name in categorical_cols}
    return (
        df.filter(col(LABEL).isNotNull())
        .select(
            LABEL,
            *(value.cast("string").alias(name) for name, value in features.items()),
        )
        .unpivot(LABEL, list(features), "feature", "level_value")
        .groupBy("feature", "level_value")
        .agg(count("*").alias("n_txns"), count_if(LABEL).alias("n_fraud"))
        .withColumn("fraud_rate", col("n_fraud") / col("n_txns"))
    )
