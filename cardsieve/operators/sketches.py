"""Approximate profiling with fixed-size sketches: one scan and no shuffle that grows with the table.

The input is not repartitioned. Per-partition sketches are merged in two stages, first within a
fixed number of groups and then across groups, so no single task merges them all.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    floor,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    spark_partition_id,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from cardsieve.functions.values import finite_or_null
from cardsieve.operators.columns import present
from cardsieve.operators.gaps import has_complete_key
from cardsieve.operators.profile import MAX_ONE_HOT_LEVELS, column_cardinality
from cardsieve.runtime import create_small_df
from cardsieve.schema import AMOUNT, REPEAT_KEY, RISK_SCORE

SKEWED_FEATURES = (AMOUNT, "open_balance", "credit_limit", RISK_SCORE)

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations out.
_HLL_BITS = 14
_MERGE_GROUPS = 256
_GROUP = "_merge_group"


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(_GROUP, spark_partition_id() % _MERGE_GROUPS)


def approx_column_cardinality(
    df: DataFrame, max_levels: int = MAX_ONE_HOT_LEVELS
) -> DataFrame:
    """Estimate each column's cardinality within 5%, with an exact `empty`, `low` or `high` class.

    The HLL sketch stores individual hashes at low cardinality, so it never overestimates a small
    count. Columns with a low estimate are recounted exactly, which is cheap with so few values.
    """
    hashes = (
        when(present(df, name).isNotNull(), xxhash64(name)) for name in df.columns
    )
    estimates = (
        _with_merge_group(df)
        .select(_GROUP, posexplode(array(*hashes)).alias("place", "hash"))
        .filter(col("hash").isNotNull())
        .groupBy("place", _GROUP)
        .agg(hll_sketch_agg("hash", _HLL_BITS).alias("sketch"))
        .groupBy("place")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")))
        .collect()
    )
    distinct_counts = dict.fromkeys(df.columns, 0) | {
        df.columns[col_index]: n for col_index, n in estimates
    }
    if low_cardinality_cols := [
        name for name, count in distinct_counts.items() if 0 < count <= max_levels
    ]:
        distinct_counts.update(
            column_cardinality(df, low_cardinality_cols)
            .select("column_name", "n_distinct")
            .collect()
        )
    rows = [
        (
            name,
            count,
            "empty" if count == 0 else "low" if count <= max_levels else "high",
        )
        for name, count in distinct_counts.items()
    ]
    schema = "column_name string, approx_distinct bigint, size_class string"
    return create_small_df(df.sparkSession, rows, schema)


def quantile_table(
    df: DataFrame, exprs: Mapping[str, Column], bins: int, accuracy: int
) -> DataFrame:
    """Return the `bins - 1` equal-frequency bin boundaries of each named expression's `n` values.

    Each `cut_value` occurs in the data, with a rank error of at most `n / accuracy`. Half of that
    comes from each group's sketch, and half from reducing the sketch to evenly spaced quantiles.
    """
    midpoints = " ".join(str((i + 0.5) / accuracy) for i in range(accuracy))
    probabilities = split(lit(midpoints), " ").cast("array<double>")
    summaries = (
        struct(
            lit(name).alias("column_name"),
            percentile_approx(expr, probabilities, 2 * accuracy).alias("points"),
            F.count(expr).alias("weight"),
        )
        for name, expr in exprs.items()
    )
    window = Window.partitionBy("column_name")
    weight, cumulative_weight, total_weight = map(col, ("weight", "through", "total"))
    first_cut = floor((cumulative_weight - weight) / total_weight * bins) + 1
    last_cut = least(floor(cumulative_weight / total_weight * bins), lit(bins - 1))
    return (
        _with_merge_group(df)
        .groupBy(_GROUP)
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .withColumn("cut_value", explode("points"))
        .groupBy("column_name", "cut_value")
        .agg(F.sum(weight).alias("weight"))
        .withColumn("through", F.sum(weight).over(window.orderBy("cut_value")))
        .withColumn("total", F.sum(weight).over(window))
        .filter(first_cut <= last_cut)
        .withColumn("cut", explode(sequence(first_cut, last_cut).cast("array<int>")))
        .select(
            "column_name",
            "cut",
            "cut_value",
            F.expr(f"total div {accuracy}").alias("n"),
        )
    )


def quantile_cuts(df: DataFrame, expr: Column, bins: int, accuracy: int) -> list:
    """Collect one expression's sorted `quantile_table` boundaries; empty if it has no values."""
    rows = quantile_table(df, {"": expr}, bins, accuracy).collect()
    return sorted(row.cut_value for row in rows)


def approx_numeric_quantiles(
    df: DataFrame,
    columns: Sequence[str] = SKEWED_FEATURES,
    bins: int = 256,
    accuracy: int = 2000,
) -> DataFrame:
    """Return the boundaries of `bins` equal-frequency bins for each column's `n` finite values."""
    exprs = {name: finite_or_null(col(name).cast("double")) for name in columns}
    return quantile_table(df, exprs, bins, accuracy)


def frequent_repeat_keys(df: DataFrame, one_in: int = 2000) -> DataFrame:
    """Find repeat keys that occur in at least `1 / one_in` of the `n_keyed` rows with a full key.

    Keys half as frequent may also be returned, but no rarer ones, and `approx_count` is off by at
    most `n_keyed / (2 * one_in)`. These bounds are guaranteed: a frequent-items sketch with `m`
    counters overestimates by less than `3.5 * n_keyed / m` and never underestimates.
    """
    # Adding zero normalizes -0.0 to 0.0, so equal amounts serialize to the same JSON.
    keys_df = (
        df.filter(has_complete_key(df))
        .select(*REPEAT_KEY)
        .withColumn(AMOUNT, col(AMOUNT) + 0.0)
    )
    key_json = to_json(struct(*REPEAT_KEY))
    n_counters = lit(16 * one_in)
    sketch = call_function("approx_top_k_accumulate", key_json, n_counters).alias(
        "sketch"
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), n_counters
    ).alias("sketch")
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    return (
        _with_merge_group(keys_df)
        .groupBy(_GROUP)
        .agg(sketch, F.count("*").alias("n_keyed"))
        # Spark cannot merge zero sketches. A constant grouping key makes empty tasks skip the merge.
        .groupBy(lit("all"))
        .agg(merged_sketch, F.sum("n_keyed").alias("n_keyed"))
        .select(inline(top_k), "n_keyed")
        .filter(col("count") * one_in >= col("n_keyed"))
        .select(from_json("item", keys_df.schema).alias("key"), "count", "n_keyed")
        .select("key.*", col("count").alias("approx_count"), "n_keyed")
    )
