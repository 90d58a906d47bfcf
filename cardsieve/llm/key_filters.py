"""Bloom filters over 64-bit keys, stored as plain arrays that can be probed without a hash table.

Input rows must provide `key` and the filter size, `n_words`. Probe a filter in the same stage that
joins it, with `WHOLE_STAGE_CODEGEN_CONF` applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
)

from cardsieve.functions.once import evaluate_once

# Whole-stage codegen is required to read a filter in place instead of copying it for every row.
WHOLE_STAGE_CODEGEN_CONF = {"spark.sql.codegen.wholeStage": "true"}

_KEY_BITS = 4
_BLOCK_WORDS = 16


def build_bloom_filters(keys: DataFrame, *group_cols: str) -> DataFrame:
    """Build one Bloom filter per group as a `words` array, omitting trailing empty blocks."""
    word_index, mask = _word_index_and_mask()
    slots = (
        expr(f"bit_or(if(slot = {slot}, bits, 0L))") for slot in range(_BLOCK_WORDS)
    )

    def zero_fill_gap(block: Column, index: Column) -> Column:
        prev_number = coalesce(get("blocks", index - 1)["number"], lit(-1))
        zeros = array_repeat(
            expr("0L"), (block["number"] - prev_number - 1) * _BLOCK_WORDS
        )
        return concat(zeros, block["words"])

    return (
        keys.withColumns({"slot": word_index % _BLOCK_WORDS, "bits": mask})
        .groupBy(*group_cols, (word_index / _BLOCK_WORDS).cast("int").alias("number"))
        .agg(array(*slots).alias("words"))
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(struct("number", "words"))).alias("blocks"))
        .select(
            *group_cols,
            evaluate_once(flatten(transform("blocks", zero_fill_gap))).alias("words"),
        )
    )


def might_contain_key() -> Column:
    """Test whether the row's `key` is in its `words` filter. False positives are possible."""
    word_index, mask = _word_index_and_mask()
    return bitwise_not(get("words", word_index)).bitwiseAND(mask) == 0


def _word_index_and_mask() -> tuple[Column, Column]:
    word_index = shiftright(shiftrightunsigned("key", 32) * col("n_words"), 32).cast(
        "int"
    )
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(key, {6 * n}) & 63))" for n in range(_KEY_BITS)
    )
    return word_index, expr(" | ".join(bit_exprs))
