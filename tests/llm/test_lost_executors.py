"""Test that results are unchanged when stages are recomputed, as happens after executor loss."""

import random

import pytest

from cardsieve.llm.line_dedup import remove_repeated_lines
from cardsieve.llm.near_duplicates import drop_near_duplicates
from cardsieve.llm.packing import pack_sequences
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_documents_df, replace_random_words, random_words
from tests.test_lost_executors import simulate_shuffle_loss


@pytest.mark.parametrize(
    "operator", [pack_sequences, remove_repeated_lines, drop_near_duplicates]
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, operator):
    rng = random.Random(0)
    originals = [random_words(rng, 80) for _ in range(20)]
    texts = (
        " ".join(replace_random_words(rng, words, n_edits))
        for words in originals
        for n_edits in (0, 0, 1)
    )
    result_df = operator(make_documents_df(spark, enumerate(texts)))
    expected = result_df.collect()
    simulate_shuffle_loss(spark)
    assert_rows_equal(result_df, expected)
