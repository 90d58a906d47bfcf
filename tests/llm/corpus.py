"""Test data builders for documents. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsieve.runtime import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "ONE  two\tThree",
    "?!... 123",
    "naïve CAFÉ 日本語 🙂🙂 e\u0301 \u00a0 \u2003x",
    "nul\0byte <|endoftext|> it's",
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row line line_number line_numbers version key keys length n_lines n_copies lot weight digest "
    "signature label block hood group ids start segment slot spans n_words item_id kept component "
    "fingerprint score lang_pred is_toxic p_toxic host path rule verdict site mark first count a.b "
    "copy id_hash"
).split()


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefgh"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with `n_edits` randomly chosen words replaced."""
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_words(rng, 1, "stuvwxyz")[0]
    return words


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, list(rows), "doc_id bigint, text string").repartition(
        3
    )


def make_edge_case_documents() -> list[tuple]:
    """Build rows with edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    long_text = " ".join(random_words(random.Random(0), 60_000))
    rows = [
        (-5 + 3 * index, text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    return [*rows, *[(900, "said twice")] * 2, (901, "b"), (901, "a"), (None, "no id")]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
