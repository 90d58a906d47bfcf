import random
from collections import defaultdict

import pyarrow as pa
import pytest

from cardsieve.llm import postings
from cardsieve.llm.decontamination import (
    build_index,
    measure_contamination,
    find_passages,
)
from cardsieve.runtime import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


def random_small_vocab_text(rng: random.Random, max_words: int) -> str:
    """Generate text from a tiny vocabulary so that every phrase has many partial matches."""
    words = rng.choices(
        ["a", "A", "b", "c", "dé", "DÉ", "7"], k=rng.randint(0, max_words)
    )
    return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)


def expected_hits(texts: list, items: list, window: int, slop: int) -> dict:
    pairs = (
        (doc_idx, item_idx)
        for doc_idx in range(len(texts))
        for item_idx in range(len(items))
    )
    hits = {
        (d, i): sorted(plain.find_matched_positions(texts[d], items[i], window, slop))
        for d, i in pairs
    }
    return {pair: positions for pair, positions in hits.items() if positions}


def covered_positions(passages) -> dict:
    hits = defaultdict(list)
    for doc_idx, item_idx, start, end in sorted(passages):
        hits[doc_idx, item_idx] += range(start, end)
    return hits


@pytest.mark.parametrize("at_once", [3, 10_000])
@pytest.mark.parametrize(("window", "slop"), [(1, 0), (4, 0), (5, 1), (6, 3)])
def test_segment_search_matches_full_scan(monkeypatch, window, slop, at_once):
    monkeypatch.setattr(postings, "_WINDOWS_AT_ONCE", at_once)
    monkeypatch.setattr(postings, "_CANDIDATES_AT_ONCE", 100 * at_once)
    rng = random.Random(window)
    texts = [random_small_vocab_text(rng, 60) for _ in range(40)] + EDGE_CASE_TEXTS
    items = [random_small_vocab_text(rng, 12) for _ in range(25)] + [
        None,
        "",
        "unknown a b c a b",
        "Café 日本語",
    ]
    batch = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    phrases = postings.Phrases.of(pa.array(range(len(items))), pa.array(items), window)
    results = postings.IndexSegment(postings.invert(batch)).search(phrases, slop)
    columns = ("slot", "item", "start", "end")
    passages = [
        row
        for chunk in results
        for row in zip(*(chunk[name].tolist() for name in columns))
    ]
    assert (
        covered_positions(passages) == expected_hits(texts, items, window, slop) != {}
    )


def test_searches_saved_multi_segment_index_in_blocks(spark, tmp_path):
    rng = random.Random(0)
    index_path = str(tmp_path / "index")
    texts = [random_small_vocab_text(rng, 80) for _ in range(60)]
    items = [random_small_vocab_text(rng, 14) for _ in range(20)]
    assert (
        build_index(
            make_documents_df(spark, enumerate(texts)), index_path, segment_bytes=900
        ).count()
        > 5
    )
    items_df = create_small_df(
        spark, list(enumerate(items)), "item_id bigint, text string"
    )
    passages_df = find_passages(
        spark.read.parquet(index_path), items_df, window=5, slop=1, block_bytes=250
    )
    passages = passages_df.select("doc_id", "item_id", "start", "end").collect()
    assert covered_positions(passages) == expected_hits(texts, items, 5, 1)


def test_handles_edge_case_documents_and_items(spark):
    excerpt = " ".join(
        max((text or "" for _, text in make_edge_case_documents()), key=len).split()[
            -14:
        ]
    )
    items = [("x", excerpt), ("y", "Said, TWICE"), ("y", "said twice"), ("z", "twice")]
    items += [(None, "one"), ("empty", "..."), ("null", None), ("id", "id")]
    expected = []
    for doc_id, text in make_edge_case_documents():
        hits = [
            (item_id, plain.find_matched_positions(text, item, 10, 0))
            for item_id, item in items
        ]
        n_hit = len(set().union(*(positions for _, positions in hits)))
        item_ids = sorted(
            {item_id for item_id, positions in hits if positions and item_id}
        )
        expected.append((doc_id, len(plain.tokenize_for_search(text)), n_hit, item_ids))
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents())
    )
    result_df = measure_contamination(
        docs_df, create_small_df(spark, items, "item_id string, text string")
    )
    assert_rows_equal(result_df.drop("spans"), expected)


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a"]), (["a"], []), ([None], ["?"])]
)
def test_handles_empty_documents_or_items(spark, texts, items):
    items_df = create_small_df(
        spark, list(enumerate(items)), "item_id bigint, text string"
    )
    result_df = measure_contamination(
        make_documents_df(spark, enumerate(texts)), items_df
    )
    assert [row.n_hit for row in result_df.collect()] == [0] * len(texts)
