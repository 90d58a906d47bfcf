"""Test the predefined queries against the sample tables."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest

from cardsieve.llm import queries
from cardsieve.llm.pii_patterns import KINDS
from cardsieve.runtime import materialize
from tests.comparing import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.llm import plain


@pytest.fixture(scope="module")
def running(spark, tiny_tables, small_tables, start_early):
    """Start each test's query. A test named `test_<query>` gets that query's output as `result`."""

    def run_query(test):
        tables = small_tables if "labels" in test.fixturenames else tiny_tables
        return materialize(
            getattr(queries, test.name.removeprefix("test_"))(spark, tables)
        )

    return start_early(run_query)


@pytest.fixture
def result(request, running):
    return running[request.node].result()


@pytest.fixture(scope="module")
def sample(tiny_tables):
    return connect_duckdb(tiny_tables, ("documents", "benchmark", "pages"))


@pytest.fixture(scope="module")
def docs(sample):
    return sample.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()


@pytest.fixture(scope="module")
def labels(small_tables):
    query = "SELECT doc_id, lang, toxic FROM documents LEFT JOIN labels USING (doc_id)"
    rows = connect_duckdb(small_tables, ("documents", "labels")).sql(query).fetchall()
    return {doc_id: doc_labels for doc_id, *doc_labels in rows}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pack_documents(result, docs):
    expected = [
        (
            doc_id,
            start,
            min(len(ids) - start, 1024),
            checksum(ids[start : start + 1024]),
            len(ids),
        )
        for doc_id, ids in ((doc_id, plain.token_ids(text)) for doc_id, text in docs)
        for start in range(0, len(ids), 1024)
    ]
    assert_rows_equal(result.drop("sequence_id", "offset"), expected)
    sizes = [size for _, size in result.groupBy("sequence_id").sum("length").collect()]
    assert max(sizes) == 1024 and np.mean(sizes) > 0.97 * 1024


def test_report_personal_data(result, docs):
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert len(rows_by_id) == len(docs)
    for doc_id, text in docs:
        pattern_spans, row = plain.find_pii_spans(text), rows_by_id[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in pattern_spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in pattern_spans) for kind in KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or any(map(str.isdigit, text))
    assert any(row.spans.count("card") > row.n_card for row in rows_by_id.values())


def test_deduplicate_lines(result, docs):
    assert_rows_equal(result, plain.remove_duplicate_lines(docs))


def test_filter_urls(result, sample):
    rule_matches_df = result.select("page_id", "host", "path", "rule")
    assert_matches_sql(rule_matches_df, sample, queries.URL_RULES_SQL)
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES}
    for row in result.collect():
        reputation_verdict = "block" if row.bad_share_bound > 0.5 else "allow"
        assert row.verdict == verdicts.get(row.rule, reputation_verdict)


def test_identify_languages(result, labels):
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id][0] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_classify_toxicity(result, labels):
    predictions_by_label = {None: [], 0: [], 1: []}
    for row in result.collect():
        predictions_by_label[labels[row.doc_id][1]].append(row.is_toxic)
    assert (
        np.mean(predictions_by_label[1]) > 0.8
        and np.mean(predictions_by_label[0]) < 0.01
    )
    assert 0.05 < np.mean(predictions_by_label[None]) < 0.15


def test_group_near_duplicates(result, docs):
    assert_rows_equal(result, plain.duplicate_groups(docs))


def test_store_token_ids(result, docs):
    token_lists = [plain.token_ids(text) for _, text in docs]
    offsets = accumulate(map(len, token_lists), initial=0)
    doc_ids = [doc_id for doc_id, _ in docs]
    assert_rows_equal(
        result,
        list(zip(doc_ids, offsets, map(len, token_lists), map(checksum, token_lists))),
    )


def test_find_contamination(result, sample):
    assert_matches_sql(result, sample, queries.FIND_CONTAMINATION_SQL)
    assert not result.filter("contaminated").isEmpty()
