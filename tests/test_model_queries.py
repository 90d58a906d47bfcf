"""Test the model queries on the sample tables for exact row counts and holdout accuracy."""

import bisect
import inspect
import math
from statistics import fmean

import pytest
from pyspark.ml.classification import GBTClassifier

from cardsieve.learning.model import FraudModel
from cardsieve.queries import cleaning, loading
from cardsieve.queries import sql_parts as sql
from cardsieve.queries.catalog import all_queries
from cardsieve.sources.store import Store
from tests.comparing import assert_rows_equal, connect_duckdb


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def running(spark, small_tables, start_early, outputs):
    """Run the query each `test_<query>` receives as `result`, asserting every fit has 100 trees."""

    def run_query(test_item) -> list:
        query = all_queries()[test_item.name.removeprefix("test_")]
        has_out_dir = "out_dir" in inspect.signature(query).parameters
        return query(
            spark, small_tables, *[str(outputs / test_item.name)] * has_out_dir
        ).collect()

    def fit_and_check_tree_count(estimator, df, original_fit=GBTClassifier.fit):
        model = original_fit(estimator, df)
        assert model.getNumTrees == 100
        return model

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(GBTClassifier, "fit", fit_and_check_tree_count)
        yield start_early(run_query)


@pytest.fixture
def saved(spark, request, outputs):
    """Return a function that opens a named store written by the test's query."""
    return lambda name: Store(spark, str(outputs / request.node.name / name))


@pytest.fixture
def result(request, running):
    return running[request.node].result()


@pytest.fixture(scope="module")
def ask(small_tables):
    """Return a DuckDB query runner with the views `model_rows` and `scorable` (valid feed rows)."""
    connection = connect_duckdb(small_tables)
    connection.sql(f"""
        CREATE VIEW model_rows AS WITH {sql.CLEANING_CTES}
        FROM clean WHERE is_fraud IS NOT NULL AND {sql.valid_dates_sql(*sql.DATE_COLUMNS)};
        CREATE VIEW scorable AS
        SELECT DISTINCT * FROM txn_feed WHERE {sql.valid_dates_sql(*sql.DATETIME_FORMATS)}
    """)
    return lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def labels(ask):
    return dict(ask("SELECT txn_id, is_fraud FROM model_rows"))


def sizes(n_rows: int) -> tuple[int, int]:
    n_test = -(-3 * n_rows // 10)
    return n_rows - n_test, n_test


def compute_roc_auc(labels_and_scores: list[tuple]) -> float:
    negative_scores = sorted(score for label, score in labels_and_scores if not label)
    doubled_ranks = [
        bisect.bisect_left(negative_scores, score)
        + bisect.bisect_right(negative_scores, score)
        for label, score in labels_and_scores
        if label
    ]
    assert len(doubled_ranks) >= 50
    return sum(doubled_ranks) / (2 * len(doubled_ranks) * len(negative_scores))


def assert_consistent_report(report, n_labelled: int) -> None:
    assert (report.n_train, report.n_test) == sizes(n_labelled)
    assert report.tn + report.fp + report.fn + report.tp == report.n_test
    recall = report.tp / (report.tp + report.fn)
    specificity = report.tn / (report.tn + report.fp)
    assert report.roc_auc == pytest.approx((recall + specificity) / 2)
    assert report.roc_auc >= 0.75


def test_train_and_evaluate(result, labels):
    (report,) = result
    assert_consistent_report(report, len(labels))


def test_archives_to_model_report(result, spark, small_tables):
    connection = connect_duckdb(small_tables, [])
    connection.register(
        "card_txns", loading.load_transactions(spark, small_tables).toArrow()
    )
    has_valid_dates = sql.valid_dates_sql(*sql.DATE_COLUMNS)
    *stage_counts, n_labelled = connection.sql(f"""
        WITH {sql.CLEANING_CTES}
        SELECT (SELECT count(*) FROM card_txns), count(*), count(*) FILTER ({has_valid_dates}),
               count(is_fraud) FILTER ({has_valid_dates})
        FROM clean
    """).fetchall()[0]
    (report,) = result
    assert [report.n_loaded, report.n_clean, report.n_featured] == stage_counts
    assert_consistent_report(report, n_labelled)


def test_predict_holdout(result, labels):
    assert {row.txn_id: row.label for row in result} == labels and len(result) == len(
        labels
    )
    test_rows = [row for row in result if row.is_test]
    assert len(test_rows) == sizes(len(labels))[1]
    assert all(row[-2:] == (None, None) for row in result if not row.is_test)
    assert all(row.prediction == (row.fraud_probability > 0.5) for row in test_rows)
    assert (
        compute_roc_auc([(row.label, row.fraud_probability) for row in test_rows])
        >= 0.8
    )


def test_tune_classifier(result, labels):
    assert [row[:3] for row in result] == [
        (d, r, len(labels)) for d in (3, 6) for r in (10, 30)
    ]
    (best,) = (row for row in result if row.is_best)
    assert best.mean_pr_auc == max(row.mean_pr_auc for row in result)
    assert best.mean_roc_auc >= 0.8


def test_feature_importance(result):
    assert [row.importance_rank for row in result] == list(range(1, len(result) + 1))
    assert result == sorted(result, key=lambda row: (-row.importance, row.feature))
    importances = {row.feature: row.importance for row in result}
    calendar_importances = [row.importance for row in result if row.is_calendar]
    assert (
        sum(importances.values()) == pytest.approx(1)
        and importances["currency_code_1"] == 0
    )
    assert (
        len(calendar_importances) == 12
        and max(calendar_importances) < importances["transaction_amount"]
    )


def test_out_of_time_validation(result, ask):
    rows = ask(
        "SELECT ts, is_fraud FROM model_rows WHERE ts IS NOT NULL ORDER BY ts, txn_id"
    )
    n_train, n_test = sizes(len(rows))
    fraud_labels = [is_fraud for _, is_fraud in rows]
    (report,) = result
    assert report[:4] == (
        n_train,
        n_test,
        sum(fraud_labels[:n_train]),
        sum(fraud_labels[n_train:]),
    )
    assert report.test_from == rows[n_train][0] and report.roc_auc >= 0.8


def test_compare_calendar_encodings(result, labels):
    assert dict(row[:2] for row in result) == {
        "none": 0,
        "plain": 3,
        "cyclical": 6,
        "all": 12,
    }
    assert all(row[2:4] == sizes(len(labels)) and row.roc_auc >= 0.8 for row in result)


def test_train_with_embeddings(result, labels):
    assert sorted(row.variant for row in result) == ["baseline", "embedded"]
    assert all(row[1:3] == sizes(len(labels)) and row.roc_auc >= 0.8 for row in result)


def test_retrain_after_merge(result, labels, ask):
    merged_sql = f"""
        FROM ({cleaning.MERGE_FEED_INTO_CLEAN_SQL})
        WHERE is_fraud IS NOT NULL AND {sql.valid_dates_sql(*sql.DATE_COLUMNS)}"""
    new_rows = ask(f"""
        SELECT is_fraud FROM ({merged_sql}) ANTI JOIN card_txns USING (txn_id)
        JOIN (SELECT DISTINCT txn_id, received_at FROM txn_feed) USING (txn_id)
        ORDER BY received_at, txn_id""")
    n_test = sizes(len(new_rows))[1]
    test_counts = (n_test, new_rows[-n_test:].count((True,)))
    assert {row.model: row[1:4] for row in result} == {
        "stored": (len(labels), *test_counts),
        "retrained": (len(ask(merged_sql)) - n_test, *test_counts),
    }
    assert all(row.roc_auc >= 0.8 for row in result)


def assert_malformed_rows_are_quarantined(store, ask) -> None:
    malformed = ask(
        "SELECT DISTINCT txn_id FROM txn_feed ANTI JOIN scorable USING (txn_id)"
    )
    assert malformed
    assert_rows_equal(
        store.read("quarantine").filter("reason LIKE 'malformed %'").select("txn_id"),
        malformed,
    )


def assert_scores_the_feed(result, ask) -> None:
    labels = dict(ask("SELECT txn_id, is_fraud FROM scorable"))
    assert sorted(row.txn_id for row in result) == sorted(labels)
    labels_and_scores = [(labels[row.txn_id], row.fraud_probability) for row in result]
    assert (
        compute_roc_auc([pair for pair in labels_and_scores if pair[0] is not None])
        >= 0.8
    )


def test_flag_incoming_accounts(result, ask, saved):
    assert_malformed_rows_are_quarantined(saved("scored"), ask)
    accounts = ask("""
        SELECT account_number, count(*), bool_or(is_fraud)
        FROM scorable WHERE account_number IS NOT NULL GROUP BY ALL ORDER BY ALL""")
    result.sort()
    assert [row[:2] for row in result] == [account[:2] for account in accounts]
    for row in result:
        assert row.is_flagged == (row.n_flagged > 0) == (row.max_probability > 0.5)
    labels_and_scores = [
        (account[2], row.max_probability) for account, row in zip(accounts, result)
    ]
    assert compute_roc_auc(labels_and_scores) >= 0.8


def test_stream_score_transactions(result, ask, saved):
    assert_scores_the_feed(result, ask)
    assert_malformed_rows_are_quarantined(saved("scored"), ask)
    assert all(row.prediction == (row.fraud_probability > 0.5) for row in result)


def test_score_with_embeddings(result, ask, saved):
    assert_scores_the_feed(result, ask)
    assert_malformed_rows_are_quarantined(saved("scored"), ask)
    model = FraudModel.load(saved("model"))
    vectors = {row[:2]: row.vector for row in model.vectors.collect()}
    for name, column in (
        ("merchant", "merchant_name"),
        ("category", "merchant_category_code"),
    ):
        vocabulary = {value for (value,) in ask(f"SELECT {column} FROM model_rows")} - {
            None
        }
        values = dict(ask(f"SELECT txn_id, {column} FROM scorable"))
        for row in result:
            assert row[f"{name}_seen"] == (values[row.txn_id] in vocabulary)
            assert row[f"{name}_vector"] == vectors.get(
                (name, values[row.txn_id]), [0.0] * 8
            )
    assert model.classifier.trees.featureImportances.toArray()[-16:].sum() > 0.01


def test_explain_fraud_scores(result, ask, saved):
    assert_scores_the_feed(result, ask)
    assert_malformed_rows_are_quarantined(saved("scored"), ask)
    names = saved("scored").latest().notes["feature_names"]
    cvv_matches = dict(
        ask("SELECT txn_id, coalesce(entered_cvv = card_cvv, false) FROM scorable")
    )
    cvv_contribs = {False: [], True: []}
    for row in result:
        log_odds = row.base_log_odds + sum(row.contributions)
        contribs = dict(zip(names, row.contributions))
        assert row.fraud_probability == pytest.approx(
            1 / (1 + math.exp(-log_odds)), abs=1e-9
        )
        assert row.top_feature == (
            max(contribs, key=contribs.get) if max(contribs.values()) > 0 else None
        )
        assert (
            contribs["currency_code_1"] == 0
            and row.base_log_odds == result[0].base_log_odds
        )
        cvv_contribs[cvv_matches[row.txn_id]].append(contribs["entered_cvv_match"])
    assert names == sorted(names) and fmean(cvv_contribs[False]) > fmean(
        cvv_contribs[True]
    )


def test_evaluate_holdout_scores(result, labels, saved):
    assert_rows_equal(
        saved("model").read("holdout_scores"), [(r[0], r[1], r[3]) for r in result]
    )
    scores = sorted(row.fraud_probability for row in result)
    fraud_scores = sorted(row.fraud_probability for row in result if row.label)
    n_test = sizes(len(labels))[1]
    n_fraud = len(fraud_scores)
    best_threshold = max((row.f1, row.fraud_probability) for row in result)[1]
    for row in result:
        n = n_test - bisect.bisect_left(scores, row.fraud_probability)
        tp = n_fraud - bisect.bisect_left(fraud_scores, row.fraud_probability)
        expected = (
            n,
            tp,
            tp / n,
            tp / n_fraud,
            (n - tp) / (n_test - n_fraud),
            2 * tp / (n + n_fraud),
        )
        assert row[1:3] == (labels[row.txn_id], n_test) and row[4:10] == pytest.approx(
            expected
        )
        assert row.is_best == (row.fraud_probability == best_threshold)
    auc = compute_roc_auc([(row.label, row.fraud_probability) for row in result])
    assert (
        saved("holdout").read("areas").first().roc_auc == pytest.approx(auc)
        and auc >= 0.8
    )


def test_feature_correlations(result, ask):
    correlations = {row[:2]: row[2:] for row in result}
    for column in ("open_balance", "transaction_amount"):
        statement = f"SELECT count(*), corr(is_fraud::INT, {column}) FROM model_rows WHERE isfinite({column})"
        assert correlations["label", column] == pytest.approx(
            ask(statement)[0], abs=1e-9
        )
    assert correlations["tdom_norm", "txn_day_of_month"][1] == 1
    assert correlations["currency_code_1", "label"][1] is None


def test_embed_high_cardinality(result, ask):
    for column in ("merchant_name", "merchant_category_code", "terminal_kind"):
        counts = ask(
            f"""
            WITH {sql.CLEANING_CTES} SELECT {column}, count(*) FROM clean
            WHERE {column} IS NOT NULL AND {sql.valid_dates_sql(*sql.DATE_COLUMNS)} GROUP BY ALL"""
        )
        embeddings = [row for row in result if row.column_name == column]
        assert_rows_equal([row[1:3] for row in embeddings], counts)
        assert all(
            len(row.vector) == 8 and all(map(math.isfinite, row.vector))
            for row in embeddings
        )
        assert len({tuple(row.vector) for row in embeddings}) > 0.95 * len(embeddings)
