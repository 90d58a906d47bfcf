"""Tests for URL filtering. All URLs and pages are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cardsieve.llm.queries import URL_RULES
from cardsieve.llm.url_filter import beta_lower_bound, classify_urls, looks_like_spam
from cardsieve.runtime import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


def make_pages_df(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return create_small_df(
        spark, rows_with_ids, "page_id bigint, url string, bad boolean"
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/x?/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "ftp://example.com/de/a://b": (
            "example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.net?/": ("example.net", "", None, "allow"),
        "http://planet/\n": ("planet", "/\n", None, "allow"),
        "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://É.net:80/": ("É.net:80", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_pages_df(spark, [(url, None) for url in cases])
    duplicated_df = pages_df.union(pages_df.withColumn("page_id", lit(None)))
    classified_df = classify_urls(
        with_conflicting_columns(duplicated_df), col("bad"), URL_RULES
    )
    assert_rows_equal(
        classified_df.select("host", "path", "rule", "verdict"), 2 * [*cases.values()]
    )


def test_host_verdict_follows_domain_prior_until_outweighed_by_host_labels(spark):
    counts = {f"h{h}.good{d}.com": (1 + h, 20) for d in range(40) for h in range(4)}
    counts |= {f"h{h}.farm.co.uk": (19, 20) for h in range(6)}
    cases = {
        "unlucky.good0.com": (2, 2, "allow"),
        "hacked.good1.com": (58, 60, "block"),
        "user@hacked.good1.com.:8080": (0, 0, "block"),
        "new.farm.co.uk": (2, 2, "block"),
        "honest.farm.co.uk": (0, 12, "allow"),
        "neighbour.co.uk": (0, 0, "allow"),
        "10.0.0.1": (0, 3, "allow"),
    }
    counts |= {
        host: (n_bad, n_labeled) for host, (n_bad, n_labeled, _) in cases.items()
    }
    rows = [
        (f"https://{host}/{page}", page < n_bad if page < n_labeled else None)
        for host, (n_bad, n_labeled) in counts.items()
        for page in range(n_labeled + 1)
    ]
    rows_by_host = {
        row.host: row
        for row in classify_urls(make_pages_df(spark, rows), col("bad")).collect()
    }
    for host, (_, _, verdict) in cases.items():
        assert rows_by_host[host].verdict == verdict, host
    assert (
        rows_by_host["unlucky.good0.com"].bad_share
        < 0.5
        < rows_by_host["new.farm.co.uk"].bad_share
        < 1
    )
    assert all(
        0 <= row.bad_share_bound <= row.bad_share <= 1 for row in rows_by_host.values()
    )


def test_beta_lower_bound_approximates_empirical_quantile(spark):
    shapes = [
        (a, b) for a in (0.5, 1.0, 3.0, 40.0, 1e6) for b in (0.5, 1.0, 7.0, 300.0)
    ]
    lower_bound = beta_lower_bound(col("a"), col("b"), 0.95)
    actual = (
        create_small_df(spark, shapes, "a double, b double")
        .select(lower_bound)
        .collect()
    )
    rng = np.random.default_rng(0)
    expected = [np.quantile(rng.beta(*shape, 100_000), 0.05) for shape in shapes]
    assert [value for (value,) in actual] == pytest.approx(expected, abs=0.02)


def test_spam_heuristic_uses_url_and_visible_text(spark):
    cases = [
        (
            "http://a.example/",
            "<p>Plain words, señor.</p><script>{[(#)]};;;;;;;;</script>",
            False,
        ),
        ("http://alphabets.example/", "<!-- $$$$$$$$$$$$ --><b>fine</b>", False),
        ("http://a.example/", "<p>buy$$$ now!!! ###</p>", True),
        ("http://Casino-777.example/", None, True),
        ("http://a.example/", "<br> ", None),
        (None, None, None),
    ]
    pages_df = create_small_df(
        spark, cases, "url string, html string, expected boolean"
    )
    assert_rows_equal(
        pages_df.withColumn("expected", looks_like_spam(col("url"), col("html"))), cases
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(make_pages_df(spark, []), col("bad"), URL_RULES).collect() == []
    )
