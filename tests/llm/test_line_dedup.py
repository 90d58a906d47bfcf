import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_overlap, col, lit, xxhash64

from cardsieve.llm import (
    edit_distance,
    key_filters,
    line_dedup,
    line_screen,
    long_lines,
)
from cardsieve.llm.edit_distance import own_placements, probe_placements
from cardsieve.llm.line_dedup import LineRule, remove_repeated_lines
from cardsieve.runtime import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)

EDIT_LIMIT = long_lines.RelativeEditLimit(chars_per_edit=20, least=3)


def add_typos(rng: random.Random, text: str, n_edits: int, alphabet: str) -> str:
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_bounded_distance_is_exact_and_filters_have_no_false_negatives(spark, limit):
    rng, pairs = random.Random(limit), []
    for _ in range(1500):
        alphabet = rng.choice(["ab", "abcé日🙂 \r"])
        text = "".join(rng.choices(alphabet, k=rng.choice([0, 1, 3, 12, 12, 30, 70])))
        pairs.append((text, add_typos(rng, text, rng.randint(0, limit + 3), alphabet)))
    a, b = col("a"), col("b")
    index_keys, probe_keys = (
        array(
            *(
                placement.segment(text, F.length(text), limit).key
                for placement in placements(limit)
            )
        )
        for text, placements in ((a, own_placements), (b, probe_placements))
    )
    result_df = create_small_df(
        spark, [*pairs, (None, "")], "a string, b string"
    ).select(
        edit_distance.bounded_distance(a, b, limit),
        edit_distance.may_be_within(*map(edit_distance.bigram_parities, (a, b)), limit),
        arrays_overlap(index_keys, probe_keys),
    )
    *rows, null_row = result_df.collect()
    assert null_row[0] is None
    for pair, (distance, passes_bigram_filter, shares_segment) in zip(pairs, rows):
        assert distance == min(plain.edit_distance(*pair), limit + 1), pair
        assert plain.within_edit_distance(*pair, limit) == (distance <= limit), pair
        if distance <= limit:
            assert passes_bigram_filter and (
                shares_segment or min(map(len, pair)) <= 2 * limit
            ), pair


@pytest.mark.parametrize("rule", [LineRule(), LineRule(max_edits=3, min_chars=8)])
def test_line_dedup_matches_brute_force(spark, rule):
    rng = random.Random(rule.max_edits)
    base_lines = [
        " ".join(random_words(rng, rng.randint(1, 12), "abcé🙂")) for _ in range(70)
    ] + ["", " "]

    def random_line() -> str:
        return add_typos(
            rng, rng.choice(base_lines), rng.choice([0, 0, 1, 2, 3, 4, 9]), "ab é"
        )

    long_line = " ".join(random_words(rng, 20_000))
    texts = [
        "\n".join(random_line() for _ in range(rng.randint(1, 8))) for _ in range(150)
    ]
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, long_line, f"!{long_line[:-1]}"], -20)
    )
    expected = plain.remove_duplicate_lines(rows, rule.max_edits, rule.min_chars)
    assert sum(row[3] for row in expected) > 50 and sum(row[4] for row in expected) > 50
    assert_rows_equal(
        remove_repeated_lines(make_documents_df(spark, rows), rule), expected
    )


def test_removes_long_lines_with_one_word_or_up_to_five_percent_changed(spark):
    # The lines and edits are synthetic.
    rng = random.Random(6)
    words = random_words(rng, 158)
    line = " ".join(random_words(rng, 400))[:1900]

    def with_insertions(n: int, char: str) -> str:
        return (
            "".join(line[18 * k : 18 * k + 18] + char for k in range(n))
            + line[18 * n :]
        )

    texts = [" ".join([*words[:80], word, *words[80:]]) for word in ("that", "ornt")]
    texts += [line, with_insertions(100, "x"), with_insertions(101, "y")]
    deduped_df = remove_repeated_lines(make_documents_df(spark, enumerate(texts)))
    assert_rows_equal(
        deduped_df.select("doc_id", "n_near_copies"), list(enumerate([0, 1, 0, 1, 0]))
    )


@pytest.mark.parametrize(
    ("common_lines", "chars_per_edit"), [(64, 20), (2, 20), (8, 7)]
)
def test_long_line_join_is_exact_with_or_without_spaces(
    spark, monkeypatch, common_lines, chars_per_edit
):
    monkeypatch.setattr(long_lines, "_COMMON_LINES", common_lines)
    monkeypatch.setattr(long_lines, "_SHARE_LINES", 5)
    # The lines and edits are synthetic.
    rng = random.Random(common_lines)
    lines = ["x" * 200, "x" * 210, "x" * 222, " " * 90, " " * 91]
    template = " ".join(random_words(rng, 14))
    for _ in range(250):
        separators = rng.choice([[" "], [" "], [" ", ""], [""]])
        line = "".join(
            word + rng.choice(separators)
            for word in random_words(rng, 200, "abcdéè日🙂\r")
        )
        line = (rng.choice(["", "", template]) + line)[
            : rng.choice([57, 59, 60, 76, 95, 135, 700])
        ]
        limit = len(line) // chars_per_edit
        lines += [
            line,
            add_typos(rng, line, rng.randint(limit, limit * 3 // 2 + 1), "é "),
        ]
        lines.append(line + " " * rng.randint(limit, limit + 2))
    rng.shuffle(lines)
    rows = list(enumerate(lines))
    rule = LineRule(chars_per_edit=chars_per_edit)
    expected = plain.remove_duplicate_lines(rows, chars_per_edit=chars_per_edit)
    assert sum(row[4] for row in expected) > 100
    assert_rows_equal(
        remove_repeated_lines(make_documents_df(spark, rows), rule), expected
    )


def test_prefilter_passes_only_candidate_lines_to_word_join(spark, monkeypatch):
    monkeypatch.setattr(line_screen, "_CELL_SEGMENTS", 50)
    monkeypatch.setattr(line_screen, "_SHARE_SEGMENTS", 1000)
    # The lines and edits are synthetic.
    rng, paired_lines, unique_lines, joined_lines = random.Random(7), [], [], set()
    for length in [57, 60, 76, 95, 133, 304] * 40:
        line, unique_line = (
            "".join(rng.choices("abcdefgé日🙂 ", k=length)) for _ in range(2)
        )
        # Worst case: one insertion per segment leaves the fewest intact and shifts them furthest.
        edited_chars = list(line)
        step = rng.choice([0, 15, 16, 17])
        for i in range(length // 19):
            edited_chars.insert(5 + i * step, "x")
        direction = rng.choice([1, -1])
        paired_lines += rng.sample(
            [line[::direction], "".join(edited_chars)[::direction]], 2
        )
        unique_lines.append(unique_line)

    def spy_near_copies(lines, *args, original=long_lines.near_copies):
        joined_lines.update(row.line for row in lines.collect())
        return original(lines, *args)

    monkeypatch.setattr(long_lines, "near_copies", spy_near_copies)
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, enumerate(paired_lines + unique_lines))
    )
    duplicate_ids_df = deduped_df.filter("n_near_copies = 1").select("doc_id")
    assert_rows_equal(
        duplicate_ids_df, [(doc_id,) for doc_id in range(1, len(paired_lines), 2)]
    )
    assert joined_lines == set(paired_lines)


def test_prefilter_band_scan_count_is_independent_of_filter_load(spark, monkeypatch):
    # The lines and edits are synthetic.
    rng, scan_counts = random.Random(8), []
    texts = ["".join(rng.choices("abcdefgé日🙂 ", k=100)) for _ in range(60)]
    rows = [(n, line, len(line)) for n, line in enumerate([*texts, f"é{texts[0]}"])]
    lines_df = create_small_df(spark, rows, "place int, line string, length int")

    def spy_materialize(df, original=line_screen.materialize):
        scan_counts.append(
            df._jdf.queryExecution().optimizedPlan().toString().count("Generate")
        )
        return original(df)

    monkeypatch.setattr(line_screen, "materialize", spy_materialize)
    for n_segments in (1000, 100):
        monkeypatch.setattr(line_screen, "_SHARE_SEGMENTS", n_segments)
        assert_rows_equal(
            line_screen.find_candidate_lines(lines_df, lines_df, EDIT_LIMIT),
            [(0,), (60,)],
        )
    assert scan_counts[0] == scan_counts[1]


def test_edit_distance_upper_bound_confirms_near_duplicates_without_false_positives(
    spark,
):
    # The lines and edits are synthetic.
    rng, pairs = random.Random(9), []
    for alphabet in ["ab", "aaaaaaab", "abcdé日🙂 "] * 30:
        text = "".join(rng.choices(alphabet, k=rng.choice([1, 41, 130])))
        pairs.append((text, add_typos(rng, text, rng.randint(0, 14), alphabet)))
    line = " ".join(random_words(rng, 900))
    edited = f"!{line[:999]}{line[1001:]}!"
    pairs_df = create_small_df(spark, [*pairs, (line, edited)], "a string, b string")
    upper_bound = long_lines._edit_distance_upper_bound(col("a"), col("b"), lit(6))
    *bounds, long_line_bound = (
        row[0] for row in pairs_df.select(upper_bound).collect()
    )
    assert long_line_bound == 4
    assert all(
        n >= min(plain.edit_distance(*pair), 7) for n, pair in zip(bounds, pairs)
    )


def test_line_pairs_sharing_hot_keys_are_compared_at_most_once(spark, monkeypatch):
    monkeypatch.setattr(long_lines, "_COMMON_LINES", 2)
    # The lines are synthetic.
    rng, compared_pairs = random.Random(10), []
    template = " ".join(random_words(rng, 100))[:300]
    rows = [
        (n, template + "".join(rng.choices("0123456789", k=30)), 330) for n in range(6)
    ]

    def spy_verified(pairs, *args, original=long_lines._verified):
        compared_pairs.extend(pairs.collect())
        return original(pairs, *args)

    monkeypatch.setattr(long_lines, "_verified", spy_verified)
    lines_df = create_small_df(spark, rows, "place int, line string, length int")
    assert long_lines.near_copies(lines_df, EDIT_LIMIT).collect() == []
    assert len(compared_pairs) == len(set(compared_pairs)) > 0


def test_shared_passage_does_not_repeat_candidate_pairs_per_segment(spark, monkeypatch):
    # The lines and edits are synthetic.
    rng, candidate_counts = random.Random(11), []
    passage = " ".join(random_words(rng, 200))[:500]
    texts = [passage + "".join(rng.choices("0123456789", k=80)) for _ in range(90)]
    texts += [passage + add_typos(rng, text[500:], 20, "xy") for text in texts[:10]]

    def spy_candidate_pairs(*args, original=long_lines._meetings):
        candidate_counts.append(original(*args).count())
        return original(*args)

    monkeypatch.setattr(long_lines, "_meetings", spy_candidate_pairs)
    rows = [(n, line, len(line)) for n, line in enumerate(texts)]
    lines_df = create_small_df(spark, rows, "place int, line string, length int")
    assert_rows_equal(
        long_lines.near_copies(lines_df, EDIT_LIMIT), [(n,) for n in range(90, 100)]
    )
    assert sum(candidate_counts) < len(texts) ** 2


def test_edit_distance_check_skips_common_prefix_and_suffix(spark):
    # The lines and edits are synthetic.
    rng, pairs = random.Random(12), []
    for alphabet in ["ab", "aaaaaaab", "abcdé日🙂 "] * 100:
        text = "".join(rng.choices(alphabet, k=rng.choice([0, 1, 8, 41, 130])))
        pairs.append((text, add_typos(rng, text, rng.randint(0, 9), alphabet)))
    expected = [plain.edit_distance(*pair) <= 3 for pair in pairs]
    # Comparing this pair without trimming the common prefix and suffix would take minutes.
    affix = " ".join(random_words(rng, 100_000))
    pairs.append((f"{affix}1234{affix}", f"{affix}5678{affix}"))
    is_within_limit = long_lines._is_within_edit_distance(col("a"), col("b"), lit(3))
    rows = (
        create_small_df(spark, pairs, "a string, b string")
        .select(is_within_limit)
        .collect()
    )
    assert [row[0] for row in rows] == [*expected, False]


@pytest.mark.parametrize("n_words", [100, 100_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, n_words):
    keys_df = spark.range(5000).withColumns(
        {"key": xxhash64("id"), "n_words": lit(n_words)}
    )
    filters_df = key_filters.build_bloom_filters(keys_df.filter("id < 300"))
    matched_ids = {
        row.id
        for row in keys_df.join(
            filters_df, key_filters.might_contain_key(), "semi"
        ).collect()
    }
    assert matched_ids >= set(range(300)) and len(matched_ids) < 350


def test_templated_line_join_is_exact_without_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_SHARE_LINES", 24)
    rng = random.Random(3)
    visitor_ids = (rng.randrange(10 ** rng.choice([3, 9])) for _ in range(700))
    lines = [f"Welcome to our site, dear visitor number {k}" for k in visitor_ids]
    # Each of these is a variant of a single line, edited only in that line's unique suffix.
    lines += [line[:-9] + add_typos(rng, line[-9:], 2, "0123") for line in lines[:200]]
    rows = list(enumerate(lines))
    assert_rows_equal(
        remove_repeated_lines(make_documents_df(spark, rows)),
        plain.remove_duplicate_lines(rows),
    )


def test_joins_whole_lines_when_differing_part_is_too_short_to_segment(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_SHARE_LINES", 2)
    rng = random.Random(4)
    rows = [
        (n, "".join(rng.choices("abcdefgh", k=rng.randint(3, 4)))) for n in range(250)
    ]
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, rows), LineRule(max_edits=1, min_chars=3)
    )
    assert_rows_equal(
        deduped_df, plain.remove_duplicate_lines(rows, max_edits=1, min_chars=3)
    )


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_shuffle_joins_deduplicate_line_present_in_every_document(spark):
    rng = random.Random(5)
    footer = "Subscribe to our newsletter today."
    rows = [
        (
            n,
            "\n".join(
                [
                    " ".join(random_words(rng, 8)),
                    footer,
                    add_typos(rng, footer, n % 6, "xyz"),
                ]
            ),
        )
        for n in range(150)
    ]
    assert_rows_equal(
        remove_repeated_lines(make_documents_df(spark, rows)),
        plain.remove_duplicate_lines(rows),
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (1, "a\nb\na"),
        (1, "a\nb\na"),
        (2, "b\nc"),
        (2, "d\ne"),
        (None, "a"),
        (3, None),
    ]
    deduped_df = remove_repeated_lines(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert set(deduped_df.columns) == {
        "doc_id",
        "text",
        "n_near_copies",
        *CONFLICTING_COLUMNS,
    }
    assert_rows_equal(
        deduped_df.filter("version = 'clash'").select(
            "doc_id", "text", "n_lines", "n_copies"
        ),
        [(1, "a\nb", 3, 1)] * 2
        + [(2, "c", 2, 1), (2, "d\ne", 2, 0), (None, "a", 1, 0), (3, None, 0, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_rejects_min_chars_too_small_to_segment():
    with pytest.raises(ValueError, match="min_chars"):
        LineRule(max_edits=5, min_chars=10)
