import random
from collections import Counter, defaultdict

import pytest

from cardsieve.functions.values import MISSING_TOKENS
from cardsieve.queries import loading, streams
from cardsieve.runtime import create_small_df
from cardsieve.sources import json_lines
from cardsieve.sources.records import get_valid_records, get_rejected_records
from tests import plain_readers as plain
from tests.comparing import assert_rows_equal, connect_duckdb

TYPES = {"n": "bigint", "x": "double", "s": "string", "b": "boolean"}

# Synthetic test lines, many of them deliberately malformed.
EDGE_CASE_LINES = [
    "{}",
    ' \t{"n": "007", "x": "-1.5E3", "b": "TRUE", "s": " padded "} \r',
    '{"n": 3000.0, "x": 1, "s": 1.50, "b": false}',
    '{"n": 3000.00}',
    '{"n": 1e3}',
    '{"n": 007}',
    '{"n": "+5", "x": ".5"}',
    '{"n": " 5"}',
    '{"n": "5\\n"}',
    '{"n": "٥"}',
    '{"n": 9223372036854775807, "s": 123456789012345678901234567890}',
    '{"n": 9223372036854775808}',
    '{"n": -9223372036854775808, "x": "5."}',
    '{"x": 1e999}',
    '{"x": NaN}',
    '{"x": "NaN", "s": "NA", "b": "", "n": null}',
    '{"x": "Infinity"}',
    '{"x": "1d"}',
    '{"b": "yes"}',
    '{"b": 1}',
    '{"s": true}',
    '{"s": "[1]"}',
    '{"s": "{\\"a\\": 1}"}',
    '{"s": [1]}',
    '{"s": {}}',
    '{"s": "=$1 \\\\ \\u00e9 \\ud83d\\ude42 \\t"}',
    '{"\\u006e": 4, "S": "other case"}',
    '{"n": "bad", "n": 2}',
    '{"n": 2, "n": null, "s": [], "s": "last"}',
    '{"other": {"n": 1, "list": [1, 2.5, {"s": "x"}]}}',
    '{"end": true, "items": 1, "error": "", "": 0}',
    '{"n": 1} trailing',
    '{"n": 1}{"n": 2}',
    '{"n": 1},{"end":true}]}',
    '{"s": "\\u005b1]", "[": "{", "=": "="}',
    '{"n": 1}]}',
    '{"n": 1,}',
    "{'n': 1}",
    "{n: 1}",
    "{1: 2}",
    '{"s": "raw\ttab"}',
    '{"s": "cut off',
    '{"other": [1,,2]}',
    '{"n": 1} // comment',
    '[{"n": 1}]',
    "null",
    "12",
    '"text"',
    "",
    " \t\r",
    "\x0c",
]


def make_mutated_lines(count: int) -> list[str]:
    rng = random.Random(3)
    tokens = [
        *'{}[]",:\\ .-+e0129ntf=$',
        '"n"',
        '"s":',
        '"end"',
        "true",
        "null",
        "}]}",
        ",{",
    ]
    lines = []
    for line in rng.choices(
        [line for line in EDGE_CASE_LINES if "\\ud83d" not in line], k=count
    ):
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(line))
            line = (
                line[:offset]
                + rng.choice(["", *tokens])
                + line[offset + rng.randint(0, 1) :]
            )
        lines.append(line)
    return lines


def make_lines_df(spark, lines):
    return create_small_df(spark, list(enumerate(lines)), "place int, raw_text string")


def test_parsing_matches_stdlib_json_on_edge_case_and_mutated_lines(spark):
    lines = EDGE_CASE_LINES + make_mutated_lines(20_000)
    parsed_df = json_lines.parse_json_lines(make_lines_df(spark, lines), TYPES)
    expected = [
        (index, *row)
        for index, line in enumerate(lines)
        for row in plain.cast_valid_records([plain.json_object(line)], TYPES)
    ]
    assert len(expected) > 1000
    assert_rows_equal(get_valid_records(parsed_df), expected)
    assert parsed_df.count() == len(lines)


def test_schema_inference_matches_stdlib_json_on_edge_case_and_mutated_lines(spark):
    lines = EDGE_CASE_LINES + make_mutated_lines(5000)
    schema_df = json_lines.infer_json_schema(make_lines_df(spark, lines))
    assert_rows_equal(schema_df, plain.inferred_schema(map(plain.json_object, lines)))


def test_long_value_is_not_truncated(spark):
    line = '{"s": "' + 'ab\\"' * 300_000 + '"}'
    assert get_valid_records(
        json_lines.parse_json_lines(make_lines_df(spark, [line]), TYPES)
    ).first().s == ('ab"' * 300_000)


def test_rejected_lines_include_file_path_raw_text_and_reason(spark, tmp_path):
    lines = ['{"n": 1}\r', "", "oops", '{"n": "x", "b": 2}', '{"s": []}', '{"n":\r2}']
    (tmp_path / "a.jsonl").write_bytes("\n".join(lines).encode())
    parsed_df = json_lines.read_json_lines(spark, str(tmp_path), TYPES)
    assert_rows_equal(get_valid_records(parsed_df).select("n"), [(1,), (2,)])
    path = f"file:{tmp_path}/a.jsonl"
    assert_rows_equal(
        get_rejected_records(parsed_df),
        [
            (path, "not one JSON object", "oops"),
            (path, "unfit n, b", '{"n": "x", "b": 2}'),
            (path, "list or object in place of a value", '{"s": []}'),
        ],
    )


@pytest.fixture(scope="module")
def exported(small_tables):
    return (
        connect_duckdb(small_tables)
        .sql("SELECT file_name, line_text FROM txn_json_lines")
        .fetchall()
    )


def test_read_json_lines_query(spark, small_tables, exported):
    expected = plain.cast_valid_records(plain.json_object(line) for _, line in exported)
    assert_rows_equal(loading.read_json_lines(spark, small_tables), expected)


def test_infer_json_schema_query(spark, small_tables, exported):
    expected = plain.inferred_schema(plain.json_object(line) for _, line in exported)
    assert_rows_equal(loading.infer_json_schema(spark, small_tables), expected)


def test_missing_token_counts_query(spark, small_tables, exported):
    fields = (
        item for _, line in exported for item in (plain.json_object(line) or {}).items()
    )
    expected = Counter(item for item in fields if item[1] in MISSING_TOKENS)
    counts_df = loading.missing_token_counts(spark, small_tables)
    assert_rows_equal(counts_df, [(*item, n) for item, n in expected.items()])


def test_stream_load_json_lines_query(spark, small_tables, exported):
    lines_by_file = defaultdict(list)
    for name, line in exported:
        lines_by_file[name].append(line)
    expected = []
    for name, lines in lines_by_file.items():
        valid_rows = plain.cast_valid_records(map(plain.json_object, lines))
        n_blank = sum(map(plain.is_blank, lines))
        total = round(sum(row[3] or 0.0 for row in valid_rows), 2)
        expected.append(
            (
                name,
                n_blank,
                len(valid_rows),
                len(lines) - n_blank - len(valid_rows),
                total,
            )
        )
    assert_rows_equal(streams.stream_load_json_lines(spark, small_tables), expected)
