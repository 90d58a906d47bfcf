import csv
import io
import random
from pathlib import Path

import pytest

from cardsieve.plans.exports import EXPORTED_CSV, export_csv
from cardsieve.queries import loading
from cardsieve.runtime import create_small_df
from cardsieve.sources.csv_files import infer_csv_schema, parse_csv
from cardsieve.sources.csv_pieces import read_csv_texts
from cardsieve.sources.records import get_valid_records, get_rejected_records
from cardsieve.sources.store import Store
from tests import plain_readers as plain
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.settings import session_setting

TYPES = {"n": "bigint", "s": "string", "t": "string"}


def make_csv_texts_df(spark, *texts):
    rows = [(str(index), text) for index, text in enumerate(texts)]
    return create_small_df(spark, rows, "file string, csv_text string")


def random_csv_text(rng: random.Random) -> str:
    """Generate random text with a high density of CSV special characters and tokens."""
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "é",
        "🙂",
        "NA",
        "\0",
    ]
    return "".join(rng.choices(tokens, k=rng.randint(0, 7)))


def random_csv_file(rng: random.Random, n_records: int) -> str:
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator="\r\n")
    header = rng.sample(["n", "s", "t", "extra"], rng.randint(2, 4))
    writer.writerow(header)
    for index in range(n_records):
        record = [index if name == "n" else random_csv_text(rng) for name in header]
        writer.writerow(rng.choice([record] * 8 + [record[1:], [*record, "surplus"]]))
        out.write(rng.choice([""] * 8 + ["\n", '5" disk,x\n']))
    return out.getvalue()


def test_parsing_and_schema_inference_match_stdlib_csv(spark):
    rng = random.Random(5)
    texts = [random_csv_file(rng, 30) for _ in range(100)] + [
        None,
        "",
        "\n\r\n",
        "alone,n",
    ]
    headers, records = zip(*map(plain.csv_contents, texts))
    records = sum(records, [])
    files_df = make_csv_texts_df(spark, *texts)
    assert_rows_equal(
        get_valid_records(parse_csv(files_df, TYPES)).drop("file"),
        plain.cast_valid_records(records, TYPES),
    )
    assert_rows_equal(
        infer_csv_schema(files_df), plain.inferred_schema(records, sum(headers, []))
    )


def test_malformed_records_are_rejected_individually(spark):
    # Synthetic records, deliberately malformed.
    text = '\ufeffn,s\n1,ok\n2\n3,a,b\nx,a\n4,"a"b\n5,"never closed\n007,'
    parsed_df = parse_csv(make_csv_texts_df(spark, text), TYPES)
    assert_rows_equal(
        get_valid_records(parsed_df).select("n", "s"), [(1, "ok"), (7, None)]
    )
    assert_rows_equal(
        get_rejected_records(parsed_df).drop("file"),
        [
            ("too few fields", "2"),
            ("too many fields", "3,a,b"),
            ("unfit n", "x,a"),
            ("broken quotes", '4,"a"b'),
            ("broken quotes", '5,"never closed'),
        ],
    )


@pytest.mark.parametrize("chunk_lines", [1, 7])
def test_chunked_read_of_large_file_preserves_records(spark, tmp_path, chunk_lines):
    rng = random.Random(chunk_lines)
    texts = [
        "\n\n" + random_csv_file(rng, 400),
        random_csv_file(rng, 300).rstrip("\r\n"),
        random_csv_file(rng, 3),
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1500"):
        chunks_df = read_csv_texts(
            spark, str(tmp_path), whole_file_bytes=500, chunk_lines=chunk_lines
        )
    sizes = [len(chunk.csv_text) for chunk in chunks_df.collect()]
    assert len(sizes) > 100 and max(sizes) < 500
    records = [record for text in texts for record in plain.csv_contents(text)[1]]
    parsed_df = parse_csv(chunks_df, TYPES)
    assert_rows_equal(
        get_valid_records(parsed_df).drop("file"),
        plain.cast_valid_records(records, TYPES),
    )
    assert parsed_df.count() == len(records)


def test_chunked_and_whole_file_reads_match_on_malformed_files(spark, tmp_path):
    # Synthetic files, deliberately malformed.
    rows = "".join(f'{n},{"" if n % 9 else chr(34) * 2}\n' for n in range(200))
    texts = [
        f'n,s\n1,"two\nlines"\n{rows}5,"never closed\n{rows}',
        f"n,s\n{rows}7,x\r",
        f"\ufeffn,s\n{rows}7,x\r",
        f"\ufeffn,s\r\n{rows}7,x\r\n",
        f'n,"s\n{rows}',
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    chunks_df = read_csv_texts(spark, str(tmp_path), whole_file_bytes=1, chunk_lines=10)
    assert max(len(chunk.csv_text) for chunk in chunks_df.collect()) < 120
    whole_file_df = parse_csv(read_csv_texts(spark, str(tmp_path)), TYPES)
    assert whole_file_df.filter("s = 'x\r'").count() == 2
    assert_rows_equal(parse_csv(chunks_df, TYPES), whole_file_df)


def test_export_round_trips_through_cardsieve_and_stdlib_csv(spark, tmp_path):
    rng = random.Random(7)
    numbers = [
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        float("inf"),
        float("-inf"),
        None,
    ]
    rows = [
        (random_csv_text(rng), i - 2**63, rng.choice(numbers), random_csv_text(rng))
        for i in range(3000)
    ]
    rows.append(("long\n" * 100_000, 2**63 - 1, 1.0, "\ufeff "))
    df = create_small_df(spark, rows, "s string, n bigint, x double, t string")
    store = Store(spark, str(tmp_path))
    export_csv(df, store)
    expected = [
        tuple(None if value in plain.MISSING_TOKENS else value for value in row)
        for row in rows
    ]
    assert_rows_equal(export_csv(df, store), expected)

    csv.field_size_limit(10**6)
    export_dir = Path(store.latest().folder(EXPORTED_CSV).removeprefix("file:"))
    files = [
        plain.csv_contents(path.read_bytes().decode())
        for path in export_dir.glob("*.csv")
    ]
    assert {tuple(header) for header, _ in files} == {("s", "n", "x", "t")}
    texts = [
        (record["s"] or None, record["t"] or None)
        for _, records in files
        for record in records
    ]
    assert_rows_equal(texts, [(row[0], row[3]) for row in expected])


@pytest.fixture(scope="module")
def exported(small_tables):
    texts = (
        connect_duckdb(small_tables)
        .sql("SELECT csv_text FROM txn_csv_files")
        .fetchall()
    )
    headers, records = zip(*(plain.csv_contents(text) for (text,) in texts))
    return sum(headers, []), sum(records, [])


def test_read_csv_query(spark, small_tables, exported):
    assert_rows_equal(
        loading.read_csv(spark, small_tables), plain.cast_valid_records(exported[1])
    )


def test_infer_csv_schema_query(spark, small_tables, exported):
    column_names, records = exported
    schema_df = loading.infer_csv_schema(spark, small_tables)
    assert_rows_equal(schema_df, plain.inferred_schema(records, column_names))
