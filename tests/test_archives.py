"""Tests for loading and validating zip archives against pure-Python reference readers."""

import io
import json
import zipfile
from pathlib import Path
from unittest.mock import Mock

import pytest

from cardsieve import cli
from cardsieve.plans import ingest, load
from cardsieve.plans.workspace import QUARANTINE, TRANSACTIONS, Workspace
from cardsieve.queries import cleaning, loading, profiling, repeats
from cardsieve.schema import TRANSACTION_TYPES
from cardsieve.sources import archives as archive_reader
from cardsieve.sources import storage, unzip
from cardsieve.sources.archives import (
    archive_load_report,
    folder_load_report,
    read_zipped_json_lines,
)
from cardsieve.sources.folders import Folder
from cardsieve.sources.json_lines import read_json_lines
from cardsieve.sources.landing import land_files
from cardsieve.sources.store import Store
from tests import plain_readers as plain
from tests.builders import make_arrow_table, make_df, make_txn
from tests.comparing import assert_rows_equal, connect_duckdb


def make_zip(*members: tuple[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def make_credit_limit_jsonl(*limits: int) -> bytes:
    return b"\n".join(b'{"credit_limit": %d}' % limit for limit in limits)


VALID_ARCHIVE = make_zip(
    ("z.jsonl", make_credit_limit_jsonl(1, 2) + b"\r\n \r\noops\n{}\n"),
    ("a/", b""),
    ("a/b", make_credit_limit_jsonl(3)),
)

# Synthetic test archives; several are deliberately corrupt.
ARCHIVES = [
    (100, VALID_ARCHIVE),
    (-7, make_zip(("many", make_credit_limit_jsonl(*range(10, 3000))))),
    (9, VALID_ARCHIVE),
    (10, VALID_ARCHIVE[:-30]),
    (11, VALID_ARCHIVE.replace(b": 3}", b": 4}")),
    (
        12,
        make_zip(("fine", make_credit_limit_jsonl(5)), ("latin", b'{"memo": "\xe9"}')),
    ),
    (13, b"not a zip"),
    (14, None),
    (15, None),
    (16, make_zip()),
    (
        2**40,
        make_zip(
            ("text", '{"memo": "a\\r\\n  \\"b\\", ", "card_cvv": "007"}'.encode())
        ),
    ),
]


def expected_table(archives):
    contents = filter(
        None, (plain.archive_contents(content) for _, content in sorted(archives))
    )
    records = plain.cast_valid_records(
        plain.json_object(line) for _, lines in contents for line in lines
    )
    return [(txn_id, *record) for txn_id, record in enumerate(records, 1)]


def expected_report(archives):
    report = []
    for archive_id, content in archives:
        contents = plain.archive_contents(content)
        n_files, lines = contents or (0, [])
        n_objects = sum(plain.json_object(line) is not None for line in lines)
        earlier_ids = [
            i
            for i, other in archives
            if other == content is not None and i < archive_id
        ]
        original_id = min(earlier_ids, default=None)
        report.append(
            (
                archive_id,
                contents is not None,
                n_files,
                len(lines),
                n_objects,
                original_id,
            )
        )
    return report


@pytest.fixture
def archives(spark):
    rows = [
        {"archive_id": archive_id, "zip_bytes": content}
        for archive_id, content in ARCHIVES
    ]
    return make_df(spark, rows, {"archive_id": "bigint", "zip_bytes": "binary"})


@pytest.fixture
def folder(archives, tmp_path):
    path = str(tmp_path / "new exports + 50% é")
    land_files(archives, "archive_id", "zip_bytes", ".zip", path)
    return path


def test_load_report_handles_edge_case_archives(archives):
    assert_rows_equal(archive_load_report(archives), expected_report(ARCHIVES))


def test_load_assigns_ids_quarantines_invalid_rows_and_reuses_cache(
    spark, folder, tmp_path, caplog
):
    workspace = Workspace(spark, str(tmp_path / "work"))
    load.run_load(workspace, folder)
    assert_rows_equal(workspace.loaded.read(TRANSACTIONS), expected_table(ARCHIVES))
    assert workspace.loaded.latest().notes == {"n_rows": 2999, "n_cols": 26}
    reasons = [
        row.reason.split(":")[0] for row in workspace.cache.read(QUARANTINE).collect()
    ]
    assert sorted(reasons) == ["not one JSON object"] * 2 + ["unreadable archive"] * 6

    load.run_load(workspace, str(tmp_path / "no such folder"))
    assert (
        workspace.cache.latest().number == 1
        and "no such folder is not read" in caplog.text
    )
    assert_rows_equal(workspace.loaded.read(TRANSACTIONS), expected_table(ARCHIVES))


def test_partially_written_cache_is_ignored(spark, folder, tmp_path, monkeypatch):
    workspace = Workspace(spark, str(tmp_path / "work"))
    write_csv = load.write_csv

    def fail_after_partial_write(df, path):
        write_csv(df.filter("txn_id < 100"), path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load, "write_csv", fail_after_partial_write)
        load.run_load(workspace, folder)
    assert_rows_equal(load.load_cached(workspace, folder), expected_table(ARCHIVES))


def test_ranged_reads_match_whole_archive_reads(spark, folder):
    members = [
        (f"{n}.jsonl", make_credit_limit_jsonl(*range(n)) + b"\n" * (n % 3))
        for n in range(40)
    ]
    with open(f"{folder}/many files.zip", "wb") as file:
        file.write(make_zip(*members))
    with open(f"{folder}/one bad file.zip", "wb") as file:
        file.write(make_zip(*members[:30], ("latin", b"\xe9"), *members[30:]))
    local_fs = storage.get_arrow_filesystem(spark, folder)
    assert (
        len(list(unzip.entry_runs(local_fs, f"{folder[1:]}/many files.zip", 2000))) > 5
    )

    ranged_df = read_zipped_json_lines(spark, folder, whole_archive_bytes=1)
    assert_rows_equal(ranged_df, read_zipped_json_lines(spark, folder))


def test_storage_error_is_not_treated_as_corrupt_archive():
    failing_file = Mock(
        size=lambda: 1000, read_at=Mock(side_effect=OSError("timed out"))
    )
    with pytest.raises(unzip.StorageError, match="timed out"):
        list(
            unzip.checked_run(
                Mock(open_input_file=lambda name: failing_file), "a.zip", 0, 1
            )
        )


def test_large_archive_filesystem_uses_session_storage_settings():
    # Dummy credentials for this test.
    settings = {
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.exports.access.key": "for this bucket",
        "fs.s3a.secret.key": "secret",
        "fs.s3a.endpoint": "storage.example",
        "fs.s3a.endpoint.region": "somewhere",
    }
    filesystem = storage.connect("s3a://exports/2024/a.zip", settings)
    (options,) = filesystem.base_fs.__reduce__()[1]
    assert (options["access_key"], options["endpoint_override"]) == (
        "for this bucket",
        "storage.example",
    )
    assert (
        filesystem.base_path + storage.strip_storage_root("s3a://exports/2024/a.zip")
        == "exports/2024/a.zip"
    )


def test_large_archives_fall_back_to_whole_reads_without_arrow_filesystem(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(storage, "connect", Mock(side_effect=OSError("no client")))
    fallback_df = read_zipped_json_lines(spark, folder, whole_archive_bytes=1)
    assert_rows_equal(fallback_df, read_zipped_json_lines(spark, folder))


def test_archive_is_decompressed_once_when_lines_fit_in_memory(monkeypatch):
    monkeypatch.setattr(unzip, "_lines", lines_spy := Mock(wraps=unzip._lines))
    lines = list(unzip.archive_lines(VALID_ARCHIVE))
    assert (
        lines_spy.call_count == 1
        and list(unzip.archive_lines(VALID_ARCHIVE, room=100)) == lines
    )


@pytest.fixture
def unpacked(spark, monkeypatch):
    """Return an accumulator that counts the archives passed to the extraction step."""
    counter = spark.sparkContext.accumulator(0)
    original_expand = archive_reader._expand

    def expand_and_count(df, extract_fn, *expand_args):
        return original_expand(
            df, lambda *args: counter.add(1) or extract_fn(*args), *expand_args
        )

    monkeypatch.setattr(archive_reader, "_expand", expand_and_count)
    return counter


@pytest.mark.parametrize("infer_schema", [False, True])
def test_load_extracts_each_archive_once_and_cleans_up_temp_tables(
    spark, folder, tmp_path, unpacked, infer_schema
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*.parquet"))
    load.run_load(Workspace(spark, str(tmp_path / "work")), folder, infer_schema)
    assert (
        unpacked.value == len(ARCHIVES)
        and set(checkpoint_dir.glob("*/*.parquet")) == paths_before
    )


def test_byte_order_mark_is_ignored_in_plain_and_zipped_files(spark, tmp_path):
    text = '\ufeff{"a": 1}\n\ufeff\n\ufeff{"b": 2}'.encode()
    for name, content in (("plain/1", text), ("zipped/1.zip", make_zip(("1", text)))):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(content)
    for reader, name in (
        (read_json_lines, "plain"),
        (read_zipped_json_lines, "zipped"),
    ):
        records_df = reader(spark, str(tmp_path / name), types=None)
        assert_rows_equal(
            records_df.select("a", "b", "reason"), [(1, None, None), (None, 2, None)]
        )


def test_ingest_is_incremental_and_recovers_from_interruption(
    spark, tmp_path, unpacked, monkeypatch
):
    def make_archive(*rows: dict) -> bytes:
        return make_zip(("rows", "\n".join(map(json.dumps, rows)).encode()))

    def write_and_ingest(**contents: bytes) -> None:
        for name, content in contents.items():
            (landing_dir / f"{name}.zip").write_bytes(content)
        ingest.ingest_archives(str(landing_dir), store)

    landing_dir = tmp_path / "inbox"
    store = Store(spark, str(tmp_path / "store"))
    landing_dir.mkdir()
    first_archive = make_archive(
        make_txn(0, 100), make_txn(0, 5000), make_txn(0, transaction_date_time="?")
    )
    write_and_ingest(m=first_archive, n=b"")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", Mock(side_effect=InterruptedError))
        write_and_ingest(
            a=first_archive,
            x=make_archive(make_txn(0, 0)),
            y=make_archive(make_txn(0, 0)),
            z=b"",
        )
    assert store.read(ingest.LOADED).count() == 3

    unpacked.value = 0
    write_and_ingest()
    write_and_ingest()
    assert (unpacked.value, store.latest().number) == (2, 2)
    clean_flags_df = ingest.read_loaded_with_clean_flag(store.latest()).select(
        "txn_id", "is_clean"
    )
    assert_rows_equal(clean_flags_df, [(1, False), (2, True), (3, False), (4, True)])
    duplicates_df = (
        store.read(ingest.ARCHIVES)
        .dropna()
        .selectExpr("right(archive_id, 5)", "right(copy_of, 5)")
    )
    assert_rows_equal(duplicates_df, [("a.zip", "m.zip"), ("y.zip", "x.zip")])
    assert_rows_equal(
        store.read(ingest.REJECTED).select("reason"), [(unzip.EMPTY,)] * 2
    )
    assert_rows_equal(store.read(QUARANTINE).select("txn_id"), [(3,)])


def test_corrupt_archives_are_counted_by_fixed_rejection_reason(
    spark, archives, tmp_path
):
    archives.write.parquet(str(tmp_path / "txn_archives.parquet"))
    counts = dict(
        row[:2] for row in loading.load_rejections(spark, str(tmp_path)).collect()
    )
    corrupt_counts = {
        unzip.EMPTY: 2,
        unzip.NO_ZIP: 2,
        unzip.BAD_ENTRY: 1,
        unzip.BAD_TEXT: 1,
    }
    assert counts == corrupt_counts | {"not one JSON object": 2}


def test_check_command_writes_folder_load_report(spark, folder, tmp_path):
    cli.main(["check", folder, str(tmp_path / "store")])
    report_df = Store(spark, str(tmp_path / "store")).read("report")
    counts_df = report_df.drop("archive_id", "copy_of")
    assert_rows_equal(counts_df, [row[1:5] for row in expected_report(ARCHIVES)])
    assert report_df.filter("is_readable AND copy_of IS NOT NULL").count() == 1
    assert_rows_equal(
        folder_load_report(spark, folder, whole_archive_bytes=1), report_df
    )


def test_land_files_rejects_non_empty_directory(archives, folder):
    with pytest.raises(FileExistsError):
        land_files(archives, "archive_id", "zip_bytes", ".zip", folder)


@pytest.fixture(scope="module")
def exported(small_tables):
    return (
        connect_duckdb(small_tables)
        .sql("SELECT archive_id, zip_bytes FROM txn_archives")
        .fetchall()
    )


def test_load_transactions_query(spark, small_tables, exported):
    assert_rows_equal(
        loading.load_transactions(spark, small_tables), expected_table(exported)
    )


def test_records_sorted_by_archive_and_line_match_loaded_table(
    spark, small_tables, exported
):
    rows = loading.read_zipped_json_lines(spark, small_tables).collect()
    sorted_rows = sorted(rows, key=lambda row: (row.archive_id, row.line_number))
    rows_with_ids = [(txn_id, *row[2:]) for txn_id, row in enumerate(sorted_rows, 1)]
    assert_rows_equal(rows_with_ids, expected_table(exported))


def test_archive_load_report_query(spark, small_tables, exported):
    assert_rows_equal(
        loading.archive_load_report(spark, small_tables), expected_report(exported)
    )


def test_rejection_counts_reconcile_with_source_and_loaded_counts(
    spark, small_tables, exported
):
    counts = dict(
        row[:2] for row in loading.load_rejections(spark, small_tables).collect()
    )
    _, readable_flags, _, n_lines, n_objects, _ = zip(*expected_report(exported))

    def count_rejections(prefix: str) -> int:
        return sum(n for reason, n in counts.items() if reason.startswith(prefix))

    assert count_rejections("unreadable archive") == readable_flags.count(False)
    assert count_rejections("not one JSON object") == sum(n_lines) - sum(n_objects)
    assert count_rejections("unfit") + count_rejections("list") == sum(n_objects) - len(
        expected_table(exported)
    )


def make_duckdb_connection(rows: list[tuple]):
    connection = connect_duckdb("", [])
    connection.register(
        "card_txns", make_arrow_table(dict(zip(TRANSACTION_TYPES, row)) for row in rows)
    )
    return connection


def expected_clean_ids(rows: list[tuple]) -> set[int]:
    return {
        row[0]
        for row in make_duckdb_connection(rows).sql(cleaning.DEDUPLICATE_SQL).fetchall()
    }


def test_ingest_new_archives_query(spark, small_tables, exported):
    unique_archives = [
        (n, content) for content, n in {c: n for n, c in sorted(exported)[::-1]}.items()
    ]
    assert len(unique_archives) < len(exported)
    rows = expected_table(unique_archives)
    archive_ids = [
        archive[0]
        for archive in sorted(unique_archives)
        for _ in expected_table([archive])
    ]
    clean_ids = expected_clean_ids(rows)
    expected = [
        (r[0], archive_id, r[1], *r[3:6], r[0] in clean_ids)
        for r, archive_id in zip(rows, archive_ids)
    ]
    assert_rows_equal(loading.ingest_new_archives(spark, small_tables), expected)


def test_report_saved_stages_query(spark, small_tables, exported):
    loaded_rows = expected_table(exported)
    expected = []
    clean_ids = expected_clean_ids(loaded_rows)
    chart_queries = {
        "amount": profiling.AMOUNT_HISTOGRAM_SQL,
        "swipe_gap": repeats.SWIPE_GAP_HISTOGRAM_SQL,
    }
    for stage, rows in (
        ("loaded", loaded_rows),
        ("clean", [row for row in loaded_rows if row[0] in clean_ids]),
    ):
        for chart, query in chart_queries.items():
            bins = make_duckdb_connection(rows).sql(query).fetchall()
            expected += [(stage, chart, *bin_row, len(rows), 26) for bin_row in bins]
    assert_rows_equal(loading.report_saved_stages(spark, small_tables), expected)
