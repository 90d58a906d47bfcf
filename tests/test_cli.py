"""End-to-end tests that run every CLI subcommand in order on one small workspace."""

import shutil

import pytest

from cardsieve.cli import main
from cardsieve.plans.workspace import TRANSACTIONS, Workspace
from cardsieve.sources.store import Store
from tests.comparing import connect_duckdb


def run(*args) -> None:
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def folders(spark, tiny_tables, tmp_path_factory):
    """Create the input directories and build a workspace by running each stage separately."""
    root = tmp_path_factory.mktemp("cli")
    paths = {name: root / name for name in ("zips", "csvs", "lines", "inbox")}
    sql_by_source = {
        "zips": "SELECT archive_id || '.zip', coalesce(zip_bytes, '') FROM txn_archives",
        "csvs": "SELECT file_id || '.csv', encode(coalesce(csv_text, '')) FROM txn_csv_files",
        "lines": "SELECT 'all.jsonl', encode(string_agg(line_text, chr(10))) FROM txn_json_lines",
    }
    for path in paths.values():
        path.mkdir()
    for source, sql in sql_by_source.items():
        for name, content in connect_duckdb(tiny_tables).sql(sql).fetchall():
            (paths[source] / name).write_bytes(content)
    shutil.copy(f"{tiny_tables}/txn_feed.parquet", paths["inbox"])

    run("link", f"{tiny_tables}/card_txns.parquet", root / "work")
    run("clean", root / "work", "--drop-same-instant")
    run("features", root / "work")
    run("train", root / "work", "--trees", 2)
    return paths | {"work": root / "work", "tables": tiny_tables}


def test_run_resumes_after_separate_load(spark, folders, tmp_path, capsys):
    run("load", folders["zips"], tmp_path)
    run("run", folders["zips"], tmp_path, "--trees", 2)
    workspace = Workspace(spark, str(tmp_path))
    assert (workspace.loaded.latest().number, workspace.model.latest().number) == (1, 1)
    assert "n_featured" in capsys.readouterr().out

    for extra_args in (["--trees", 1], []):
        run("run", folders["zips"], tmp_path, *extra_args)
        assert (
            workspace.features.latest().number,
            workspace.model.latest().number,
        ) == (1, 2)


def test_jobs_use_workspace_deduplication_rule(spark, folders, tmp_path):
    run("months", folders["work"], tmp_path)
    n_clean = Workspace(spark, str(folders["work"])).clean.latest().notes["n_rows"]
    assert Store(spark, str(tmp_path)).read(TRANSACTIONS).count() == n_clean


def test_explain_supports_published_model_with_embeddings(spark, folders, tmp_path):
    run("publish", folders["work"], tmp_path / "model", "--embed")
    run(
        "explain",
        folders["work"],
        folders["inbox"],
        tmp_path / "why",
        "--model",
        tmp_path / "model",
    )
    version = Store(spark, str(tmp_path / "why")).latest()
    assert "merchant_dim_1" in version.notes["feature_names"]
    assert len(version.read("explanations").first().contributions) == len(
        version.notes["feature_names"]
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("read --format csv {csvs}", TRANSACTIONS),
        ("read --format jsonl {lines}", TRANSACTIONS),
        ("encode {work} {inbox}", TRANSACTIONS),
        ("score {work} {inbox}", "accounts"),
        ("merge --compact {work} {inbox}", "rows"),
        ("ingest {zips}", "loaded"),
        ("report {work} --store", "report"),
        ("evaluate {work}", "curve_points"),
        ("months {work}", TRANSACTIONS),
        ("stream-load {lines}", TRANSACTIONS),
        ("stream-clean --input-ended {inbox}", TRANSACTIONS),
        ("stream-sessions --input-ended {inbox}", "sessions"),
        ("stream-confusion {inbox}", "days"),
        ("stream-cards {work} {inbox}", "pairs"),
        ("stream-score {work} {inbox}", "scores"),
        ("query dedupe_audit {tables}", "result"),
    ],
)
def test_command_populates_output_table(spark, folders, tmp_path, command, table):
    run(*(arg.format(**folders) for arg in command.split()), tmp_path)
    assert not Store(spark, str(tmp_path)).read(table).isEmpty()


def test_export_prints_output_directory(spark, folders, tmp_path, capsys):
    run("export-csv", folders["work"], tmp_path)
    header = spark.read.text(capsys.readouterr().out.strip()).first().value
    assert header.startswith("txn_id,account_number,")


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("clean", "holds no complete 'transactions'"),
        ("clean --max-gap-seconds -5", "cannot be negative"),
        ("report", "The stage 'loaded' has no complete table"),
        ("train --trees 0", "at least one tree"),
    ],
)
def test_invalid_usage_exits_with_error_message(
    spark, tmp_path, capsys, command, complaint
):
    with pytest.raises(SystemExit, match="1"):
        run(*command.split(), tmp_path)
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize("command", ["stream-clean", "stream-sessions"])
def test_input_ended_flag_handles_empty_stream(spark, tmp_path, command):
    (tmp_path / "inbox").mkdir()
    run(command, tmp_path / "inbox", tmp_path / "store", "--input-ended")
    assert Store(spark, str(tmp_path / "store")).latest().number == 0
