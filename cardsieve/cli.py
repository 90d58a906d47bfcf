"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.learning.classifier import BoostingConfig
from cardsieve.operators.calendar import TRUE_PERIODS
from cardsieve.operators.cleaning import SwipeRule
from cardsieve.operators.deliveries import deduplicate_deliveries
from cardsieve.plans import (
    clean,
    exports,
    features,
    load,
    merge,
    models,
    months,
    stages,
    train,
)
from cardsieve.plans.ingest import ingest_archives
from cardsieve.plans.report import report_stages
from cardsieve.plans.rules import saved_rule
from cardsieve.plans.workspace import TRANSACTIONS, Workspace
from cardsieve.queries.catalog import all_queries
from cardsieve.runtime import build_session, scratch_scope
from cardsieve.schema import RECORD_TYPES
from cardsieve.sources.archives import folder_load_report
from cardsieve.sources.csv_files import read_csv
from cardsieve.sources.json_lines import read_json_lines
from cardsieve.sources.store import Store, save_stage
from cardsieve.streaming import (
    confusion,
    deduplicate,
    ingest,
    instruments,
    scoring,
    sessions,
)
from cardsieve.streaming.feed import read_feed

Args = argparse.Namespace

_PERIODS = {"observed": {}, "true": TRUE_PERIODS}


def _show_report(report_df: DataFrame) -> None:
    report_df.show(60, truncate=48)


def _read_loaded_table(spark: SparkSession, args: Args) -> DataFrame:
    return Workspace(spark, args.workspace).loaded.read(TRANSACTIONS)


def _resolve_swipe_rule(store: Store, args: Args) -> SwipeRule:
    """Return the store's saved swipe rule with command-line overrides applied."""
    options = {
        name: getattr(args, name, None) for name in ("max_gap_s", "drop_same_instant")
    }
    overrides = {name: value for name, value in options.items() if value is not None}
    return replace(saved_rule(store.latest()), **overrides)


def _resolve_workspace_rule(spark: SparkSession, args: Args) -> SwipeRule:
    return _resolve_swipe_rule(Workspace(spark, args.workspace).clean, args)


def _resolve_boosting_config(workspace: Workspace, args: Args) -> BoostingConfig:
    saved_config = train.saved_boosting(workspace.model.latest())
    return (
        saved_config
        if args.trees is None
        else replace(saved_config, n_trees=args.trees)
    )


def _cmd_check(spark: SparkSession, args: Args) -> None:
    """Validate archives before loading: save a `report` and show unreadable or duplicate ones."""
    store = Store(spark, args.store)
    with store.update() as update:
        update.replace("report", folder_load_report(spark, args.archives))
    _show_report(store.read("report").filter("NOT is_readable OR copy_of IS NOT NULL"))


def _load(spark: SparkSession, args: Args) -> None:
    """Stage 1: load a folder of zipped JSON Lines into a workspace."""
    load.run_load(Workspace(spark, args.workspace), args.archives, args.infer_schema)


def _cmd_link(spark: SparkSession, args: Args) -> None:
    """Alternative to stage 1: use a Parquet table with a txn_id column as the loaded table."""
    load.link_table(Workspace(spark, args.workspace), args.table)


def _cmd_clean(spark: SparkSession, args: Args) -> None:
    """Stage 2: remove reversals and multi-swipes, and screen for shared cards."""
    workspace = Workspace(spark, args.workspace)
    clean.run_clean(workspace, _resolve_workspace_rule(spark, args))
    shared_cards_df = workspace.clean.read(clean.INSTRUMENTS).filter("is_shared")
    _show_report(shared_cards_df.orderBy("n_accounts", ascending=False))


def _cmd_features(spark: SparkSession, args: Args) -> None:
    """Stage 3: build the feature table."""
    workspace = Workspace(spark, args.workspace)
    features.run_features(workspace, _PERIODS.get(args.periods))
    _show_report(
        workspace.features.read(features.COLUMNS).orderBy("role", "column_name")
    )


def _cmd_train(spark: SparkSession, args: Args) -> None:
    """Stage 4: train, evaluate and save the fraud classifier."""
    workspace = Workspace(spark, args.workspace)
    train.run_training(workspace, _resolve_boosting_config(workspace, args))
    _show_report(workspace.model.read(train.EVALUATION))


def _cmd_run(spark: SparkSession, args: Args) -> None:
    """Run all four stages, skipping completed stages whose settings and input are unchanged."""
    workspace = Workspace(spark, args.workspace)
    load_fn = partial(
        load.run_load, archive_folder=args.archives, infer_schema=args.infer_schema
    )
    settings = (
        _resolve_boosting_config(workspace, args),
        _resolve_workspace_rule(spark, args),
        _PERIODS.get(args.periods),
    )
    stages.run_stages(workspace, load_fn, args.until, *settings)
    if args.until == stages.STAGES[-1]:
        _show_report(stages.model_report(workspace))


def _cmd_report(spark: SparkSession, args: Args) -> None:
    """Profile a workspace's loaded and clean tables: shape, amount histogram and gap histogram."""
    report_df = report_stages(Workspace(spark, args.workspace))
    if args.store:
        save_stage(report_df, args.store, "report")
    report_df.filter("n > 0").orderBy("chart", "stage", "bin").show(800)


def _cmd_evaluate(spark: SparkSession, args: Args) -> None:
    """Save the evaluation curves and AUCs of a workspace's model, and show its best threshold."""
    store = Store(spark, args.store)
    train.evaluate_holdout(Workspace(spark, args.workspace), store)
    _show_report(
        store.read(train.CURVE_POINTS)
        .filter("is_best")
        .drop("txn_id", "label")
        .distinct()
    )


def _cmd_publish(spark: SparkSession, args: Args) -> None:
    """Fit a model on all labelled rows of a workspace's clean table, for use with --model."""
    workspace = Workspace(spark, args.workspace)
    clean_df = workspace.clean.read(TRANSACTIONS)
    store = Store(spark, args.store)
    models.publish_model(
        clean_df, store, _resolve_boosting_config(workspace, args), args.embed
    )


def _cmd_ingest(spark: SparkSession, args: Args) -> None:
    """Incrementally ingest a folder's new archives into a store's loaded and clean tables."""
    store = Store(spark, args.store)
    ingest_archives(args.archives, store, _resolve_swipe_rule(store, args))


def _cmd_read(spark: SparkSession, args: Args) -> None:
    """Read a folder of plain JSON Lines or CSV exports into a store."""
    reader = read_csv if args.format == "csv" else read_json_lines
    records = reader(spark, args.exports, None if args.infer_schema else RECORD_TYPES)
    exports.save_records(records, Store(spark, args.store))


def _cmd_export_csv(spark: SparkSession, args: Args) -> None:
    """Export a workspace's loaded table as CSV, and print the output path."""
    store = Store(spark, args.store)
    exports.export_csv(_read_loaded_table(spark, args), store)
    print(store.latest().folder(exports.EXPORTED_CSV))


def _cmd_encode(spark: SparkSession, args: Args) -> None:
    """Apply a workspace's fitted feature encoding to a Parquet table of deliveries."""
    incoming_df = deduplicate_deliveries(spark.read.parquet(args.feed))
    feature_store = Workspace(spark, args.workspace).features
    features.encode_incoming(incoming_df, feature_store, Store(spark, args.store))


def _model(spark: SparkSession, args: Args) -> Store:
    return (
        Store(spark, args.model)
        if args.model
        else Workspace(spark, args.workspace).model
    )


def _cmd_explain(spark: SparkSession, args: Args) -> None:
    """Save each feature's contribution to each row's score, for a Parquet table of deliveries."""
    incoming_df = deduplicate_deliveries(spark.read.parquet(args.feed))
    models.explain_incoming(incoming_df, _model(spark, args), Store(spark, args.store))


def _cmd_score(spark: SparkSession, args: Args) -> None:
    """Score a Parquet table of deliveries with a workspace's model, and flag accounts."""
    incoming_df = deduplicate_deliveries(spark.read.parquet(args.feed))
    store = Store(spark, args.store)
    models.score_incoming(incoming_df, _model(spark, args), store)
    _show_report(
        store.read(models.ACCOUNTS).orderBy("max_probability", ascending=False)
    )


def _cmd_merge(spark: SparkSession, args: Args) -> None:
    """Upsert deliveries into a clean table initialized from a workspace's loaded table."""
    store = Store(spark, args.store)
    merge.init_clean_table(
        _read_loaded_table(spark, args), store, _resolve_workspace_rule(spark, args)
    )
    merge.merge_feed(spark.read.parquet(args.feed), store, args.batches)
    if args.compact:
        merge.compact(store)


def _cmd_months(spark: SparkSession, args: Args) -> None:
    """Clean a workspace's loaded table into monthly partitions, or rebuild a single month."""
    loaded_df = _read_loaded_table(spark, args)
    store = Store(spark, args.store)
    if args.rebuild:
        months.rebuild_month(
            loaded_df, store, args.rebuild, _resolve_workspace_rule(spark, args)
        )
    else:
        months.build_month_partitions(
            loaded_df, store, _resolve_workspace_rule(spark, args)
        )


def _run_stream(writer: DataStreamWriter, args: Args) -> None:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _cmd_stream_load(spark: SparkSession, args: Args) -> None:
    """Load JSON Lines files as they arrive."""
    _run_stream(
        ingest.load_json_lines_stream(args.inbox, Store(spark, args.store)), args
    )


def _cmd_stream_clean(spark: SparkSession, args: Args) -> None:
    """Remove redeliveries, reversals and multi-swipes from the live feed."""
    store = Store(spark, args.store)
    rule = (
        _resolve_workspace_rule(spark, args)
        if args.workspace
        else _resolve_swipe_rule(store, args)
    )
    _run_stream(
        deduplicate.deduplicate_stream(read_feed(spark, args.inbox), store, rule), args
    )
    if args.input_ended:
        deduplicate.settle_waiting_rows(store)


def _cmd_stream_sessions(spark: SparkSession, args: Args) -> None:
    """Report sessions of repeated identical charges in the live feed."""
    store = Store(spark, args.store)
    _run_stream(
        sessions.repeat_sessions_stream(read_feed(spark, args.inbox), store), args
    )
    if args.input_ended:
        sessions.close_open_sessions(store)


def _cmd_stream_confusion(spark: SparkSession, args: Args) -> None:
    """Update the risk score's daily confusion matrix from the live feed."""
    feed_df = read_feed(spark, args.inbox)
    _run_stream(
        confusion.daily_confusion_stream(feed_df, Store(spark, args.store)), args
    )


def _cmd_stream_cards(spark: SparkSession, args: Args) -> None:
    """Alert when a card already seen in a workspace or the feed is used by another account."""
    store = Store(spark, args.store)
    instruments.seed_known_pairs(_read_loaded_table(spark, args), store)
    _run_stream(
        instruments.shared_instruments_stream(read_feed(spark, args.inbox), store), args
    )


def _cmd_stream_score(spark: SparkSession, args: Args) -> None:
    """Score the live feed with a workspace's model."""
    feed_df = read_feed(spark, args.inbox)
    model_store = _model(spark, args)
    _run_stream(
        scoring.score_stream(feed_df, Store(spark, args.store), model_store), args
    )


def _cmd_consolidate(spark: SparkSession, args: Args) -> None:
    """Compact a stopped stream's output table into a single part."""
    Store(spark, args.store).consolidate(args.table)


def _cmd_unused(spark: SparkSession, args: Args) -> None:
    """List the folders not referenced by a store's latest version, without deleting them."""
    for folder in Store(spark, args.store).unused_folders():
        print(folder)


def _cmd_query(spark: SparkSession, args: Args) -> None:
    """Run a predefined query over a folder of tables, and save its output as the table `result`."""
    query = all_queries()[args.name]
    if "out_dir" in inspect.signature(query).parameters:
        query = partial(query, out_dir=f"{args.store}/work")
    store = Store(spark, args.store)
    with store.update() as update:
        update.replace("result", query(spark, args.tables))
    _show_report(store.read("result"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cardsieve", description="Jobs over card transactions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    def add_stream_command(
        name: str, handler: Callable, *path_args: str, buffers_rows: bool = False
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, *path_args, "inbox", "store")
        mode = subparser.add_mutually_exclusive_group()
        mode.add_argument(
            "--every", help="keep running, with a batch this often: '5 minutes'"
        )
        if buffers_rows:
            mode.add_argument(
                "--input-ended", action="store_true", help="settle what still waits"
            )
        return subparser

    add_command("check", _cmd_check, "archives", "store")
    load_parser = add_command("load", _load, "archives", "workspace")
    add_command("link", _cmd_link, "table", "workspace")
    clean_parser = add_command("clean", _cmd_clean, "workspace")
    features_parser = add_command("features", _cmd_features, "workspace")
    train_parser = add_command("train", _cmd_train, "workspace")
    run_parser = add_command("run", _cmd_run, "archives", "workspace")
    run_parser.add_argument("--until", choices=stages.STAGES, default=stages.STAGES[-1])
    publish_parser = add_command("publish", _cmd_publish, "workspace", "store")
    publish_parser.add_argument(
        "--embed", action="store_true", help="embed merchant and category"
    )
    for subparser in (features_parser, run_parser):
        subparser.add_argument(
            "--periods", choices=_PERIODS, help="'true' also adds the hour of the day"
        )
    for subparser in (train_parser, run_parser, publish_parser):
        subparser.add_argument("--trees", type=int)
    add_command("report", _cmd_report, "workspace").add_argument(
        "--store", help="also save the rows here"
    )
    add_command("evaluate", _cmd_evaluate, "workspace", "store")
    ingest_parser = add_command("ingest", _cmd_ingest, "archives", "store")

    read_parser = add_command("read", _cmd_read, "exports", "store")
    read_parser.add_argument("--format", choices=("jsonl", "csv"), required=True)
    for subparser in (load_parser, run_parser, read_parser):
        subparser.add_argument(
            "--infer-schema",
            action="store_true",
            help="also load camel-case and unknown fields",
        )
    add_command("export-csv", _cmd_export_csv, "workspace", "store")
    add_command("encode", _cmd_encode, "workspace", "feed", "store")
    score_parser = add_command("score", _cmd_score, "workspace", "feed", "store")
    explain_parser = add_command("explain", _cmd_explain, "workspace", "feed", "store")
    merge_parser = add_command("merge", _cmd_merge, "workspace", "feed", "store")
    merge_parser.add_argument("--batches", type=int, default=1)
    merge_parser.add_argument(
        "--compact", action="store_true", help="fold all batches into the base"
    )
    add_command("months", _cmd_months, "workspace", "store").add_argument(
        "--rebuild", metavar="YYYY-MM"
    )

    add_stream_command("stream-load", _cmd_stream_load)
    stream_clean_parser = add_stream_command(
        "stream-clean", _cmd_stream_clean, buffers_rows=True
    )
    stream_clean_parser.add_argument(
        "--workspace", help="clean by the rule of this workspace"
    )
    add_stream_command("stream-sessions", _cmd_stream_sessions, buffers_rows=True)
    add_stream_command("stream-confusion", _cmd_stream_confusion)
    add_stream_command("stream-cards", _cmd_stream_cards, "workspace")
    stream_score_parser = add_stream_command(
        "stream-score", _cmd_stream_score, "workspace"
    )
    for subparser in (clean_parser, run_parser, ingest_parser, stream_clean_parser):
        subparser.add_argument("--max-gap-seconds", type=int, dest="max_gap_s")
        subparser.add_argument(
            "--drop-same-instant", action=argparse.BooleanOptionalAction
        )
    for subparser in (score_parser, explain_parser, stream_score_parser):
        subparser.add_argument(
            "--model", help="a store that 'publish' filled, to use instead"
        )
    add_command("unused", _cmd_unused, "store")
    add_command("consolidate", _cmd_consolidate, "table", "store")

    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("tables")
    query_parser.add_argument("store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    spark = build_session(f"cardsieve {args.command}")
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"cardsieve {args.command}: {error}\n")
