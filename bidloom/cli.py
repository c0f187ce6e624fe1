"""Command-line interface with one subcommand per job. Jobs read a folder of input tables and write to a store."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from bidloom import queries
from bidloom.models.recipes import BIDDING_MODEL, RECIPES
from bidloom.operators.splits import EXPERIMENT_HOLDOUT, REPLAY_HOLDOUT
from bidloom.plans import (
    bidding,
    daily,
    ingest,
    monitoring,
    preprocess,
    publishing,
    supply,
    training,
)
from bidloom.session import build_session
from bidloom.sources.store import DayRange, Store
from bidloom.sources.tables import read_table
from bidloom.streaming import jobs
from bidloom.streaming.batches import read_file_stream

# Maps each streaming job name to its start function and input table.
STREAMING_JOBS = {
    "preprocess": (jobs.clean_auctions, "auction_log"),
    "answer": (jobs.answer_requests, "bid_requests"),
    "hourly-ctr": (jobs.HOURLY_CTR.track, "auction_log"),
    "three-day-ctr": (jobs.THREE_DAY_CTR.track, "auction_log"),
    "arms": (jobs.count_arms, "experiment_log"),
    "supply": (jobs.score_supply, "auction_log"),
}

Job = Callable[[Store, argparse.Namespace], DataFrame | None]


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in query functions, keyed by name."""
    module_names = [
        module_info.name for module_info in pkgutil.iter_modules(queries.__path__)
    ]
    modules = [
        import_module(f"{queries.__name__}.{m}")
        for m in module_names
        if m != "inputs" and not m.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _make_table_job(job: Callable[[DataFrame, Store], DataFrame], table: str) -> Job:
    return lambda store, args: job(read_table(store.spark, args.input, table), store)


def _make_folder_job(job: Callable[[str, Store], DataFrame]) -> Job:
    return lambda store, args: job(args.input, store)


def _merge(store: Store, args: argparse.Namespace) -> DataFrame:
    log_df, csv_df = (
        read_table(store.spark, args.input, name)
        for name in ("auction_log", "auction_csv_lines")
    )
    return ingest.merge_deliveries(log_df, csv_df, store)


def _roll_up(store: Store, args: argparse.Namespace) -> DataFrame:
    return supply.roll_up(
        read_table(store.spark, args.input, "auction_log"), store, args.load_name
    )


def _train(store: Store, args: argparse.Namespace) -> DataFrame:
    recipe = next(recipe for recipe in RECIPES if recipe.name == args.recipe)
    return training.train(store, replace(recipe, max_fit_rows=args.max_fit_rows))


def _get_day_range(args: argparse.Namespace) -> DayRange:
    return DayRange(args.first_day, args.last_day)


def _export(store: Store, args: argparse.Namespace) -> DataFrame:
    return publishing.export_processed_log(store, args.folder, _get_day_range(args))


def _publish(store: Store, args: argparse.Namespace) -> None:
    publishing.publish_reports(store, args.folder)


def _compact(store: Store, args: argparse.Namespace) -> None:
    logging.getLogger(__name__).info(
        "Merged %d folders of %s", store.table(args.table).compact(), args.table
    )


def _score(store: Store, args: argparse.Namespace) -> DataFrame:
    requests_df = read_table(store.spark, args.input, "auction_log", required=())
    return _write_and_reload(
        store, "predictions", training.score_requests(requests_df, store, args.models)
    )


def _replay(store: Store, args: argparse.Namespace) -> DataFrame:
    return bidding.replay_strategies(
        store, holdout=REPLAY_HOLDOUT if args.holdout else None
    )


def _recalibrate(store: Store, args: argparse.Namespace) -> DataFrame:
    return bidding.replay_recalibrated(store)


def _experiment(store: Store, args: argparse.Namespace) -> DataFrame:
    return bidding.run_experiment(
        store, holdout=EXPERIMENT_HOLDOUT if args.holdout else None
    )


def _stream(store: Store, args: argparse.Namespace) -> None:
    start, table = STREAMING_JOBS[args.name]
    start(
        read_file_stream(store.spark, args.input, table, args.files_per_batch),
        store,
        args.every,
    ).awaitTermination()


def _query(store: Store, args: argparse.Namespace) -> DataFrame:
    return _write_and_reload(
        store, args.name, get_named_queries()[args.name](store.spark, args.input)
    )


def _write_and_reload(store: Store, name: str, rows: DataFrame) -> DataFrame:
    store.table(name).replace(rows)
    return store.table(name).read()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="bidloom", description="Analytics for advertising auction logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Job, help_text: str, reads_input: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job)
        if reads_input:
            subparser.add_argument(
                "--input",
                required=True,
                help="folder of input tables, or of a stream's files",
            )
        subparser.add_argument(
            "--output", required=True, help="the store that the jobs share"
        )
        return subparser

    add_command(
        "ingest",
        _make_table_job(ingest.ingest_deliveries, "auction_csv_lines"),
        "load CSV deliveries as typed rows",
    )
    add_command("merge", _merge, "upsert CSV deliveries into the stored log")
    add_command(
        "preprocess",
        _make_table_job(preprocess.preprocess_log, "auction_log"),
        "make the processed log",
    )
    for name, job, help_text in (
        (
            "explore",
            lambda store, args: monitoring.explore(store, _get_day_range(args)),
            "describe the processed log",
        ),
        (
            "drift",
            lambda store, args: monitoring.report_drift(store, _get_day_range(args)),
            "check the log for drift",
        ),
        ("export", _export, "write the processed log as CSV"),
    ):
        job_parser = add_command(name, job, help_text, reads_input=False)
        job_parser.add_argument(
            "--first-day",
            type=date.fromisoformat,
            default=date.min,
            help="leave out earlier days",
        )
        job_parser.add_argument(
            "--last-day",
            type=date.fromisoformat,
            default=date.max,
            help="leave out later days",
        )
    subparsers.choices["export"].add_argument("folder")
    add_command(
        "publish", _publish, "write the main reports as CSV files", reads_input=False
    ).add_argument("folder")
    add_command(
        "compact", _compact, "merge the small folders of a table", reads_input=False
    ).add_argument("table")
    add_command(
        "supply",
        _make_table_job(supply.publish_scores, "auction_log"),
        "score publishers and exchanges",
    )
    add_command(
        "roll-up", _roll_up, "add a load of auctions to the daily totals"
    ).add_argument("load_name")

    train_parser = add_command(
        "train", _train, "train and save click models", reads_input=False
    )
    train_parser.add_argument("recipe", choices=[recipe.name for recipe in RECIPES])
    train_parser.add_argument(
        "--max-fit-rows",
        type=int,
        help="fit on a repeatable sample of about so many requests",
    )
    add_command(
        "runs",
        lambda store, _: training.compare_runs(store),
        "compare the training runs",
        reads_input=False,
    )
    score_parser = add_command("score", _score, "predict clicks with saved models")
    score_parser.add_argument("--models", nargs="+", default=[BIDDING_MODEL])
    for replay_parser in (
        add_command(
            "replay", _replay, "compare the bidding strategies", reads_input=False
        ),
        add_command(
            "experiment",
            _experiment,
            "test value bidding against static bidding",
            reads_input=False,
        ),
    ):
        replay_parser.add_argument(
            "--holdout", action="store_true", help="use a repeatable sample of the log"
        )
    add_command(
        "recalibrate",
        _recalibrate,
        "replay with probabilities corrected to the click rate",
        reads_input=False,
    )
    add_command(
        "answer",
        _make_table_job(bidding.answer_requests, "bid_requests"),
        "answer raw bid requests",
    )

    add_command(
        "daily",
        _make_folder_job(daily.daily_readout),
        "run preprocess, train, supply, replay and experiment",
    )
    add_command(
        "retrain",
        _make_folder_job(daily.daily_retraining),
        "run merge, preprocess, supply and train",
    )

    stream_parser = add_command(
        "stream", _stream, "run a streaming job on arriving Parquet files"
    )
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--every",
        help="trigger interval, such as '1 minute'; without it, stop when caught up",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    query_parser = add_command(
        "query", _query, "store the result of a ready-made query"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run the job selected by the parsed arguments."""
    return args.job(Store(spark, args.output), args)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("bidloom").setLevel(logging.INFO)
    try:
        result = run(build_session(), args)
    except (FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"bidloom: {exc}") from exc
    if result is not None:
        result.show()
