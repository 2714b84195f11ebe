"""The command line: one subcommand per job."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitcast import schemas
from visitcast.core.session import build_session
from visitcast.core.storage import join_path, exists, write_table
from visitcast.model.release import Release
from visitcast.model.settings import BEST_F1
from visitcast.operators import monitoring, quality, requests
from visitcast.operators.features import Holdout, build_model_features
from visitcast.operators.training import DEFAULT_SETTINGS
from visitcast.plans import backtesting, batch, incremental, serving, training
from visitcast.queries.catalog import all_queries
from visitcast.sources import releases
from visitcast.sources.exports import read_landing_table
from visitcast.sources.native import DEFAULT_PATHS, read_native_release
from visitcast.sources.requests import read_request_bodies, read_request_log
from visitcast.sources.tables import Tables
from visitcast.sources.uploads import read_upload_files
from visitcast.streaming.ingest import HitIngest
from visitcast.streaming.job import FILES_PER_BATCH, MAX_FILE_AGE_DAYS, read_stream
from visitcast.streaming.requests import RequestMonitor, RequestScoring
from visitcast.streaming.sessions import SessionActivity, SessionScores


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    options = _build_parser().parse_args(arguments)
    options.job(build_session(options.master), options)


def run(spark: SparkSession, options: Namespace) -> None:
    """Run the batch job on a folder with sessions.csv and hits.csv."""
    release = _load_release(spark, options)
    job = batch.BatchRun(
        spark,
        options.input,
        options.output,
        release,
        options.run_id,
        not options.fixed_layout,
    )
    job.start(resume=options.resume, stop_after=options.stop_after)
    _show(job.stage_report())


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Land one CSV export as Parquet and count the quarantined lines."""
    land = {"sessions": batch.ingest_sessions, "hits": batch.ingest_hits}[
        options.export
    ]
    _show(
        land(spark, options.input, options.output, not options.fixed_layout)
        .quarantined()
        .groupBy("reason")
        .count()
    )


def features(spark: SparkSession, options: Namespace) -> None:
    """Build the feature table from Parquet tables of sessions and hits."""
    batch.prepare_features(spark, options.sessions, options.hits, options.output)


def score(spark: SparkSession, options: Namespace) -> None:
    """Score a stored feature table and write the predictions as CSV."""
    _show(
        quality.prediction_profile(
            batch.predict(
                spark, options.input, _load_release(spark, options), options.output
            )
        )
    )


def score_files(spark: SparkSession, options: Namespace) -> None:
    """Add proba and y_hat to CSV files that have any of the features, in any order."""
    uploads, lines = read_upload_files(spark, options.input, options.mode)
    serving.serve_uploads(
        uploads,
        lines,
        _load_release(spark, options),
        options.output,
        join_path(options.output, "logs"),
    )
    write_table(
        uploads.select("upload_id", "file_name"),
        join_path(options.output, "files"),
        "json",
    )


def score_requests(spark: SparkSession, options: Namespace) -> None:
    """Answer JSON requests, given as one body per file or, with --log, as JSON lines."""
    release = _load_release(spark, options)
    if options.log:
        sent = read_request_log(spark, options.input)
    else:
        sent = read_request_bodies(spark, options.input, options.mode)
    answers = serving.serve_requests(sent, release, join_path(options.output, "logs"))
    write_table(answers, join_path(options.output, "answers"), "json")
    if options.explain:
        write_table(
            requests.explain(sent, release),
            join_path(options.output, "explanations"),
            "json",
        )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Score and archive each month of landed sessions as a run of its own."""
    sessions = read_landing_table(spark, options.sessions)
    hits = read_landing_table(spark, options.hits)
    incremental.backfill(
        sessions, hits, _load_release(spark, options), options.output, options.months
    )


def train(spark: SparkSession, options: Namespace) -> None:
    """Train a release on the days before the holdout period and write it with its model card."""
    sessions = read_landing_table(spark, options.sessions)
    hits = read_landing_table(spark, options.hits)
    holdout = Holdout(*options.holdout)
    settings = DEFAULT_SETTINGS
    if options.tune_on:
        history = holdout.training_rows(build_model_features(sessions, hits))
        settings = DEFAULT_SETTINGS | backtesting.best_settings(
            backtesting.tune(history, options.tune_on)
        )
    training.train_release(
        sessions, hits, options.output, options.version, holdout, settings
    )


def recalibrate(spark: SparkSession, options: Namespace) -> None:
    """Write a release anew with curves and thresholds from a recent period, and compare both on the holdout."""
    sessions = read_landing_table(spark, options.sessions)
    hits = read_landing_table(spark, options.hits)
    release = _load_release(spark, options)
    period = Holdout(*options.period)
    holdout = Holdout(*options.holdout)
    scored = training.recalibrate_release(
        sessions, hits, release, period, options.output, options.new_version, holdout
    )
    _show(
        scored.groupBy("thr_best_f1", "thr_hi_recall").avg(
            "target", "proba_before", "proba"
        )
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Process the files that arrive in a folder; started again, it carries on where it stopped."""

    def arriving(folder: str, schema: str) -> DataFrame:
        return read_stream(
            spark,
            folder,
            schema,
            options.format,
            options.files_per_batch,
            options.remember_days,
        )

    job = STREAM_JOBS[options.kind](spark, options.output, options.every)
    if options.kind == "ingest":
        inputs = [options.input, options.files_per_batch, options.remember_days]
    elif options.kind == "activity":
        inputs = [arriving(options.input, schemas.HITS)]
    elif options.kind == "scores":
        sessions = join_path(options.input, "sessions")
        hits = join_path(options.input, "hits")
        inputs = [
            arriving(sessions, schemas.SESSIONS),
            arriving(hits, schemas.HITS),
            _load_release(spark, options),
        ]
    else:
        inputs = [
            arriving(options.input, schemas.REQUESTS),
            _load_release(spark, options),
        ]
    job.start(*inputs).awaitTermination()


def describe(spark: SparkSession, options: Namespace) -> None:
    """Print a release's features, members, weights and thresholds, or one feature's top categories."""
    release = _load_release(spark, options)
    if options.feature:
        _show(
            monitoring.top_categories(
                release.encoder.shares.frame(spark), options.top, options.feature
            )
        )
    else:
        print(json.dumps(release.describe(), indent=2))


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a data folder; show its result, or store it and its files under --output."""
    function = all_queries()[options.name]
    writes_files = (
        options.output and "output_dir" in inspect.signature(function).parameters
    )
    result = function(
        spark,
        options.input,
        *([join_path(options.output, "files")] if writes_files else []),
    )
    if options.output:
        write_table(result, join_path(options.output, "result"))
    else:
        _show(result)


STREAM_JOBS = {
    "ingest": HitIngest,
    "activity": SessionActivity,
    "scores": SessionScores,
    "requests": RequestScoring,
    "monitor": RequestMonitor,
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="visitcast",
        description="Conversion scoring of web visits on Apache Spark.",
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default spark-submit's, or local"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable, *paths: str, scores: bool = False, **choices: Sequence[str]
    ) -> ArgumentParser:
        sub = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        for name, values in choices.items():
            sub.add_argument(
                name, choices=values, metavar=name, help=f"one of: {', '.join(values)}"
            )
        for name in paths:
            sub.add_argument(name, help="path")
        if scores:
            sub.add_argument(
                "--release",
                help="a release folder, a folder of native model files, or a data folder",
            )
            sub.add_argument(
                "--version",
                help="the version to take from the data folder's registry tables",
            )
            roles = f"where a native model file lies in the folder; roles: {', '.join(DEFAULT_PATHS)}"
            sub.add_argument(
                "--model-file",
                nargs=2,
                action="append",
                default=[],
                metavar=("ROLE", "PATH"),
                help=roles,
            )
        return sub

    fixed_layout = {
        "action": "store_true",
        "help": "faster: trust the declared column order and one record per line",
    }
    days = {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST_DAY", "LAST_DAY"),
        "required": True,
    }

    sub = command(run, "input", "output", scores=True)
    sub.add_argument("--run-id", required=True)
    sub.add_argument(
        "--resume",
        action="store_true",
        help="reuse the stages that this run has finished",
    )
    sub.add_argument(
        "--stop-after", choices=[stage for step in batch.STEPS for stage in step]
    )
    sub.add_argument("--fixed-layout", **fixed_layout)

    sub = command(ingest, "input", "output", export=["sessions", "hits"])
    sub.add_argument("--fixed-layout", **fixed_layout)

    command(features, "sessions", "hits", "output")
    command(score, "input", "output", scores=True)

    sub = command(score_files, "input", "output", scores=True)
    sub.add_argument("--mode", default=BEST_F1, help="bestF1 or hi_recall")

    sub = command(score_requests, "input", "output", scores=True)
    sub.add_argument(
        "--mode", default=BEST_F1, help="for bodies that name none: bestF1 or hi_recall"
    )
    sub.add_argument(
        "--log",
        action="store_true",
        help="the input is JSON lines with id, time, mode and body",
    )
    sub.add_argument(
        "--explain",
        action="store_true",
        help="also write each member's part of every score",
    )

    sub = command(backfill, "sessions", "hits", "output", scores=True)
    sub.add_argument(
        "--months", nargs="+", help="redo only these runs, as yyyy-MM or undated"
    )

    sub = command(train, "sessions", "hits", "output")
    sub.add_argument("--version", required=True)
    sub.add_argument("--holdout", **days)
    sub.add_argument(
        "--tune-on",
        nargs="+",
        metavar="MONTH",
        help="choose the members' settings on these yyyy-MM months",
    )

    sub = command(recalibrate, "sessions", "hits", "output", scores=True)
    sub.add_argument("--new-version", required=True)
    sub.add_argument("--period", **days)
    sub.add_argument("--holdout", **days)

    sub = command(stream, "input", "output", scores=True, kind=list(STREAM_JOBS))
    sub.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    sub.add_argument("--format", default="parquet", choices=["parquet", "json", "orc"])
    sub.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    sub.add_argument(
        "--remember-days",
        type=int,
        default=MAX_FILE_AGE_DAYS,
        help="forget, and pass over, older files",
    )

    sub = command(describe, scores=True)
    sub.add_argument("--feature")
    sub.add_argument("--top", type=int, default=10)

    sub = command(query, "input", name=list(all_queries()))
    sub.add_argument("--output")
    return parser


def _load_release(spark: SparkSession, options: Namespace) -> Release:
    if not options.release:
        raise SystemExit("this command needs --release")
    if options.version:
        return Tables(spark, options.release).release(options.version)
    if exists(spark, join_path(options.release, releases.TREES_FILE)):
        return releases.read_release(spark, options.release)
    return read_native_release(spark, options.release, dict(options.model_file))


def _show(rows: DataFrame) -> None:
    rows.show(100, truncate=60)
