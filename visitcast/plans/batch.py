"""Batch pipeline from CSV exports to landing tables, features, predictions and the archive.

Each stage is a standalone function that any orchestrator can call; ``BatchRun`` chains them.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from visitcast import schemas
from visitcast.core.frames import union_all
from visitcast.core.session import map_concurrently
from visitcast.core.storage import (
    join_path,
    list_names,
    read_text,
    escape_path_segment,
    write_bytes,
    write_json,
    write_table,
)
from visitcast.functions import sql
from visitcast.model.release import Release
from visitcast.operators import features, scoring
from visitcast.sources import predictions
from visitcast.sources.exports import (
    Landing,
    read_landing_table,
    read_lines,
    read_numbered_lines,
)
from visitcast.sources.headed_exports import HeaderCsvLanding

# Names of the two exports in an input folder; each is a CSV file or a folder of CSV files.
SESSIONS_EXPORT = "sessions.csv"
HITS_EXPORT = "hits.csv"

# Stages in execution order. Stages within a step are independent of each other.
STEPS = (
    ("ingest_sessions", "ingest_hits"),
    ("prepare_features",),
    ("predict",),
    ("archive",),
)

# Written to an output folder once its data is complete. Overwriting the output removes it, so a partially
# written folder never has a marker.
RUN_MARKER_FILE = "_RUN.json"

AnyLanding = HeaderCsvLanding | Landing


def ingest_sessions(
    spark: SparkSession, csv_path: str, landing_dir: str, by_header: bool = True
) -> AnyLanding:
    """Load the sessions export into a landing table, recording line order and quarantining malformed records.

    Each file is parsed using its own header. With ``by_header=False``, headers are optional, but files must have the
    declared columns in order and one record per line. If there are no valid records, ``ExportError`` is raised and
    the existing table is left unchanged.
    """
    return _ingest(
        _sessions_landing(spark, landing_dir, by_header), csv_path, read_numbered_lines
    )


def ingest_hits(
    spark: SparkSession, csv_path: str, landing_dir: str, by_header: bool = True
) -> AnyLanding:
    """Load the hits export like ``ingest_sessions``. With ``by_header=False`` it takes one pass and no shuffle."""
    return _ingest(_hits_landing(spark, landing_dir, by_header), csv_path, read_lines)


def write_feature_table(
    sessions: DataFrame, hits: DataFrame, output_path: str
) -> DataFrame:
    """Build the feature table with statistics fitted on this batch, write it and read it back."""
    extra_cols = features.extra_columns(sessions)
    visits = features.materialize_visits(sessions, hits, extra_cols)
    table = features.feature_table(visits, features.fit_statistics(visits), extra_cols)
    write_table(table, output_path)
    return table.sparkSession.read.schema(table.schema).parquet(output_path)


def prepare_features(
    spark: SparkSession, sessions_path: str, hits_path: str, output_path: str
) -> DataFrame:
    """Run ``write_feature_table`` on two Parquet tables. Sessions without a ``line_no`` use their stored order."""
    sessions, hits = map_concurrently(
        spark, lambda path: read_landing_table(spark, path), [sessions_path, hits_path]
    )
    return write_feature_table(sessions, hits, output_path)


def predict(
    spark: SparkSession, features_path: str, release: Release, output_dir: str
) -> DataFrame:
    """Score a stored feature table, write the predictions as CSV and read them back."""
    predictions.write_predictions(
        scoring.predict_sessions(spark.read.parquet(features_path), release), output_dir
    )
    return predictions.read_predictions(spark, output_dir)


def write_run_marker(
    spark: SparkSession, folder: str, run_id: str, **metadata: object
) -> None:
    """Write a marker recording which run produced a completed output."""
    write_json(
        spark, join_path(folder, RUN_MARKER_FILE), {"run_id": run_id, **metadata}
    )


def read_run_marker(spark: SparkSession, folder: str) -> dict:
    """Return an output's run marker, or an empty dict if it is missing or partially written."""
    try:
        return json.loads(read_text(spark, join_path(folder, RUN_MARKER_FILE)) or "")
    except ValueError:
        return {}


def archive(
    spark: SparkSession, predictions_dir: str, archive_dir: str, run_id: str
) -> bool:
    """Copy the latest predictions into this run's archive folder, provided that this run wrote them.

    If the scoring stage failed, the latest predictions belong to another run and nothing is written.
    """
    if read_run_marker(spark, predictions_dir).get("run_id") != run_id:
        return False
    latest_predictions = predictions.read_predictions(spark, predictions_dir)
    predictions.write_predictions(
        latest_predictions, predictions.get_run_folder(archive_dir, run_id)
    )
    return True


class BatchRun:
    """A pipeline run over one input batch. Stages exchange data through folders under ``output_dir``.

    Every run overwrites the landing tables, features and latest predictions. The archive and the
    record of finished stages, under ``runs/<run_id>``, are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        release: Release,
        run_id: str,
        by_header: bool = True,
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.release = release
        self.run_id = run_id
        self.by_header = by_header
        self.archive_dir = join_path(output_dir, "archive")
        self.record_dir = join_path(output_dir, "runs", escape_path_segment(run_id))
        self.outputs = {
            "ingest_sessions": join_path(output_dir, "landing", "sessions"),
            "ingest_hits": join_path(output_dir, "landing", "hits"),
            "prepare_features": join_path(output_dir, "features"),
            "predict": join_path(output_dir, "predictions"),
            "archive": predictions.get_run_folder(self.archive_dir, run_id),
        }
        self.sessions = _sessions_landing(
            spark, self.outputs["ingest_sessions"], by_header
        )
        self.hits = _hits_landing(spark, self.outputs["ingest_hits"], by_header)

    def start(self, resume: bool = False, stop_after: str | None = None) -> None:
        """Run the stages up to ``stop_after``, skipping finished ones if ``resume`` is set."""
        finished = self.finished_stages() if resume else {}
        attempt = self._last_attempts().get("started", 0) + 1
        self._record("started", attempt)
        for step in STEPS:
            pending = [stage for stage in step if stage not in finished]
            map_concurrently(
                self.spark, lambda stage: self._run_stage(stage, attempt), pending
            )
            if stop_after in step:
                return

    def finished_stages(self) -> dict[str, int]:
        """Map each stage with a reusable output to the attempt that wrote it.

        An output is stale if it has since been overwritten, if it is older than an upstream output,
        or if it was scored with a different release, even one with the same version.
        """
        attempts, finished = self._last_attempts(), {}
        for step in STEPS:
            latest_upstream_attempt = max(finished.values(), default=1)
            for stage in step:
                attempt = attempts.get(stage, 0)
                marker_matches = read_run_marker(
                    self.spark, self.outputs[stage]
                ) == self._stamp(stage, attempt)
                if marker_matches and attempt >= latest_upstream_attempt:
                    finished[stage] = attempt
            if not all(stage in finished for stage in step):
                break
        return finished

    def archived_predictions(self) -> DataFrame:
        """Read this run's predictions from the archive."""
        return predictions.read_archive(self.spark, self.archive_dir).filter(
            f"run_id = {sql.string(self.run_id)}"
        )

    def stage_report(self) -> DataFrame:
        """Report each finished stage's attempt number, row count and, for predictions, flagged row count."""
        readers = {
            "ingest_sessions": self.sessions.rows,
            "ingest_hits": self.hits.rows,
            "prepare_features": lambda: self.spark.read.parquet(
                self.outputs["prepare_features"]
            ),
            "predict": lambda: predictions.read_predictions(
                self.spark, self.outputs["predict"]
            ),
            "archive": self.archived_predictions,
        }

        def summarise_stage(stage: str, attempt: int) -> DataFrame:
            df = readers[stage]()
            flagged_count_expr = (
                "count_if(y_hat = 1)" if "y_hat" in df.columns else "bigint(NULL)"
            )
            return df.selectExpr(
                f"'{stage}' AS stage",
                f"{attempt} AS attempt",
                "count(*) AS n_rows",
                f"{flagged_count_expr} AS n_flagged",
            )

        return union_all(
            summarise_stage(stage, attempt)
            for stage, attempt in self.finished_stages().items()
        )

    def _run_stage(self, stage: str, attempt: int) -> None:
        spark = self.spark
        output_path = self.outputs[stage]
        sessions_csv = join_path(self.input_dir, SESSIONS_EXPORT)
        hits_csv = join_path(self.input_dir, HITS_EXPORT)
        stage_runners: dict[str, Callable[[], object]] = {
            "ingest_sessions": lambda: ingest_sessions(
                spark, sessions_csv, output_path, self.by_header
            ),
            "ingest_hits": lambda: ingest_hits(
                spark, hits_csv, output_path, self.by_header
            ),
            "prepare_features": lambda: write_feature_table(
                self.sessions.rows(), self.hits.rows(), output_path
            ),
            "predict": lambda: predict(
                spark, self.outputs["prepare_features"], self.release, output_path
            ),
            "archive": lambda: archive(
                spark, self.outputs["predict"], self.archive_dir, self.run_id
            ),
        }
        stage_runners[stage]()
        write_run_marker(spark, output_path, **self._stamp(stage, attempt))
        self._record(stage, attempt)

    def _stamp(self, stage: str, attempt: int) -> dict:
        model_metadata = {
            "model_version": self.release.version,
            "model_hash": self.release.content_hash,
        }
        return {
            "run_id": self.run_id,
            "attempt": attempt,
            **(model_metadata if stage in ("predict", "archive") else {}),
        }

    def _record(self, event: str, attempt: int) -> None:
        write_bytes(
            self.spark, join_path(self.record_dir, f"{attempt:04d}-{event}"), b""
        )

    def _last_attempts(self) -> dict[str, int]:
        records = (
            name.split("-", 1) for name in list_names(self.spark, self.record_dir)
        )
        return {event: int(attempt) for attempt, event in records}


def _sessions_landing(spark: SparkSession, folder: str, by_header: bool) -> AnyLanding:
    return (
        HeaderCsvLanding(spark, folder, schemas.SESSION_EXPORT)
        if by_header
        else Landing.of_sessions(spark, folder)
    )


def _hits_landing(spark: SparkSession, folder: str, by_header: bool) -> AnyLanding:
    return (
        HeaderCsvLanding(spark, folder, schemas.HIT_EXPORT)
        if by_header
        else Landing.of_hits(spark, folder)
    )


def _ingest(
    landing: AnyLanding, csv_path: str, reader: Callable[[SparkSession, str], DataFrame]
) -> AnyLanding:
    if isinstance(landing, HeaderCsvLanding):
        landing.replace(csv_path)
    else:
        landing.replace(landing.require_usable(reader(landing.spark, csv_path)))
    return landing
