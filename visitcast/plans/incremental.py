"""Incremental upserts of sessions and predictions, and batch backfills of historical scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from visitcast import schemas
from visitcast.core.frames import deduplicate_keep_last, union_all
from visitcast.core.joins import join_lookup
from visitcast.core.storage import (
    join_path,
    list_names,
    materialize,
    escape_path_segment,
    new_scratch_path,
    write_table,
)
from visitcast.functions import calendar, sql
from visitcast.model.release import Release
from visitcast.operators import activity, features, pooling, scoring
from visitcast.sources import predictions, releases
from visitcast.sources.keyed_table import KeyedTable
from visitcast.sources.statistics import KEPT_CATEGORIES_FILE


def split_monthly_loads(df: DataFrame) -> dict[str, DataFrame]:
    """Partition landing rows into one load per month of ``loaded_at``, oldest first. The input is scanned once."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "loads")
    df.selectExpr(
        "*", f"{calendar.format_year_month('loaded_at')} AS load"
    ).write.partitionBy("load").parquet(folder)
    return {
        name.removeprefix("load="): spark.read.schema(df.schema).parquet(
            join_path(folder, name)
        )
        for name in list_names(spark, folder)
        if name.startswith("load=")
    }


class SessionStore:
    """A sessions table that keeps each session's last exported row, regardless of arrival order."""

    SCHEMA = f"line_no bigint, {schemas.to_ddl(schemas.SESSION_EXPORT)}, first_load string, last_load string, n_updates int"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, "session_id", self.SCHEMA)

    def merge(self, load_name: str, sessions: DataFrame) -> None:
        """Insert new sessions and update those for which the load has a newer row. Idempotent."""
        incoming = deduplicate_keep_last(
            sessions.selectExpr("line_no", *schemas.SESSION_EXPORT),
            ["session_id"],
            "line_no",
        )
        incoming = materialize(incoming, "offered-sessions")
        stored = self.table.read(keys=incoming).selectExpr(
            "session_id AS stored_id",
            "line_no AS stored_line_no",
            "first_load",
            "n_updates",
        )
        load_literal = sql.string(load_name)
        audit_exprs = {
            "first_load": f"coalesce(first_load, {load_literal})",
            "last_load": load_literal,
            "n_updates": "coalesce(n_updates + 1, 0)",
        }
        changes = (
            incoming.join(stored, sql.columns("session_id <=> stored_id"), "left")
            .filter("stored_line_no IS NULL OR line_no > stored_line_no")
            .withColumns(sql.to_named_columns(audit_exprs))
        )
        self.table.upsert(changes, load_name)

    def read(self) -> DataFrame:
        """Return each session's current row, the loads that inserted and last updated it, and its update count."""
        return self.table.read()


class PredictionStore:
    """A predictions table that is updated incrementally, without rereading historical hits.

    Each load writes cumulative hit value counts for the sessions it affects. A session's score is stored with its
    source row and the name of that load, so a later load reads only the partitions that its sessions reference.
    Hits may arrive before their session, which until then has no ``line_no`` and no score. Frequent categories are
    fitted on the first load only, so that a later load cannot change an unaffected session.
    """

    VISIT = ("line_no", "visit_datetime", *features.SESSION_ATTRIBUTES)
    SCHEMA = (
        "session_id string, line_no bigint, visit_datetime timestamp_ntz, visit_number int, utm_medium string, "
        "device_category string, geo_country string, geo_city string, "
        "proba double, y_hat int, first_load string, last_load string"
    )

    def __init__(self, spark: SparkSession, folder: str, release: Release) -> None:
        self.spark = spark
        self.folder = folder
        self.release = release
        self.table = KeyedTable(
            spark, join_path(folder, "predictions"), "session_id", self.SCHEMA
        )

    def merge(self, load_name: str, sessions: DataFrame, hits: DataFrame) -> None:
        """Score and upsert the sessions that a load inserts, updates or has hits for. Skips loads already merged."""
        if self.table.has_label(load_name):
            return
        incoming = features.get_latest_sessions(sessions)
        categories_path = join_path(self.folder, KEPT_CATEGORIES_FILE)
        if self.table.last_label() is None:
            affected = self._first_visits(
                incoming, activity.count_session_values(hits), load_name
            )
            releases.write_category_map(
                self.spark,
                categories_path,
                pooling.fit_frequent_categories(affected.filter("line_no IS NOT NULL")),
            )
        else:
            affected = self._touched_visits(
                incoming,
                materialize(activity.count_session_values(hits), "load-tallies"),
                load_name,
            )
        visits = features.with_model_features(
            affected.filter("line_no IS NOT NULL"),
            releases.read_category_map(self.spark, categories_path),
        )
        load_literal = sql.string(load_name)
        scored = scoring.score(visits, self.release).withColumns(
            sql.to_named_columns(
                {"first_load": f"coalesce(first_load, {load_literal})"}
            )
        )
        pending = affected.filter("line_no IS NULL").select("session_id")
        self.table.upsert(
            union_all([scored, pending]).selectExpr(
                "*", f"{load_literal} AS last_load"
            ),
            load_name,
        )

    def read(self) -> DataFrame:
        """Return the predictions with their outcome in the latest load: inserted, updated or untouched."""
        latest_load = sql.string(self.table.last_label() or "")
        outcome_expr = f"CASE {latest_load} WHEN first_load THEN 'inserted' WHEN last_load THEN 'updated' ELSE 'untouched' END"
        scored = self.table.read().filter("line_no IS NOT NULL")
        return scored.selectExpr(
            "session_id", "proba", "y_hat", f"{outcome_expr} AS outcome"
        )

    def _first_visits(
        self, incoming: DataFrame, value_counts: DataFrame, load_name: str
    ) -> DataFrame:
        visits = activity.with_activity(
            incoming, self._store_tallies(value_counts, load_name), "full"
        )
        return materialize(visits, "visits").selectExpr(
            "*", "string(NULL) AS first_load"
        )

    def _touched_visits(
        self, incoming: DataFrame, new_counts: DataFrame, load_name: str
    ) -> DataFrame:
        """Return the sessions affected by a load, with their cumulative activity across all loads."""
        affected = materialize(
            self._touched_sessions(incoming, new_counts), "touched-sessions"
        )
        existing = affected.filter("last_load IS NOT NULL")
        total_counts = new_counts
        if loads := [
            row.last_load for row in existing.select("last_load").distinct().collect()
        ]:
            join_key = "to_json(array(last_load, session_id)) AS place"
            stored_counts = union_all(
                self._tallies(load).selectExpr("*", f"{sql.string(load)} AS last_load")
                for load in loads
            )
            previous_counts = join_lookup(
                stored_counts.selectExpr("*", join_key),
                existing.selectExpr(join_key),
                "place",
                "left_semi",
            )
            total_counts = (
                union_all([previous_counts, new_counts])
                .groupBy(*activity.VALUE_COUNTS_KEY)
                .agg(*sql.columns("sum(n) AS n"))
            )
        return activity.with_activity(
            affected.drop("last_load"), self._store_tallies(total_counts, load_name)
        )

    def _touched_sessions(
        self, incoming: DataFrame, new_counts: DataFrame
    ) -> DataFrame:
        """Return the current row of each session that receives a newer row or new hits."""
        visit_struct = f"struct({', '.join(self.VISIT)}) AS visit"
        updates = union_all(
            [
                incoming.selectExpr("session_id", visit_struct),
                new_counts.selectExpr("session_id", "true AS has_new_hits"),
            ]
        )
        updates = materialize(
            updates.groupBy("session_id").agg(
                *sql.columns(
                    "max(visit) AS offered", "max(has_new_hits) AS has_new_hits"
                )
            ),
            "load-news",
        )
        stored = self.table.read(keys=updates).selectExpr(
            "session_id AS stored_id", visit_struct, "first_load", "last_load"
        )
        is_newer = "offered IS NOT NULL AND (visit.line_no IS NULL OR offered.line_no > visit.line_no)"
        return (
            updates.join(stored, sql.columns("session_id <=> stored_id"), "left")
            .filter(f"{is_newer} OR has_new_hits")
            .selectExpr(
                "session_id",
                f"IF({is_newer}, offered, visit) AS visit",
                "first_load",
                "last_load",
            )
            .select("session_id", "visit.*", "first_load", "last_load")
        )

    def _store_tallies(self, total_counts: DataFrame, load_name: str) -> DataFrame:
        """Write a load's value counts and return their per-session summary."""
        write_table(total_counts, self._tally_folder(load_name))
        return activity.summarise_sessions(self._tallies(load_name))

    def _tally_folder(self, load_name: str) -> str:
        return join_path(
            self.folder, "tallies", f"load={escape_path_segment(load_name)}"
        )

    def _tallies(self, load_name: str) -> DataFrame:
        return self.spark.read.schema(activity.VALUE_COUNTS_SCHEMA).parquet(
            self._tally_folder(load_name)
        )


def backfill(
    sessions: DataFrame,
    hits: DataFrame,
    release: Release,
    archive_dir: str,
    months: Sequence[str] | None = None,
) -> None:
    """Score each month of visits as a separate batch, and archive it as run yyyy-MM or 'undated'.

    Frequent location and car categories are fitted per month, with all months computed in the same passes.
    If ``months`` is given, only those runs are recomputed and the other partitions are left unchanged.
    """
    run_id_expr = (
        f"coalesce({calendar.format_year_month('visit_datetime')}, 'undated') AS run_id"
    )
    visits = features.materialize_visits(sessions, hits).selectExpr("*", run_id_expr)
    if months is not None:
        visits = visits.filter(sql.is_in("run_id", months))
    model_features = features.with_model_features(
        visits, pooling.fit_frequent_categories(visits, per="run_id"), per="run_id"
    )
    predictions.archive_runs(
        scoring.score(model_features, release).select(
            "run_id", "session_id", "proba", "y_hat"
        ),
        archive_dir,
    )
