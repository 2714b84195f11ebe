"""Shared test helpers."""

import io
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import datetime

import duckdb
import numpy as np
from pyspark.sql.types import StructType

from visitcast import schemas
from visitcast.core.frames import create_local_df
from visitcast.model.categories import InlineMap
from visitcast.model.members import Leaf, EnsembleMember, Split
from visitcast.model.release import Encoder, Release
from visitcast.model.settings import Thresholds
from visitcast.sources.tables import TABLE_SCHEMAS

LANDING_TIME = datetime(2021, 7, 1)

# A model small enough to verify by hand.
TOY_ENCODER = Encoder(
    medians={"visit_number": 2.0, "visit_hour": 14.0, "events_in_session": 3.0},
    bounds={
        "visit_number": (1.0, 30.0),
        "events_in_session": (0.0, 50.0),
        "is_push": (0.0, 0.0),
    },
    shares=InlineMap(
        {"utm_medium": {"cpc": 0.6, "email": 0.3, "": 0.1}, "geo_city": {"Moscow": 0.5}}
    ),
)
TOY_RELEASE = Release(
    "toy",
    TOY_ENCODER,
    (
        EnsembleMember(
            "cat", (Split(0, 3.0, Leaf(-2.0), Leaf(1.0)),), ((0.1, 0.0), (0.9, 0.8))
        ),
        EnsembleMember(
            "xgb",
            (
                Split(11, 2.0, Leaf(-3.0), Leaf(-1.0)),
                Split(20, 0.5, Leaf(0.0), Leaf(1.5)),
            ),
        ),
    ),
    {"cat": 1.0, "xgb": 3.0},
    Thresholds(best_f1=0.4, high_recall=0.1),
)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with one view per input table."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def frame(spark, schema, records):
    """Create a multi-partition DataFrame from dicts, filling missing columns with null."""
    names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, ([record.get(name) for name in names] for record in records), schema
    ).repartition(3)


def create_sessions_df(spark, records):
    """Create a DataFrame of ingested sessions, with ``line_no`` defaulting to each record's 1-based position."""
    numbered = (
        {"line_no": line_no, "loaded_at": LANDING_TIME, **record}
        for line_no, record in enumerate(records, 1)
    )
    return frame(spark, schemas.SESSIONS, numbered)


def create_hits_df(spark, records):
    """Create a DataFrame of ingested hits."""
    return frame(
        spark,
        schemas.HITS,
        ({"loaded_at": LANDING_TIME, **record} for record in records),
    )


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate a SQL expression with ``values`` as column ``x`` and return the results in input order."""
    df = frame(
        spark,
        f"id int, x {data_type}",
        ({"id": index, "x": value} for index, value in enumerate(values)),
    )
    return [
        result
        for _, result in sorted(
            df.selectExpr("id", expression).collect(), key=lambda row: row.id
        )
    ]


def collect_by_key(df, key):
    """Collect a DataFrame into a dict indexed by the ``key`` column, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df):
    """Return the physical plan printed by ``df.explain()``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with the stage metrics of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    ids = {
        stage
        for job in jvm_sc.statusTracker().getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Jobs also list skipped stages, which Spark evicts first when it reaches its stage retention limit.
    executed_ids = (
        info.stageId
        for info in map(tracker.getStageInfo, ids)
        if info and info.numCompletedTasks
    )
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, executed_ids))


def get_file_mtimes(directory):
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def assert_same_rows(actual, expected):
    """Assert that the rows match regardless of order, comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _close(left, right)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def assert_matches_sql(df, connection, query):
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = connection.sql(query)
    assert df.columns == list(expected.columns)
    assert_same_rows(df.collect(), expected.fetchall())


def predict_tree(tree, vector):
    """Traverse the tree for one feature vector and return the leaf value."""
    while isinstance(tree, Split):
        tree = tree.below if vector[tree.feature] < tree.threshold else tree.other
    return tree.value


def reference_blended_probability(release, vector):
    """Compute the ensemble probability for one encoded vector without Spark."""
    total = 0.0
    for member in release.members:
        raw = 1 / (
            1 + math.exp(-sum(predict_tree(tree, vector) for tree in member.trees))
        )
        total += release.weights[member.name] * (
            np.interp(raw, *zip(*member.curve)) if member.curve else raw
        )
    return total


def roc_auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    return np.mean(
        [
            np.mean(negatives < score) + np.mean(negatives == score) / 2
            for score in scores[labels == 1]
        ]
    )


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, (float, list))]
    return exact, [value for value in row if isinstance(value, float)]


def _close(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right
