"""Incrementally update session activity and scores from a stream of hits.

As in the batch job, aggregation has two stages: count each value per session, then summarise those counts per
session. Both stages keep one compact row per key in Spark's state store. A micro-batch therefore touches only
its own keys and never rescans history, and a crawler session's state row is no larger than any other.

The first stage emits a running count whenever it changes, so the second receives the same key many times.
Results remain exact because counts increase monotonically: the second stage takes maxima and counts a
distinct value only when ``is_new`` is true.

Updating value counts is the bottleneck, so they are kept only for cars and uncommon actions. Events are counted
directly in the session's state row, which tracks the most common actions in a bitmask.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from visitcast.core.frames import union_all
from visitcast.core.session import get_unset_defaults
from visitcast.core.storage import join_path, list_names, read_text, write_json
from visitcast.functions import sql
from visitcast.model.release import Release
from visitcast.operators import activity, features, scoring
from visitcast.operators.sessions import with_visit_datetime
from visitcast.streaming.job import UpsertJob, inspect_backlog, aggregate_cumulatively

# Limited by the number of bits in a bigint.
MAX_BITMASK_ACTIONS = 64
LAYOUT_FILE = "layout.json"

# Limits task memory: a task holds several copies of every key that a micro-batch updates in its state partition.
HITS_PER_PARTITION = 500_000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Use snapshots for availableNow jobs, which would otherwise replay the changelog row by row on every start.
SNAPSHOT_CHECKPOINT_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false"
}

_ACTIVITY_MEASURES = activity.summary_aggregates(is_new="is_new")
_SESSION_MEASURES = {
    **_ACTIVITY_MEASURES,
    "target": "coalesce(max(converts), 0)",
    "events_in_session": "count_if(is_event)",
    "unique_event_types": f"{_ACTIVITY_MEASURES['unique_event_types']} + coalesce(bit_count(bit_or(action_bit)), 0)",
}


class _StateLayout(NamedTuple):
    """The bitmask actions and minimum state partition count, both fixed once the first micro-batch runs."""

    common_actions: Sequence[str] = ()
    min_partitions: int = 0


class _SessionJob(UpsertJob):
    """Base class for streaming jobs that aggregate hits into one row per session."""

    KEY = "session_id"

    def _settings(self) -> dict[str, str]:
        checkpoint_conf = (
            {}
            if self.every
            else get_unset_defaults(self.spark, SNAPSHOT_CHECKPOINT_CONF)
        )
        num_partitions = max(
            int(self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            self._layout().min_partitions,
        )
        return (
            super()._settings()
            | checkpoint_conf
            | {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
        )

    def _changes(self, hits: DataFrame) -> DataFrame:
        """Return the input to the session aggregation: updated value counts plus one narrow row per hit."""
        if not list_names(self.spark, join_path(self.checkpoint_dir, "offsets")):
            self._choose_layout(hits)
        action_position = f"int(array_position({sql.strings(self._layout().common_actions)}, string(event_action)))"
        unpivoted_hits = activity.unpivot_hits(
            hits,
            (
                f"IF({action_position} = 0, event_action, NULL)",
                *activity.COUNTED_COLUMNS[1:],
            ),
        )
        value_counts = aggregate_cumulatively(
            unpivoted_hits.filter("value IS NOT NULL"),
            activity.VALUE_COUNTS_KEY,
            "count(*) AS n",
        )
        events = hits.filter("session_id IS NOT NULL").selectExpr(
            "string(session_id) AS session_id",
            "loaded_at",
            "event_action IS NOT NULL AS is_event",
            f"{sql.flag(sql.is_in('event_action', activity.TARGET_ACTIONS))} AS converts",
            f"IF({action_position} > 0, shiftleft(1L, {action_position} - 1), 0L) AS action_bit",
        )
        return union_all([value_counts, events])

    def _choose_layout(self, hits: DataFrame) -> None:
        """Derive the state layout from the initial backlog and save it. It affects performance only, not results."""
        layout = (
            inspect_backlog(
                hits.select("event_action"), _fit_state_layout, self.checkpoint_dir
            )
            or _StateLayout()
        )
        write_json(
            self.spark, join_path(self.checkpoint_dir, LAYOUT_FILE), layout._asdict()
        )

    def _layout(self) -> _StateLayout:
        layout_json = read_text(self.spark, join_path(self.checkpoint_dir, LAYOUT_FILE))
        if layout_json is None:
            raise FileNotFoundError(
                f"{self.checkpoint_dir} cannot be resumed without its {LAYOUT_FILE}"
            )
        return _StateLayout(**json.loads(layout_json))


class SessionActivity(_SessionJob):
    """Maintains the conversion label, event counts and car interest of every session that has hits."""

    SCHEMA = (
        "session_id string, target int, events_in_session bigint, unique_event_types bigint, car_brand string, "
        "car_model string, n_brands bigint, n_models bigint, any_car_detail int, last_loaded_at timestamp_ntz"
    )

    def start(self, hits: DataFrame) -> StreamingQuery:
        """Start aggregating a stream of hits by session."""
        measures = {**_SESSION_MEASURES, "last_loaded_at": "max(loaded_at)"}
        return self._on_change(
            _aggregate_by_session(self._changes(hits), measures), self._upsert
        )


class SessionScores(_SessionJob):
    """Maintains a conversion score per session, based on its latest exported row and all its hits so far.

    A stream has no complete dataset from which to compute the top locations and cars, so the categories known to
    the release's encoder are used. Hits may arrive before their session row; the session is scored once it arrives.
    """

    SCHEMA = "session_id string, line_no bigint, events_in_session bigint, proba double, y_hat int"

    def start(
        self, sessions: DataFrame, hits: DataFrame, release: Release
    ) -> StreamingQuery:
        """Start scoring sessions from a stream of session rows and a stream of hits.

        The state does not depend on the release. After a restart with a new release, each session is
        rescored on its next update.
        """
        visit_expr = f"struct({', '.join(features.SESSION_ORDER + features.SESSION_ATTRIBUTES)}) AS visit"
        session_rows = sessions.filter("session_id IS NOT NULL").selectExpr(
            "session_id", visit_expr
        )
        has_hits = "bit_or(action_bit) IS NOT NULL"
        nullable_car_measures = {
            name: f"IF({has_hits}, {_SESSION_MEASURES[name]}, NULL)"
            for name in activity.CAR_INTEREST_COLUMNS
        }
        measures = {
            **_SESSION_MEASURES,
            **nullable_car_measures,
            "visit": "max_by(visit, visit.line_no)",
        }

        def score_and_upsert(updates: DataFrame, batch_id: int) -> None:
            visits = with_visit_datetime(
                updates.filter("visit IS NOT NULL").select("*", "visit.*")
            )
            self._upsert(
                scoring.score(
                    features.with_model_features(visits, release.encoder.shares),
                    release,
                ),
                batch_id,
            )

        return self._on_change(
            _aggregate_by_session(
                union_all([self._changes(hits), session_rows]), measures
            ),
            score_and_upsert,
        )


def _fit_state_layout(hits: DataFrame) -> _StateLayout:
    action_counts = (
        hits.selectExpr("string(event_action) AS action")
        .dropna()
        .groupBy("action")
        .count()
    )
    top_actions = (
        action_counts.orderBy(desc("count"), "action")
        .limit(MAX_BITMASK_ACTIONS)
        .collect()
    )
    return _StateLayout(
        [row.action for row in top_actions],
        math.ceil(hits.count() / HITS_PER_PARTITION),
    )


def _aggregate_by_session(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    return df.groupBy("session_id").agg(
        *sql.columns(*(f"{expr} AS {name}" for name, expr in measures.items()))
    )
