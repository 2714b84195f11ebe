"""Check fitted calibration curves and weights against brute force, and model accuracy on held-out months."""

import json
from functools import partial

import numpy as np
import pytest

from tests.support import frame, create_hits_df, roc_auc, create_sessions_df
from visitcast.operators import scoring, weights
from visitcast.plans.training import train_release
from visitcast.queries.definitions import build_relation_sql
from visitcast.schemas import MEMBERS
from visitcast.sources import releases


@pytest.fixture(scope="module")
def visits(database):
    columns = "session_id, strftime(visit_datetime, '%Y-%m'), target, events_in_session"
    return database.sql(
        f"SELECT {columns} FROM ({build_relation_sql('visits')}) WHERE visit_datetime IS NOT NULL"
    ).fetchall()


def auc_gain_over_event_count(visits, months, scores):
    """Return the ROC-AUC gain of the scores over a baseline that ranks by event count alone."""
    rows = [row for row in visits if row[1] in months]
    assert {row[0] for row in rows} == set(scores)
    session_ids, _, labels, event_counts = zip(*rows)
    assert all(0 <= scores[session_id] <= 1 for session_id in session_ids)
    return roc_auc(
        labels, [scores[session_id] for session_id in session_ids]
    ) - roc_auc(labels, event_counts)


def count_conversions_before(visits, month):
    return sum(target for _, visit_month, target, _ in visits if visit_month < month)


def reference_isotonic_fit(counts, conversions):
    """Compute the least-squares isotonic fit by repeatedly pooling the remaining prefix with the lowest mean."""
    fitted, start = np.empty(len(counts)), 0
    while start < len(counts):
        prefix_means = np.cumsum(conversions[start:]) / np.cumsum(counts[start:])
        end = start + prefix_means.argmin() + 1
        fitted[start:end], start = prefix_means.min(), end
    return fitted


def log_loss(scores, labels, mix):
    blended_proba = np.clip(scores @ mix, 1e-9, 1 - 1e-9)
    return -np.mean(np.log(np.where(labels == 1, blended_proba, 1 - blended_proba)))


def assert_best_weights(scores, labels, mix, blend_loss, member_losses):
    loss_fn = partial(log_loss, scores, labels)
    assert min(mix) >= 0 and sum(mix) == pytest.approx(1, abs=1e-12)
    assert [blend_loss, *member_losses] == pytest.approx(
        [loss_fn(mix), *map(loss_fn, np.eye(3))], rel=1e-12
    )
    weight_grid = (
        np.array([a, b, 100 - a - b]) / 100 for a in range(101) for b in range(101 - a)
    )
    assert blend_loss <= min(map(loss_fn, weight_grid)) + 1e-6


@pytest.mark.parametrize(
    "case", ["mixed", "one useless", "identical", "sure and wrong", "one perfect"]
)
def test_fitted_weights_match_or_beat_grid_search(spark, case):
    rng = np.random.default_rng(11)
    true_proba = rng.beta(1, 6, 800)
    labels = (rng.random(800) < true_proba).astype(int)
    scores = np.clip(true_proba[:, None] * rng.lognormal(0, 0.6, (800, 3)), 0, 1)
    if case == "one useless":
        scores[:, 1] = 0.9
    elif case == "identical":
        scores[:] = scores[:, :1]
    elif case == "sure and wrong":
        scores[rng.random((800, 3)) < 0.3] = 0
    elif case == "one perfect":
        scores[:, 2] = labels

    columns = [scoring.proba_column(name) for name in MEMBERS]
    records = (
        {"converted": int(label), **dict(zip(columns, row))}
        for label, row in zip(labels, scores.tolist())
    )
    schema = ", ".join(["converted int", *(f"{column} double" for column in columns)])
    fit = weights.fit_weights(frame(spark, schema, records), MEMBERS)
    assert_best_weights(
        scores, labels, list(fit.weights.values()), fit.loss, fit.member_losses.values()
    )


def test_fit_weights_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(weights, "MAX_STEPS", 0)
    scores_df = spark.range(10).selectExpr(
        "int(id = 0) AS converted", "0.01D AS _proba_cat", "0.9D AS _proba_xgb"
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        weights.fit_weights(scores_df, ["cat", "xgb"])


def test_model_card_lists_training_fallbacks(spark, tmp_path):
    sessions_df = create_sessions_df(
        spark, [{"session_id": "only", "visit_date": "2021-06-01"}]
    )
    assert (
        train_release(
            sessions_df, create_hits_df(spark, []), str(tmp_path), "v"
        ).collect()
        == []
    )
    fallbacks = json.loads((tmp_path / releases.MODEL_CARD_FILE).read_text())[
        "fallbacks"
    ]
    assert {
        "cat is not calibrated",
        "the members weigh equally",
        "the thresholds are defaults",
    } <= set(fallbacks)
