"""Tests for Shapley values against a brute-force permutation average and the ensemble members' scores."""

import math
from itertools import permutations

import numpy as np
import pytest

from tests.support import TOY_ENCODER, frame, get_physical_plan, predict_tree
from visitcast.model.members import Leaf, EnsembleMember, Split
from visitcast.model.release import Release
from visitcast.operators.attribution import compute_attributions
from visitcast.queries import scoring
from visitcast.schemas import FEATURES

BASELINE = [TOY_ENCODER.when_missing(name) for name in FEATURES]
USED_FEATURE_INDICES = (1, 2, 3, 4)


def generate_random_tree(rng, depth):
    if depth == 0 or rng.random() < 0.1:
        return Leaf(rng.normal())
    left = generate_random_tree(rng, depth - 1)
    right = generate_random_tree(rng, depth - 1)
    return Split(
        int(rng.choice(USED_FEATURE_INDICES)),
        float(rng.choice([-1, 0, 1, 14, 15])),
        left,
        right,
    )


def test_attributions_equal_mean_marginal_contributions_over_all_permutations(spark):
    rng = np.random.default_rng(1)
    trees = (Leaf(0.3), *(generate_random_tree(rng, 6) for _ in range(3)))
    values = rng.choice(
        [-math.inf, -1, 0, 0.5, 1, 14, 15, math.inf], (40, len(USED_FEATURE_INDICES))
    ).tolist()
    names = [FEATURES[feature] for feature in USED_FEATURE_INDICES]
    df = frame(
        spark,
        ", ".join(f"{name} double" for name in names),
        (dict(zip(names, row)) for row in values),
    )
    for row in compute_attributions(
        df, Release("random", TOY_ENCODER, (EnsembleMember("xgb", trees),)), *names
    ).collect():
        expected = np.zeros(len(FEATURES))
        for order in permutations(USED_FEATURE_INDICES):
            vector = list(BASELINE)
            for feature in order:
                expected[feature] -= sum(predict_tree(tree, vector) for tree in trees)
                vector[feature] = row[FEATURES[feature]]
                expected[feature] += sum(predict_tree(tree, vector) for tree in trees)
        assert row.contributions == pytest.approx(
            expected / math.factorial(len(USED_FEATURE_INDICES)), abs=1e-12
        )


def test_attributions_are_additive_for_every_session_without_shuffle(
    spark, small_data_dir, live_release
):
    vectors = {
        row.session_id: row.features
        for row in scoring.encode_feature_table(spark, small_data_dir).collect()
    }
    baseline = [live_release.encoder.when_missing(name) for name in FEATURES]
    trees = {member.name: member.trees for member in live_release.members}
    result = scoring.feature_attribution(spark, small_data_dir)
    assert "Exchange" not in get_physical_plan(result)
    rows = result.collect()
    assert len(rows) == len({row[:2] for row in rows}) == len(vectors) * len(trees)
    for session_id, name, base_log_odds, log_odds, contributions in rows:
        outputs = [
            sum(predict_tree(tree, vector) for tree in trees[name])
            for vector in (baseline, vectors[session_id])
        ]
        assert [base_log_odds, log_odds, sum(contributions)] == pytest.approx(
            [*outputs, outputs[1] - outputs[0]], abs=1e-12
        )
        assert not any(
            shap
            for shap, value, base in zip(contributions, vectors[session_id], baseline)
            if value == base
        )
