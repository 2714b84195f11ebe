"""Tests for feature encoding, ensemble members, blending and release serialization."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest

from tests.support import (
    TOY_ENCODER,
    TOY_RELEASE,
    assert_same_rows,
    reference_blended_probability,
    frame,
    get_physical_plan,
)
from visitcast.core.frames import create_local_df
from visitcast.model import categories
from visitcast.model.members import Leaf, EnsembleMember, Split
from visitcast.model.release import Release, ReleaseError
from visitcast.model.settings import Thresholds, parse_weights, normalize_weights
from visitcast.operators import encoding, monitoring, scoring
from visitcast.schemas import FEATURES, MEMBERS, RELEASES
from visitcast.sources import releases
from visitcast.sources.tables import Tables


def collect_encoded_features(df, encoder=TOY_ENCODER):
    vectors_df = encoding.encode(df, encoder).selectExpr(
        "id", encoding.feature_vector_expr(encoder)
    )
    return [dict(zip(FEATURES, vector)) for _, vector in sorted(vectors_df.collect())]


def test_string_columns_are_imputed_clipped_and_frequency_encoded(spark):
    schema = "id int, visit_number string, visit_hour string, is_push string, utm_medium string, note string"
    records = [
        (0, "99", "-inf", "1", "cpc"),
        (1, "12d", "NaN", None, "CPC"),
        (2, "-4", " 30 ", "0", ""),
    ]
    columns = ("id", "visit_number", "visit_hour", "is_push", "utm_medium")
    vectors = collect_encoded_features(
        frame(spark, schema, (dict(zip(columns, record)) for record in records))
    )
    defaults = dict.fromkeys(FEATURES, 0.0) | {"events_in_session": 3.0}
    assert vectors == [
        defaults | {"visit_number": 30, "visit_hour": -math.inf, "utm_medium": 0.6},
        defaults | {"visit_number": 2, "visit_hour": 14},
        defaults | {"visit_number": 1, "visit_hour": 30, "utm_medium": 0.1},
    ]


def test_typed_columns_are_encoded_like_string_columns(spark):
    df = frame(
        spark,
        "id int, visit_hour double, is_paid boolean",
        [{"visit_hour": math.nan, "is_paid": True}],
    )
    assert collect_encoded_features(df) == [
        {name: TOY_ENCODER.when_missing(name) for name in FEATURES} | {"is_paid": 1.0}
    ]


def test_large_frequency_maps_use_join_and_same_storage_format(spark, tmp_path):
    freq_maps = {
        "utm_medium": {f'm"{n}': n / 50_000 for n in range(50_000)},
        "geo_city": {"": 1e-9, "Я\n}": 0.5},
    }
    releases.write_encoder(
        spark,
        str(tmp_path),
        replace(
            TOY_ENCODER, shares=categories.category_map_from_dict(spark, freq_maps)
        ),
    )
    params_json, freq_maps_json = (
        (tmp_path / name).read_text()
        for name in (releases.PARAMS_FILE, releases.FREQ_MAPS_FILE)
    )
    assert json.loads(freq_maps_json) == freq_maps

    registry_df = frame(
        spark,
        RELEASES,
        [
            {
                "model_version": "v",
                "prep_params": params_json,
                "freq_maps": freq_maps_json,
            }
        ],
    )
    mediums = ['m"5', 'm"40000', "new", None]
    df = frame(
        spark,
        "id int, utm_medium string",
        ({"id": n, "utm_medium": m} for n, m in enumerate(mediums)),
    )
    for loaded_encoder in (
        releases.read_encoder(spark, str(tmp_path)),
        releases.encoder_from_table(registry_df, "v"),
    ):
        assert isinstance(loaded_encoder.shares, categories.TableMap)
        assert [
            vector["utm_medium"]
            for vector in collect_encoded_features(df, loaded_encoder)
        ] == [0.0001, 0.8, 0, 0]


def generate_random_tree(rng, depth):
    if depth == 0 or rng.random() < 0.05:
        return Leaf(rng.normal(0, 0.2))
    left = generate_random_tree(rng, depth - 1)
    right = generate_random_tree(rng, depth - 1)
    return Split(int(rng.integers(28)), float(rng.integers(1, 4)), left, right)


@pytest.mark.parametrize(
    ("trees", "depth", "uses_arrow"), [(6, 4, False), (12, 10, True)]
)
def test_small_and_large_ensembles_match_reference_tree_traversal(
    spark, trees, depth, uses_arrow
):
    rng = np.random.default_rng(depth)
    curve = ((0.2, 0.0), (0.5, 0.1), (0.8, 0.9))
    members = tuple(
        EnsembleMember(
            name, tuple(generate_random_tree(rng, depth) for _ in range(trees)), curve
        )
        for name in MEMBERS
    )
    release = Release("random", TOY_ENCODER, members, {"cat": 1, "xgb": 2, "lgb": 5})
    # Integer values cover the boundary case where a feature equals the split threshold.
    vectors = rng.integers(0, 4, (300, 28)).astype(float).tolist()
    schema = ", ".join(["id int", *(f"{name} double" for name in TOY_ENCODER.outputs)])
    encoded_df = create_local_df(
        spark, ((row_id, *vector) for row_id, vector in enumerate(vectors)), schema
    )
    scored_df = scoring.score_encoded(encoded_df, release).select("id", "proba")
    assert [proba for _, proba in sorted(scored_df.collect())] == pytest.approx(
        [reference_blended_probability(release, vector) for vector in vectors],
        abs=1e-12,
    )
    assert ("Python" in get_physical_plan(scored_df)) == uses_arrow


def test_only_xgb_and_lgb_scores_are_clipped(spark):
    records = [("cat", 0.0), ("xgb", 0.0), ("lgb", 1.0), ("forest", 1.0)]
    scores_df = create_local_df(spark, records, "member_name string, raw_score double")
    result_df = scoring.with_calibrated_scores(
        scores_df, {"xgb": ((0.0, 0.0), (1e-8, 1.0))}
    ).select("member_name", "calibrated")
    assert_same_rows(
        result_df.collect(),
        [("cat", 0.0), ("xgb", 0.1), ("lgb", 1 - 1e-9), ("forest", 1.0)],
    )


def test_mode_selects_inclusive_threshold(spark):
    release = Release(
        "even",
        TOY_ENCODER,
        (EnsembleMember("cat", (Leaf(0.0),)),),
        thresholds=Thresholds(0.6, 0.5),
    )
    expected_by_mode = dict.fromkeys(["hi-recall", "HI_Recall"], 1)
    expected_by_mode |= dict.fromkeys(
        ["bestF1", "hirecall", " hi_recall", "hi_recall\n", "", None], 0
    )
    df = frame(spark, "mode string", ({"mode": mode} for mode in expected_by_mode))
    assert {
        row.mode: row.y_hat for row in scoring.score(df, release, "mode").collect()
    } == expected_by_mode


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            '{"weights": {"CatBoost_calibrated": 1, "lightgbm": "3", "xgb": 4}}',
            (0.25, 0.75),
        ),
        (
            '{"CAT": 2, "cat": true, "lgb": 2, "lgb": "tbd", "LightGBM": 9, "forest": 1}',
            (0.5, 0.5),
        ),
        ('{"cat": 1, "Cat": 3, "lgb": "NaN"}', (1.0, 0.0)),
        ('{"cat": 1, "lgb": 3, "xgb": -4}', (0.5, 0.5)),
        ('{"xgb": 1}', (0.5, 0.5)),
        ('{"weights": [1], "cat": 1}', (0.5, 0.5)),
        ('{"cat": 0.', (0.5, 0.5)),
        (None, (0.5, 0.5)),
    ],
)
def test_weights_are_normalized_over_active_members(text, expected):
    assert (
        tuple(normalize_weights(parse_weights(text), ["cat", "lgb"]).values())
        == expected
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('{"thr_bestF1_valid": 0.12, "thr_highRecall_valid": 0.056}', (0.12, 0.056)),
        (
            '{"thr_bestF1_valid": 0.4, "bestF1": "0.25", "hi_recall": null, "hi-recall": 0.1}',
            (0.25, 0.5),
        ),
        ('{"bestF1": 0}', (0.0, 0.5)),
        ("[0.1]", (0.5, 0.5)),
        (None, (0.5, 0.5)),
    ],
)
def test_thresholds_are_parsed_from_first_present_key(text, expected):
    assert Thresholds.parse(text) == Thresholds(*expected)


def test_empty_or_missing_release_raises(spark, small_data_dir, tmp_path):
    with pytest.raises(ReleaseError, match="no member"):
        TOY_RELEASE.only([])
    with pytest.raises(ReleaseError, match="no release"):
        Tables(spark, small_data_dir).release("v0")
    with pytest.raises(ReleaseError, match="does not exist"):
        releases.read_release(spark, str(tmp_path))


def test_release_round_trips_and_supports_manual_edits(spark, live_release, tmp_path):
    releases.write_release(spark, str(tmp_path), live_release)
    assert releases.read_release(spark, str(tmp_path)) == live_release
    (tmp_path / releases.THRESHOLDS_FILE).write_text(
        json.dumps({"bestF1": 0.3}), encoding="utf-8-sig"
    )
    assert releases.read_release(spark, str(tmp_path)).thresholds == Thresholds(
        0.3, 0.5
    )


def test_top_categories_returns_at_least_one_row_and_rejects_unknown_features(spark):
    frequencies_df = TOY_ENCODER.shares.frame(spark)
    assert monitoring.top_categories(frequencies_df, 0, "utm_medium").collect() == [
        ("utm_medium", 1, "cpc", 0.6)
    ]
    with pytest.raises(ValueError, match="visit_hour"):
        monitoring.top_categories(frequencies_df, 3, "visit_hour")
