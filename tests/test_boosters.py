"""Tests for loading ensemble members from XGBoost, LightGBM and CatBoost files, using small handwritten models."""

import json
import math
import pickle
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle

from tests.support import TOY_ENCODER, collect_by_key, frame, predict_tree
from visitcast.model.release import ReleaseError
from visitcast.operators import encoding, scoring
from visitcast.queries.inputs import session_features
from visitcast.queries.scoring import score_model_folders
from visitcast.sources import boosters, native, releases
from visitcast.sources.tables import Tables

XGBOOST_TREE = {
    "left_children": [1, -1, -1],
    "right_children": [2, -1, -1],
    "split_indices": [0, 0, 0],
    "split_conditions": [0.1, -1.0, 2.0],
    "split_type": [0, 0, 0],
}
XGBOOST = {
    "learner": {
        "objective": {"name": "binary:logistic"},
        "learner_model_param": {"base_score": "[2E-1]"},
        "gradient_booster": {"name": "gbtree", "model": {"trees": [XGBOOST_TREE]}},
    }
}
LIGHTGBM = """tree
version=v4
objective=binary sigmoid:2

Tree=0
num_leaves=3
split_feature=0 1
threshold=1.5 0.25
decision_type=2 10
left_child=-1 -2
right_child=1 -3
leaf_value=0.1 0.2 0.4

Tree=1
num_leaves=1
split_feature=
leaf_value=-1

end of trees

feature_importances:
Column_0=1
"""
CATBOOST = {
    "scale_and_bias": [2, [-1]],
    "oblivious_trees": [
        {
            "splits": [
                {"float_feature_index": 0, "border": 0.1},
                {"float_feature_index": 1, "border": 5},
            ],
            "leaf_values": [0, 1, 2, 3],
        }
    ],
}


def predict_log_odds(trees, *vector):
    return sum(predict_tree(tree, vector) for tree in trees)


def test_splits_reproduce_float32_comparisons():
    xgb = boosters.xgboost_trees(json.dumps(XGBOOST))
    cat = boosters.catboost_trees(json.dumps(CATBOOST))
    border = np.float32(0.1)
    midpoints = [
        (float(border) + float(np.nextafter(border, np.float32(side)))) / 2
        for side in (0, 1)
    ]
    for value in [
        0.0,
        0.1,
        1.0,
        *midpoints,
        *(math.nextafter(point, side) for point in midpoints for side in (0, 1)),
    ]:
        assert predict_log_odds(xgb, value) == pytest.approx(
            math.log(0.25) + (-1 if np.float32(value) < border else 2)
        )
        assert predict_log_odds(cat, value, 6) == (
            5 if np.float32(value) > border else 3
        )


def test_lightgbm_goes_left_on_equality():
    trees = boosters.lightgbm_trees(LIGHTGBM.encode())
    assert [
        predict_log_odds(trees, *vector) for vector in ((1.5, 9), (2, 0.25), (2, 1))
    ] == pytest.approx([-1.8, -1.6, -1.2])


def test_rejects_categorical_splits():
    with pytest.raises(ValueError, match="categorical"):
        boosters.lightgbm_trees(
            LIGHTGBM.replace("decision_type=2", "decision_type=1").encode()
        )


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else json.dumps(content).encode()
        )


def test_member_uses_calibrated_booster_or_legacy_fallback_or_is_skipped(
    spark, tmp_path, caplog
):
    releases.write_encoder(spark, str(tmp_path), TOY_ENCODER)
    with pytest.raises(ReleaseError, match="no member"):
        native.read_native_release(spark, str(tmp_path))

    legacy = SimpleNamespace(
        predict_proba=lambda rows: np.column_stack(
            [1 - rows[:, 0] / 100, rows[:, 0] / 100]
        )
    )
    isotonic = SimpleNamespace(X_thresholds_=[0.0, 1.0], y_thresholds_=[0.3, 0.3])
    files = {
        "cat.json": CATBOOST,
        "cat.pkl": cloudpickle.dumps(legacy),
        "lgb.txt": LIGHTGBM.encode(),
    }
    files |= {
        "xgb.json": XGBOOST,
        "xgb.calibrator.pkl": pickle.dumps(isotonic),
        "xgb.pkl": cloudpickle.dumps(legacy),
    }
    write_files(tmp_path, files)
    release = native.read_native_release(spark, str(tmp_path))
    scored_df = scoring.score(
        frame(spark, "visit_number int", [{"visit_number": 20}]), release
    )
    assert (release.version, release.member_names) == ("unknown", ["cat", "xgb"])
    assert scored_df.first().proba == pytest.approx((0.2 + 0.3) / 2)
    for warning in (
        "booster of lgb is not used",
        "no usable weights",
        "no usable best_f1 threshold",
    ):
        assert warning in caplog.text

    write_files(tmp_path, {"xgb.json": b"{ cut off on purpose"})
    assert native.read_native_release(spark, str(tmp_path)).member_names == ["cat"]
    assert "member xgb drops out" in caplog.text


def test_file_paths_are_configurable_and_content_hash_identifies_release(
    spark, tmp_path
):
    releases.write_encoder(spark, str(tmp_path / "prep"), TOY_ENCODER)
    paths = {
        "prep_params": "prep/prep_params.json",
        "freq_maps": "prep/freq_maps.json",
        "version": "about/version.txt",
    }
    paths |= {"xgb.booster": "models/a.json", "xgb.calibrator": "models/low.json"}
    curves = {
        "models/low.json": {"raw_score": [0, 1], "calibrated": [0, 0.5]},
        "models/high.json": [[0, 0], [1, 1]],
    }
    write_files(
        tmp_path,
        {
            "manifest.json": paths,
            "about/version.txt": b" 2.1\r\n",
            "models/a.json": XGBOOST,
            **curves,
        },
    )
    low, reloaded = (native.read_native_release(spark, str(tmp_path)) for _ in range(2))
    high = native.read_native_release(
        spark, str(tmp_path), {"xgb.calibrator": "models/high.json"}
    )
    assert (
        low.version == high.version == "2.1"
        and reloaded.content_hash == low.content_hash != high.content_hash
    )
    with pytest.raises(ReleaseError, match="unknown file roles"):
        native.read_native_release(
            spark, str(tmp_path), {"xgb.curve": "models/high.json"}
        )


def reference_margin(name, model, vector):
    """Compute a booster's log odds directly from its native model format."""
    vector_f32, total = np.float32(vector), 0.0
    if name == "cat":
        for tree in model["oblivious_trees"]:
            split_bits = (
                vector_f32[split["float_feature_index"]] > np.float32(split["border"])
                for split in tree["splits"] or ()
            )
            total += tree["leaf_values"][
                sum(int(bit) << level for level, bit in enumerate(split_bits))
            ]
        return model["scale_and_bias"][0] * total + model["scale_and_bias"][1][0]
    if name == "xgb":
        for tree in model["learner"]["gradient_booster"]["model"]["trees"]:
            node = 0
            while tree["left_children"][node] != -1:
                go_left = vector_f32[tree["split_indices"][node]] < np.float32(
                    tree["split_conditions"][node]
                )
                node = tree["left_children" if go_left else "right_children"][node]
            total += tree["split_conditions"][node]
        base_score = float(
            model["learner"]["learner_model_param"]["base_score"].strip("[]")
        )
        return total + math.log(base_score / (1 - base_score))
    for tree in model:
        node = 0 if len(tree["leaf_value"]) > 1 else -1
        while node >= 0:
            go_left = vector[int(tree["split_feature"][node])] <= float(
                tree["threshold"][node]
            )
            node = int(tree["left_child" if go_left else "right_child"][node])
        total += float(tree["leaf_value"][~node])
    return total


def reference_probabilities(name, booster, calibrator, vectors):
    if name == "lgb":
        blocks = (
            [line.partition("=") for line in block.splitlines()]
            for block in booster.split("Tree=")[1:]
        )
        model = [{key: values.split() for key, _, values in block} for block in blocks]
    else:
        model = json.loads(booster)
    margins = np.array([reference_margin(name, model, vector) for vector in vectors])
    return np.interp(
        1 / (1 + np.exp(-margins)), calibrator["raw_score"], calibrator["calibrated"]
    )


def test_score_model_folders_matches_native_format_reference(spark, small_data_dir):
    model_files = Tables(spark, small_data_dir)["model_files"]
    features = session_features(spark, small_data_dir)
    contents = {
        (row.folder, row.member_name, row.file_role): row.content
        for row in model_files.collect()
    }
    result = {
        (row.folder, row.session_id): row
        for row in score_model_folders(spark, small_data_dir).collect()
    }
    releases_by_folder = native.releases_from_table(model_files)
    assert len(result) == len(releases_by_folder) * features.count() > 0
    for folder, release in releases_by_folder.items():
        encoded_df = encoding.encode(features, release.encoder).selectExpr(
            "session_id", encoding.feature_vector_expr(release.encoder)
        )
        session_ids, vectors = zip(
            *list(collect_by_key(encoded_df, "session_id").values())[::8]
        )
        expected = 0
        for name, weight in release.weights.items():
            booster, curve, legacy = (
                contents.get((folder, name, role))
                for role in ("booster", "calibrator", "legacy")
            )
            native_pairs = (
                booster
                and curve
                and [{"booster": booster, "calibrator": json.loads(curve)}]
            )
            pairs = native_pairs or json.loads(legacy)["pairs"]
            scores = [
                reference_probabilities(name, **pair, vectors=vectors) for pair in pairs
            ]
            expected += weight * np.mean(scores, axis=0)
        assert [
            result[folder, session_id].proba for session_id in session_ids
        ] == pytest.approx(expected, abs=1e-12)
