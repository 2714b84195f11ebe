"""Parse trees from XGBoost, LightGBM and CatBoost model files.

Boosters are converted to plain trees, so scoring needs none of those libraries on the cluster. Encoded
features are never missing, so the boosters' missing-value branches are ignored.
"""

import json
import math

import numpy as np

from visitcast.model.members import Leaf, Split, Tree


def xgboost_trees(content: bytes) -> tuple[Tree, ...]:
    """The trees of a binary:logistic model in XGBoost's JSON format."""
    learner = json.loads(content)["learner"]
    if (
        learner["objective"]["name"] != "binary:logistic"
        or learner["gradient_booster"]["name"] != "gbtree"
    ):
        raise ValueError(
            "only gbtree models with the binary:logistic objective are supported"
        )

    def build_tree(tree: dict, node: int) -> Tree:
        value = tree["split_conditions"][node]
        left = tree["left_children"][node]
        if left == -1:
            return Leaf(value)
        if "split_type" in tree and tree["split_type"][node]:
            raise ValueError("categorical splits are not supported")
        threshold = _float32_threshold_as_double(np.float32(value))
        return Split(
            tree["split_indices"][node],
            threshold,
            build_tree(tree, left),
            build_tree(tree, tree["right_children"][node]),
        )

    base_score = float(learner["learner_model_param"]["base_score"].strip("[]"))
    trees = learner["gradient_booster"]["model"]["trees"]
    return (
        Leaf(math.log(base_score / (1 - base_score))),
        *(build_tree(tree, 0) for tree in trees),
    )


def lightgbm_trees(content: bytes) -> tuple[Tree, ...]:
    """Parse the trees of a binary model in LightGBM's text format."""
    header, *trees = (
        {
            key: values.split()
            for key, _, values in (line.partition("=") for line in block.splitlines())
        }
        for block in content.decode().partition("end of trees")[0].split("\nTree=")
    )
    objective, *options = header["objective"]
    if objective != "binary":
        raise ValueError("only the binary objective is supported")
    scale = float(dict(option.split(":") for option in options).get("sigmoid", 1))
    if "average_output" in header:
        scale /= len(trees)

    def build_tree(tree: dict, node: int) -> Tree:
        if node < 0:
            return Leaf(scale * float(tree["leaf_value"][~node]))
        # Bit 0 marks a categorical split; bit 2 marks a split that treats zero as missing.
        if int(tree["decision_type"][node]) & 0b101:
            raise ValueError("categorical and zero-as-missing splits are not supported")
        threshold = math.nextafter(float(tree["threshold"][node]), math.inf)
        left, right = (
            build_tree(tree, int(tree[side][node]))
            for side in ("left_child", "right_child")
        )
        return Split(int(tree["split_feature"][node]), threshold, left, right)

    return tuple(
        build_tree(tree, 0 if len(tree["leaf_value"]) > 1 else -1) for tree in trees
    )


def catboost_trees(content: bytes) -> tuple[Tree, ...]:
    """Parse the symmetric trees of a binary model with float features in CatBoost's JSON format."""
    model = json.loads(content)
    scale, bias = model.get("scale_and_bias", (1.0, [0.0]))

    def build_tree(tree: dict, level: int, leaf_index: int) -> Tree:
        splits = tree["splits"] or ()
        if level == len(splits):
            return Leaf(scale * tree["leaf_values"][leaf_index])
        # Each level sets one bit of the leaf index if the feature value exceeds the level's border.
        threshold = np.nextafter(
            np.float32(splits[level]["border"]), np.float32(np.inf)
        )
        left = build_tree(tree, level + 1, leaf_index)
        right = build_tree(tree, level + 1, leaf_index | 1 << level)
        return Split(
            splits[level]["float_feature_index"],
            _float32_threshold_as_double(threshold),
            left,
            right,
        )

    return (
        Leaf(float(np.sum(bias))),
        *(build_tree(tree, 0, 0) for tree in model["oblivious_trees"]),
    )


TREE_READERS = {"cat": catboost_trees, "xgb": xgboost_trees, "lgb": lightgbm_trees}


def _float32_threshold_as_double(value: np.float32) -> float:
    """Return the double threshold equivalent to comparing against ``value`` in single precision."""
    midpoint = (float(np.nextafter(value, np.float32(-np.inf))) + float(value)) / 2
    return (
        midpoint
        if np.float32(midpoint) >= value
        else math.nextafter(midpoint, math.inf)
    )
