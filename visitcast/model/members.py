"""Ensemble members: decision trees or an opaque classifier, and a calibration curve."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Raw scores of these members are clamped to [EPSILON, 1 - EPSILON] before calibration.
CLAMPED_MEMBERS = ("xgb", "lgb")
EPSILON = 1e-9


class Leaf(NamedTuple):
    """A leaf node that adds ``value`` to a row's log odds."""

    value: float


class Split(NamedTuple):
    """A split node that routes a row to ``below`` if its input at index ``feature`` is less than ``threshold``."""

    feature: int
    threshold: float
    below: Tree
    other: Tree


Tree = Leaf | Split

# (raw score, calibrated probability) knots, sorted by ascending raw score.
CalibrationCurve = tuple[tuple[float, float], ...]


@dataclass(frozen=True)
class EnsembleMember:
    """A single classifier in the ensemble.

    ``trees`` produce the raw score and ``curve`` calibrates it; an empty curve is a no-op. Models in legacy file
    formats are already calibrated: they average their ``folds`` or use a ``pickled`` object with ``predict_proba``.
    """

    name: str
    trees: tuple[Tree, ...] = ()
    curve: CalibrationCurve = ()
    pickled: bytes | None = None
    folds: tuple[EnsembleMember, ...] = ()


def node_count(tree: Tree) -> int:
    """Return the total number of split and leaf nodes."""
    return (
        1
        if isinstance(tree, Leaf)
        else 1 + node_count(tree.below) + node_count(tree.other)
    )


def depth(tree: Tree) -> int:
    """Return the number of splits on the longest root-to-leaf path."""
    return (
        0 if isinstance(tree, Leaf) else 1 + max(depth(tree.below), depth(tree.other))
    )


def trees_from_nodes(nodes: Iterable[Mapping]) -> tuple[Tree, ...]:
    """Build one member's trees from its rows in a ``tree_nodes`` table."""
    nodes_by_id = {(node["tree_no"], node["node_no"]): node for node in nodes}

    def build_subtree(tree_no: int, node_no: int) -> Tree:
        node = nodes_by_id[tree_no, node_no]
        if node["feature_no"] == -1:
            return Leaf(node["leaf_value"])
        below = build_subtree(tree_no, node["below_node"])
        other = build_subtree(tree_no, node["other_node"])
        return Split(node["feature_no"], node["split_value"], below, other)

    return tuple(
        build_subtree(tree_no, 0)
        for tree_no, node_no in sorted(nodes_by_id)
        if node_no == 0
    )


def tree_from_lists(node: list) -> Tree:
    """Deserialize a tree from its JSON form: ``[value]`` or ``[feature, threshold, below, other]``."""
    if len(node) == 1:
        return Leaf(node[0])
    feature, threshold, below, other = node
    return Split(feature, threshold, tree_from_lists(below), tree_from_lists(other))


def curve_from_knots(knots: Iterable[Iterable[float]]) -> CalibrationCurve:
    """Build a calibration curve from (raw score, calibrated probability) pairs in any order."""
    return tuple(
        sorted({float(raw): float(calibrated) for raw, calibrated in knots}.items())
    )


def clip_curve(curve: CalibrationCurve, low: float, high: float) -> CalibrationCurve:
    """Return a curve equivalent to clipping the score to [low, high] and then applying ``curve``."""
    endpoints = zip((low, high), np.interp((low, high), *zip(*curve)))
    return curve_from_knots(
        [*endpoints, *(knot for knot in curve if low < knot[0] < high)]
    )
