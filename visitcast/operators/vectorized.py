"""Vectorized Arrow UDFs for ensemble members that cannot be written as Spark expressions.

The functions shipped to the executors use only NumPy and Arrow, so this package need not be installed there.
"""

import io
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from visitcast.model.members import CalibrationCurve, Leaf, Tree, depth
from visitcast.model.release import ReleaseError

try:
    from joblib import load as load_pickle
except ImportError:
    from pickle import load as load_pickle

MAX_MODEL_BYTES = 512 << 20

# Small enough for a slice of encoded rows to stay in the CPU cache while all trees are traversed.
_ROWS_PER_SLICE = 4096


def ensemble_probability(
    spark: SparkSession,
    ensembles: Sequence[tuple[Sequence[Tree], CalibrationCurve]],
    input_cols: Sequence[str],
) -> Column:
    """Return the mean calibrated probability over tree ensembles of any size.

    Each ensemble's summed tree outputs go through the logistic function and then its calibration curve.
    Traversal is vectorized across rows, one level at a time, so the cost per row is the tree's depth.
    """
    load_model = broadcast_model(
        spark,
        [
            (list(map(_flatten_tree, trees)), list(zip(*curve)))
            for trees, curve in ensembles
        ],
    )

    def predict_log_odds(trees, matrix):
        values = matrix.ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        total = np.zeros(len(matrix))
        for tree_depth, features, thresholds, left_children, leaf_values in trees:
            nodes = 0
            for _ in range(tree_depth):
                nodes = left_children.take(nodes) + (
                    values.take(row_offsets + features.take(nodes))
                    >= thresholds.take(nodes)
                )
            total += leaf_values.take(nodes)
        return total

    @arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        flat_ensembles = load_model()
        for batch in batches:
            matrix = np.column_stack([values.to_numpy() for values in batch.flatten()])
            slices = np.array_split(matrix, len(matrix) // _ROWS_PER_SLICE + 1)
            total = np.zeros(len(batch))
            for trees, knots in flat_ensembles:
                with np.errstate(over="ignore"):
                    raw_proba = 1 / (
                        1
                        + np.exp(
                            -np.concatenate(
                                [predict_log_odds(trees, rows) for rows in slices]
                            )
                        )
                    )
                total += np.interp(raw_proba, *knots) if knots else raw_proba
            yield pa.array(total / len(flat_ensembles))

    return probability(struct(*input_cols))


def pickled_probability(
    spark: SparkSession, pickled_model: bytes, input_cols: Sequence[str]
) -> Column:
    """Return the positive-class probability from a pickled classifier, which is unpickled once per task."""
    load_model = broadcast_model(spark, pickled_model)

    @arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = load_pickle(io.BytesIO(load_model()))
        for batch in batches:
            matrix = np.column_stack([values.to_numpy() for values in batch.flatten()])
            yield pa.array(
                np.asarray(classifier.predict_proba(matrix), dtype=float)[:, 1]
            )

    return probability(struct(*input_cols))


def broadcast_model(spark: SparkSession, model: Any) -> Callable[[], Any]:
    """Check a model's serialized size, broadcast it and return a function that loads it in a task."""
    serialized = pickle.dumps(model)
    if len(serialized) > MAX_MODEL_BYTES:
        raise ReleaseError(
            f"a member of {len(serialized)} bytes is too large to send to every executor"
        )
    broadcast = spark.sparkContext.broadcast(serialized)
    return lambda: pickle.loads(broadcast.value)


def _flatten_tree(tree: Tree) -> tuple:
    """Return a tree's depth and per-node arrays of feature, threshold, left (``below``) child index and value.

    The right child is stored directly after the left. A leaf points to itself and has a NaN threshold,
    so traversal stays on it.
    """
    nodes, rows = [tree], []
    for index, node in enumerate(nodes):
        if isinstance(node, Leaf):
            rows.append((0, np.nan, index, node.value))
        else:
            rows.append((node.feature, node.threshold, len(nodes), 0.0))
            nodes += node.below, node.other
    return depth(tree), *map(np.array, zip(*rows))
