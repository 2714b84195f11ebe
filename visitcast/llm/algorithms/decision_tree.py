"""Binary classification tree (CART with Gini impurity), using the same node types as the library's models."""

import numpy as np

from visitcast.model.members import Leaf, Split


def fit_decision_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Split | Leaf:
    """Fit a tree on one or more rows. Leaves store their positive rate; ties go to the lowest feature index."""
    best_impurity = _impurity(labels.sum(), len(labels)) - 1e-9
    best_split = None
    for feature in range(features.shape[1] if max_depth else 0):
        order = np.argsort(features[:, feature], kind="stable")
        values = features[order, feature]
        n_pos = np.cumsum(labels[order])
        left_sizes = np.arange(min_samples_leaf, len(labels) - min_samples_leaf + 1)
        left_sizes = left_sizes[values[left_sizes - 1] < values[left_sizes]]
        impurity = _impurity(n_pos[left_sizes - 1], left_sizes) + _impurity(
            n_pos[-1] - n_pos[left_sizes - 1], len(labels) - left_sizes
        )
        if len(left_sizes) and impurity.min() < best_impurity:
            left_size = left_sizes[impurity.argmin()]
            best_impurity = impurity.min()
            best_split = (feature, float(values[left_size - 1] + values[left_size]) / 2)
    if best_split is None:
        return Leaf(float(labels.mean()))
    left_mask = features[:, best_split[0]] < best_split[1]
    return Split(
        *best_split,
        *(
            fit_decision_tree(
                features[mask], labels[mask], max_depth - 1, min_samples_leaf
            )
            for mask in (left_mask, ~left_mask)
        )
    )


def predict_label(tree: Split | Leaf, features: tuple) -> bool:
    """Return the majority label of the leaf that ``features`` falls into, or True on a tie."""
    while isinstance(tree, Split):
        tree = tree.below if features[tree.feature] < tree.threshold else tree.other
    return tree.value >= 0.5


def _impurity(n_pos, n_rows):
    return n_pos * (n_rows - n_pos) / n_rows
