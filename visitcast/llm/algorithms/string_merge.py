"""Front coding and multiway merging of sorted strings, both based on longest common prefixes (LCPs).

Strings are the rows of a byte matrix. A run is a contiguous range of sorted rows; its LCP array holds the number of
leading bytes each row shares with the previous row, and is zero for the run's first row.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from visitcast.llm.algorithms.arrays import run_start_mask, sizes_to_offsets

# Each tree yields one string per step. Many small trees advance in lockstep so that each step is vectorized.
STRINGS_PER_TREE = 128


def sort_keys(strings: np.ndarray) -> np.ndarray:
    """Return the rows as fixed-width byte strings, which NumPy sorts lexicographically."""
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()


def compute_lcp_array(strings: np.ndarray) -> np.ndarray:
    """Compute the LCP array of a single run."""
    lcps = np.zeros(len(strings), np.int16)
    lcps[1:] = _first_difference(strings[1:], strings[:-1])
    return lcps


def front_code(strings: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Strip the prefix each string shares with the previous one and concatenate the remaining suffixes."""
    return strings[np.arange(strings.shape[1], dtype=np.int16) >= lcps[:, None]]


def front_decode(suffixes: np.ndarray, lcps: np.ndarray, width: int) -> np.ndarray:
    """Decode the output of ``front_code`` for any number of concatenated runs."""
    strings = np.zeros((len(lcps), width), np.uint8)
    strings[np.arange(width, dtype=np.int16) >= lcps[:, None]] = suffixes
    targets = np.arange(len(lcps))
    for column in range(lcps.max(initial=0)):
        targets = targets[lcps[targets] > column]
        # Forward-fill this prefix byte from the nearest preceding row that stores it.
        sources = np.maximum.accumulate(
            np.where(run_start_mask(targets - np.arange(len(targets))), targets - 1, 0)
        )
        strings[targets, column] = strings[sources, column]
    return strings


def merge_runs(
    strings: np.ndarray, lcps: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs and return the row indices in merged order, along with the merged LCP array.

    Sampled splitters partition every run into the same key ranges, and each range is merged by its own loser tree.
    """
    keys = sort_keys(strings)
    sample = np.sort(np.random.default_rng(0).choice(keys, -(-len(keys) // 8)))
    trees = np.searchsorted(
        sample[STRINGS_PER_TREE // 8 :: STRINGS_PER_TREE // 8], keys
    )
    sizes = np.bincount(trees)
    run_ids = np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets))
    loser_trees = LoserTrees(strings, lcps, trees, run_start_mask(run_ids, trees))

    order = np.empty(len(keys), np.int64)
    merged_lcps = np.empty(len(keys), np.int16)
    starts = sizes_to_offsets(sizes)
    active = np.arange(len(sizes))
    for step in range(sizes.max()):
        active = active[sizes[active] > step]
        order[starts[active] + step], merged_lcps[starts[active] + step] = (
            loser_trees.pop(active)
        )
    boundaries = starts[(starts > 0) & (starts < len(keys))]
    merged_lcps[boundaries] = _first_difference(
        strings[order[boundaries]], strings[order[boundaries - 1]]
    )
    return order, merged_lcps


class LoserTrees:
    """LCP-aware tournament trees (Bingmann, Eberle and Sanders, 2017), all of the same height.

    Each inner node holds the loser of its match and that loser's LCP with the match's winner; node 0 holds the
    overall winner. When the winner is popped, its successor replays the matches on the same leaf-to-root path. Both
    candidates in each match have a known LCP with the popped string, so the longer LCP wins without comparing bytes.
    Only ties need a comparison, which starts after the known common prefix.
    """

    def __init__(
        self,
        strings: np.ndarray,
        lcps: np.ndarray,
        trees: np.ndarray,
        is_leaf_start: np.ndarray,
    ) -> None:
        """``trees`` holds each row's tree index; ``is_leaf_start`` marks the first row of each leaf's sorted run."""
        n_rows, self._width = strings.shape
        padded = np.concatenate((strings.ravel(), np.zeros(self._width, np.uint8)))
        self._bytes_from = sliding_window_view(padded, self._width)

        # Row ``n_rows`` is the sentinel for an exhausted leaf. Its LCP of -1 loses every match without comparing bytes.
        self._successor = np.where(
            np.append(is_leaf_start[1:], True), n_rows, np.arange(1, n_rows + 1)
        )
        self._entry_lcp = np.append(np.where(is_leaf_start, 0, lcps), -1).astype(
            np.int16
        )

        heads = np.flatnonzero(is_leaf_start)
        tree_order = np.argsort(trees[heads], kind="stable")
        n_leaves = np.bincount(trees[heads])
        leaves = np.empty(len(heads), np.int64)
        leaves[tree_order] = np.arange(len(heads)) - np.repeat(
            sizes_to_offsets(n_leaves)[:-1], n_leaves
        )
        self._height = int(n_leaves.max() - 1).bit_length()
        self._leaf_node = (leaves + (1 << self._height))[np.cumsum(is_leaf_start) - 1]

        leaf_rows = np.full((len(n_leaves), 1 << self._height), n_rows)
        leaf_rows[trees[heads], leaves] = heads
        self._rows, self._lcps = self._first_tournament(leaf_rows)

    def pop(self, trees: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pop each given tree's smallest string and return its row index and LCP with the previously popped one."""
        roots = trees << self._height
        winners = self._rows[roots]
        winner_lcps = self._lcps[roots]
        candidates = self._successor[winners]
        lcps = self._entry_lcp[candidates]
        leaves = self._leaf_node[winners]
        for level in range(1, self._height + 1):
            nodes = roots + (leaves >> level)
            result = self._play(candidates, lcps, self._rows[nodes], self._lcps[nodes])
            candidates, lcps, self._rows[nodes], self._lcps[nodes] = result
        self._rows[roots], self._lcps[roots] = candidates, lcps
        return winners, winner_lcps

    def _first_tournament(self, leaf_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.empty_like(leaf_rows)
        node_lcps = np.empty(leaf_rows.shape, np.int16)
        winners = leaf_rows.ravel()
        lcps = self._entry_lcp[winners]
        for level in reversed(range(self._height)):
            winners, lcps, losers, loser_lcps = self._play(
                winners[::2], lcps[::2], winners[1::2], lcps[1::2]
            )
            nodes = slice(1 << level, 2 << level)
            rows[:, nodes], node_lcps[:, nodes] = losers.reshape(
                len(rows), -1
            ), loser_lcps.reshape(len(rows), -1)
        rows[:, 0], node_lcps[:, 0] = winners, lcps
        return rows.ravel(), node_lcps.ravel()

    def _play(
        self, a: np.ndarray, a_lcps: np.ndarray, b: np.ndarray, b_lcps: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the winners, their LCPs with the last popped string, the losers, and their LCPs with the winners."""
        a_wins = a_lcps > b_lcps
        pair_lcps = np.minimum(a_lcps, b_lcps)
        ties = np.flatnonzero(
            (a_lcps == b_lcps) & (pair_lcps >= 0) & (pair_lcps < self._width)
        )
        a_wins[ties], pair_lcps[ties] = self._compare(a[ties], b[ties], pair_lcps[ties])
        return (
            np.where(a_wins, a, b),
            np.maximum(a_lcps, b_lcps),
            np.where(a_wins, b, a),
            pair_lcps,
        )

    def _compare(
        self, a: np.ndarray, b: np.ndarray, known_lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether row ``a`` <= row ``b``, and their LCP, skipping the first ``known_lcps`` bytes."""
        a_starts = a * self._width
        b_starts = b * self._width
        extra_lcps = _first_difference(
            self._bytes_from[a_starts + known_lcps],
            self._bytes_from[b_starts + known_lcps],
        )
        pair_lcps = np.minimum(known_lcps + extra_lcps, self._width)
        diff_pos = np.minimum(pair_lcps, self._width - 1)
        return (
            self._bytes_from[a_starts + diff_pos, 0]
            <= self._bytes_from[b_starts + diff_pos, 0],
            pair_lcps,
        )


def _first_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    differs = a != b
    diff_pos = differs.argmax(axis=1)
    return np.where(differs[np.arange(len(diff_pos)), diff_pos], diff_pos, a.shape[1])
