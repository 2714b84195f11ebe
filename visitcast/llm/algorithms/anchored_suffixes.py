"""Minimizer-based suffix sampling that detects every repeated substring of a given length.

Each window of that length is assigned an anchor: the start of its minimizer (the k-gram with the smallest hash).
Identical windows have their anchors at the same offset, and about ten adjacent windows share one anchor.
Only the suffixes at anchors therefore need sorting, each with the few bytes of left context its windows cover.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from visitcast.llm.algorithms.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    mix64,
    concat_ranges,
)
from visitcast.llm.algorithms.string_merge import compute_lcp_array, sort_keys

# Anchors are computed in chunks that fit the CPU cache, with their positions packed into the low bits of the hashes.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)


class Suffixes(NamedTuple):
    """Anchor positions in a text, and the number of bytes their windows cover before and after each anchor."""

    places: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def take(self, selection: np.ndarray) -> Self:
        """Select suffixes by boolean mask or index array."""
        return Suffixes(*(column[selection] for column in self))


@dataclass(frozen=True)
class SuffixSampler:
    """Samples, encodes and compares anchored suffixes to detect repeats of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if not 16 <= self.length <= 255:
            raise ValueError("the length of a repeat must lie between 16 and 255 bytes")

    @property
    def anchor_length(self) -> int:
        """Minimizer length, about 60% of a window: chance matches are rare, yet many windows can share an anchor."""
        return 8 * round(0.6 * self.length / 8)

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor within its window."""
        return self.length - self.anchor_length

    @property
    def width(self) -> int:
        """Size of an encoded suffix in bytes."""
        return self.length + self.reach + 2

    def find(
        self, text: np.ndarray, offsets: np.ndarray
    ) -> tuple[Suffixes, np.ndarray]:
        """Return the anchored suffixes and anchor hashes of the documents concatenated in ``text``."""
        chunks = [
            (
                np.empty(0, np.int32),
                np.empty(0, np.uint8),
                np.empty(0, np.uint8),
                np.empty(0, np.uint64),
            )
        ]
        for start in range(0, len(text) - self.length + 1, _CHUNK_SIZE):
            hashes = self._anchor_hashes(
                text[start : start + _CHUNK_SIZE + self.length - 1]
            )
            packed_hashes = (hashes & ~_POSITION_MASK) | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = _sliding_minimum(packed_hashes, self.reach + 1)
            run_starts = np.flatnonzero(run_start_mask(minimizers))
            anchors = (minimizers[run_starts] & _POSITION_MASK).astype(np.int64)

            # Exclude windows that cross a document boundary.
            next_docs = np.searchsorted(offsets, start + anchors, "right")
            first = np.maximum(run_starts, offsets[next_docs - 1] - start)
            last = np.minimum(
                np.append(run_starts[1:], len(minimizers)) - 1,
                offsets[next_docs] - start - self.length,
            )
            anchors, first, last = (
                column[first <= last] for column in (anchors, first, last)
            )
            extents = (anchors - first).astype(np.uint8), (
                last + self.length - anchors
            ).astype(np.uint8)
            chunks.append(
                ((start + anchors).astype(np.int32), *extents, mix64(hashes[anchors]))
            )
        *columns, anchor_hashes = map(np.concatenate, zip(*chunks))
        return Suffixes(*columns), anchor_hashes

    def count_windows(self, suffixes: Suffixes) -> np.ndarray:
        """Return the number of windows each suffix represents."""
        return suffixes.before.astype(np.int32) + suffixes.after - self.length + 1

    def one_per_window(self, suffixes: Suffixes) -> Suffixes:
        """Expand the suffixes into one suffix per window."""
        counts = self.count_windows(suffixes)
        before = concat_ranges(
            self.length - suffixes.after.astype(np.int64), counts
        ).astype(np.uint8)
        return Suffixes(
            np.repeat(suffixes.places, counts), before, self.length - before
        )

    def spell(self, text: np.ndarray, suffixes: Suffixes) -> np.ndarray:
        """Encode each suffix as a fixed-width row: its bytes, its reversed left context, and the lengths of both."""
        padded = np.concatenate(
            (np.zeros(self.reach, np.uint8), text, np.zeros(self.length, np.uint8))
        )
        contexts = sliding_window_view(padded, self.reach + self.length)[
            suffixes.places
        ]
        columns = np.arange(self.length, dtype=np.uint8)
        right_bytes = contexts[:, self.reach :] * (columns < suffixes.after[:, None])
        left_bytes = contexts[:, self.reach - 1 :: -1] * (
            columns[: self.reach] < suffixes.before[:, None]
        )
        return np.column_stack(
            (right_bytes, left_bytes, suffixes.before, suffixes.after)
        )

    def repeated_extents(
        self, encoded: np.ndarray, lcps: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return how many bytes before and after each anchor also occur under a smaller id.

        Expects sorted, encoded suffixes. All windows of a suffix contain its anchor, so repeats form one contiguous span.
        """
        is_group_start = lcps < self.width
        group_starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        min_ids = np.minimum.reduceat(ids, group_starts)

        same_anchor = lcps[group_starts] >= self.anchor_length
        has_variant = same_anchor | np.append(same_anchor[1:], False)
        variants = group_starts[has_variant]
        extents = np.zeros((len(group_starts), 2), np.uint8)
        extents[has_variant] = self._partly_repeated(
            encoded[variants], lcps[variants], min_ids[has_variant]
        )
        return np.where(
            (ids > min_ids[group_ids])[:, None], encoded[:, -2:], extents[group_ids]
        )

    def _partly_repeated(
        self, encoded: np.ndarray, lcps: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Find repeats among distinct suffixes. Windows match if they share an LCP interval on each side of the anchor."""
        contexts = encoded[:, self.length : -2]
        context_order = np.argsort(sort_keys(contexts))
        context_lcps = compute_lcp_array(contexts[context_order])
        context_ranks = np.argsort(context_order)
        extents = np.zeros((len(encoded), 2), np.uint8)
        for before in range(self.reach + 1):
            after = self.length - before
            rows = np.flatnonzero(
                (encoded[:, -2] >= before) & (encoded[:, -1] >= after)
            )
            right = np.cumsum(lcps < after)[rows]
            left = np.cumsum(context_lcps < before)[context_ranks[rows]]
            window_keys, group_ids = np.unique(
                right * (len(encoded) + 1) + left, return_inverse=True
            )
            min_ids = np.full(len(window_keys), np.iinfo(np.int64).max)
            np.minimum.at(min_ids, group_ids, ids[rows])
            repeated_rows = rows[ids[rows] > min_ids[group_ids]]
            extents[repeated_rows] = np.maximum(extents[repeated_rows], (before, after))
        return extents

    def _anchor_hashes(self, text: np.ndarray) -> np.ndarray:
        words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)) * GOLDEN_GAMMA
        words ^= words >> np.uint64(32)
        hashes = np.zeros(len(text) - self.anchor_length + 1, np.uint64)
        for shift in range(0, self.anchor_length, 8):
            hashes += words[shift : shift + len(hashes)]
            hashes *= GOLDEN_GAMMA
        return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return values
