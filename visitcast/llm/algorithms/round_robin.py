"""Deficit round-robin (Shreedhar and Varghese, 1996) over queues of tokens, in a form that any task can enter."""

import math
from collections.abc import Sequence

import numpy as np

from visitcast.llm.algorithms.arrays import run_start_mask, concat_ranges

# Credit is counted in whole 65,536ths of a token, which leaves room for 1.4e14 tokens in a queue.
_FRACTION_BITS = 16


class DeficitRoundRobin:
    """Interleaves queues of known lengths into one stream.

    In each round, every queue that still has tokens is credited its share of ``round_tokens`` and sends as many
    whole tokens as its deficit allows; the rest of the deficit is carried into the next round. When a queue runs dry,
    the others share its quantum. Queues without a share wait until only they are left.

    Between two such moments the quanta are constant. So the deficits before any round follow from one row per
    phase, and partitions continue each other's deficits exactly without waiting for each other.
    """

    def __init__(
        self, lengths: Sequence[int], shares: Sequence[float], round_tokens: int
    ) -> None:
        self._lengths = np.array(lengths, np.int64)
        needed = self._lengths << _FRACTION_BITS
        credit = np.zeros(len(lengths), np.int64)
        phases, first_round = [], 0
        while (waiting := credit < needed).any():
            weights = np.where(waiting, shares, 0.0)
            if not weights.any():
                weights = np.where(waiting, self._lengths, 0.0)
            quanta = np.ceil(
                weights / math.fsum(weights) * (round_tokens << _FRACTION_BITS)
            ).astype(np.int64)
            n_rounds = int(
                (-((credit - needed)[quanta > 0] // quanta[quanta > 0])).min()
            )
            phases.append((first_round, credit, quanta))
            first_round = first_round + n_rounds
            credit = credit + n_rounds * quanta
        self._first_rounds, self._credits, self._quanta = (
            np.array([phase[part] for phase in phases]) for part in range(3)
        )

    def turns(
        self, queue: int, firsts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How stretches of a queue, each given by its first token and its length, are sent.

        Returns, for every turn that sends part of a stretch: the stretch's number, where in the stream that part
        starts, and its length.
        """
        first_rounds = self._rounds_of(queue, firsts)
        n_rounds = self._rounds_of(queue, firsts + counts - 1) - first_rounds + 1
        if n_rounds.sum() <= counts.sum():
            stretches, rounds = np.repeat(
                np.arange(len(firsts)), n_rounds
            ), concat_ranges(first_rounds, n_rounds)
        else:
            # A queue whose quantum is below one token sends nothing in most rounds.
            stretches = np.repeat(np.arange(len(firsts)), counts)
            rounds = self._rounds_of(queue, concat_ranges(firsts, counts))
            stretches, rounds = (
                column[run_start_mask(stretches, rounds)]
                for column in (stretches, rounds)
            )
        before = self._sent_before(rounds)
        after = self._sent_before(rounds + 1)
        starts = np.maximum(before[:, queue], firsts[stretches])
        sizes = np.minimum(after[:, queue], (firsts + counts)[stretches]) - starts
        places = (
            starts + after[:, :queue].sum(axis=1) + before[:, queue + 1 :].sum(axis=1)
        )
        return stretches[sizes > 0], places[sizes > 0], sizes[sizes > 0]

    def _sent_before(self, rounds: np.ndarray) -> np.ndarray:
        """Per round and queue, the tokens sent in all earlier rounds."""
        phases = np.searchsorted(self._first_rounds, rounds, "right") - 1
        credit = (
            self._credits[phases]
            + (rounds - self._first_rounds[phases])[:, None] * self._quanta[phases]
        )
        return np.minimum(credit >> _FRACTION_BITS, self._lengths)

    def _rounds_of(self, queue: int, tokens: np.ndarray) -> np.ndarray:
        """The round in which a queue's credit first covers each of these tokens."""
        price = (tokens + 1) << _FRACTION_BITS
        phases = np.searchsorted(self._credits[:, queue], price) - 1
        return (
            self._first_rounds[phases]
            + (price - self._credits[phases, queue] - 1) // self._quanta[phases, queue]
        )
