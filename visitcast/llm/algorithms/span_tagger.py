"""Train an ``LstmCrf`` on labelled spans and run sliding-window inference on texts of any length."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from visitcast.llm.algorithms.arrays import (
    run_start_mask,
    code_points,
    sizes_to_offsets,
)
from visitcast.llm.algorithms.lstm_crf import N_SYMBOLS, LstmCrf

# Adjacent windows overlap by twice the context size. Spans come only from the core, which has context on both sides.
WINDOW_CORE_CHARS = 352
WINDOW_CONTEXT_CHARS = 24
WINDOWS_PER_STEP = 512

TRAINING_STEPS = 500
TRAINING_WINDOW = 80
TRAINING_BATCH = 48
LEARNING_RATE = 0.03


class Span(NamedTuple):
    """An entity type and its code point offsets in a text, from ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def symbols_of(text: str) -> bytes:
    """Encode ``text`` as one byte per code point, mapping all non-ASCII characters to 128."""
    return np.minimum(code_points(text), N_SYMBOLS - 1).astype(np.uint8).tobytes()


@dataclass(frozen=True)
class SpanTagger:
    """A trained BiLSTM-CRF and the entity types it predicts."""

    kinds: tuple[str, ...]
    network: LstmCrf

    @classmethod
    def train(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        steps: int = TRAINING_STEPS,
        seed: int = 0,
    ) -> Self:
        """Train a tagger on labelled texts, ignoring spans that are out of bounds or overlap an earlier span."""
        entity_types = tuple(
            sorted(
                {entity_type for _, spans in examples for entity_type, _, _ in spans}
            )
        )
        stream = symbols_of(
            "".join(f"{text} " for text, _ in examples) + " " * TRAINING_WINDOW
        )
        symbols = np.frombuffer(stream, np.uint8)
        tags = np.zeros(len(stream), np.int8)
        for offset, (text, spans) in zip(
            sizes_to_offsets([len(text) + 1 for text, _ in examples]), examples
        ):
            for entity_type, start, end in spans:
                if (
                    0 <= start < end <= len(text)
                    and not tags[offset + start : offset + end].any()
                ):
                    tags[offset + start : offset + end] = (
                        2 * entity_types.index(entity_type) + 2
                    )
                    tags[offset + start] -= 1

        starts = np.random.default_rng(seed).integers(
            len(stream) - TRAINING_WINDOW + 1, size=(steps, TRAINING_BATCH)
        )
        windows = (
            np.arange(TRAINING_WINDOW)[:, None] + batch_starts
            for batch_starts in starts
        )
        network = LstmCrf.untrained(len(entity_types), seed)
        learning_rates = LEARNING_RATE * np.minimum(1, np.linspace(2, 0.02, steps))
        network.train(
            ((symbols[positions], tags[positions]) for positions in windows),
            learning_rates.tolist(),
        )
        return cls(entity_types, network)

    def tag(self, texts: Sequence[bytes]) -> list[list[Span]]:
        """Predict spans independently for each text. Texts must be encoded with ``symbols_of``.

        Each window is first decoded separately. The core scores of consecutive windows containing spans are then
        concatenated and decoded again, so spans are consistent across window boundaries and can have any length.
        """
        # Align each text to a new core, and pad with spaces so its context never includes adjacent texts.
        padded = [
            text.ljust(
                -(-(len(text) + 2 * WINDOW_CONTEXT_CHARS) // WINDOW_CORE_CHARS)
                * WINDOW_CORE_CHARS
                - WINDOW_CONTEXT_CHARS
            )
            for text in texts
        ]
        stream = (
            b" " * WINDOW_CONTEXT_CHARS
            + b"".join(b" " * WINDOW_CONTEXT_CHARS + text for text in padded)
            + b" " * WINDOW_CONTEXT_CHARS
        )
        windows = sliding_window_view(
            np.frombuffer(stream, np.uint8),
            WINDOW_CORE_CHARS + 2 * WINDOW_CONTEXT_CHARS,
        )[::WINDOW_CORE_CHARS]
        window_offsets = sizes_to_offsets(
            [(WINDOW_CONTEXT_CHARS + len(text)) // WINDOW_CORE_CHARS for text in padded]
        )

        window_ids, core_scores = map(
            np.concatenate, zip(*self._eventful_cores(windows))
        )
        text_ids = np.searchsorted(window_offsets, window_ids, "right") - 1
        run_starts = np.flatnonzero(
            run_start_mask(window_ids - np.arange(len(window_ids)), text_ids)
        )
        run_lengths = np.diff(run_starts, append=len(window_ids))
        spans: list[list[Span]] = [[] for _ in texts]
        for run_length in np.unique(run_lengths):
            batch_starts = run_starts[run_lengths == run_length]
            scores = core_scores[batch_starts[:, None] + np.arange(run_length)].reshape(
                len(batch_starts), run_length * WINDOW_CORE_CHARS, -1
            )
            for run_start, tags in zip(batch_starts, self._decode_stretches(scores)):
                text_id = text_ids[run_start]
                offset = (
                    window_ids[run_start] - window_offsets[text_id]
                ) * WINDOW_CORE_CHARS - WINDOW_CONTEXT_CHARS
                spans[text_id] += self._spans(tags, int(offset), len(texts[text_id]))
        return [sorted(text_spans, key=lambda span: span.start) for text_spans in spans]

    def _eventful_cores(
        self, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of windows with a predicted span and their core scores, shaped (window, position, tag)."""
        for start in range(0, len(windows), WINDOWS_PER_STEP):
            scores = self.network.tag_scores(
                windows[start : start + WINDOWS_PER_STEP].T.astype(np.intp, order="C")
            )
            span_windows = np.flatnonzero(self.network.has_span(scores))
            yield start + span_windows, scores[
                WINDOW_CONTEXT_CHARS:-WINDOW_CONTEXT_CHARS, :, span_windows
            ].transpose(2, 0, 1)

    def _decode_stretches(self, scores: np.ndarray) -> np.ndarray:
        """Decode tags shaped (run, position). Each run is padded with O tags, as its adjacent windows have no spans."""
        padded_scores = np.pad(scores.transpose(1, 2, 0), ((1, 1), (0, 0), (0, 0)))
        padded_scores[[0, -1], 1:] = -np.inf
        return self.network.best_tags(padded_scores)[1:-1].T

    def _spans(self, tags: np.ndarray, offset: int, text_length: int) -> Iterator[Span]:
        type_ids = (tags + 1) // 2
        boundaries = np.append(
            np.flatnonzero(run_start_mask(type_ids) | (tags % 2 == 1)), len(tags)
        ).tolist()
        for segment_start, segment_end in zip(boundaries, boundaries[1:]):
            start = max(0, offset + segment_start)
            end = min(text_length, offset + segment_end)
            if type_ids[segment_start] and start < end:
                yield Span(self.kinds[type_ids[segment_start] - 1], start, end)
