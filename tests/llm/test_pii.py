"""Tests for PII detection and redaction. All addresses, phone numbers and card numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_docs_df, generate_text
from tests.support import collect_by_key, frame
from visitcast.llm import pii, pii_formats, queries
from visitcast.llm.algorithms import span_tagger
from visitcast.llm.algorithms.lstm_crf import LstmCrf
from visitcast.llm.algorithms.span_tagger import symbols_of

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark, corpus_dir):
    return pii.fit_tagger(
        pii.bootstrap_examples(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )


def reference_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
                for i, digit in enumerate(digits[::-1])
            )
            if (
                kind == "email"
                or kind == "ip"
                and max(map(int, match[0].split("."))) <= 255
                or kind == "card"
                and 13 <= len(digits) <= 19
                and luhn_sum % 10 == 0
                or kind == "phone"
                and 9 <= len(digits) <= 15
            ):
                yield kind, *match.span()


def test_standard_spans_match_reference_regexes_on_random_text():
    rng = random.Random(1)
    fragments = [
        *"@@....--+ ()aé",
        "0",
        "1",
        "25",
        "256",
        "007",
        "b.c",
        "+1 ",
        "1.2.",
        "4111111111111111",
        "0000",
    ]
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert list(pii_formats.find_standard_spans(symbols_of(text))) == list(
            reference_spans(text)
        )


def test_query_reports_all_standard_spans_without_false_positives(
    spark, corpus_dir, corpus_texts, tagger, monkeypatch
):
    monkeypatch.setattr(pii, "fit_tagger", lambda _: tagger)
    rows_by_id = collect_by_key(queries.personal_data(spark, corpus_dir), "doc_id")
    assert rows_by_id.keys() == corpus_texts.keys()
    for doc_id, text in corpus_texts.items():
        spans = list(reference_spans(text))
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        assert rows_by_id[doc_id] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_tagger_generalizes_to_unseen_values_and_text(tagger):
    rng, texts, expected = random.Random(99), [], []
    for seed in range(300):
        kind = rng.choice(pii.PII_TYPES)
        prefix = generate_text(seed, rng.randrange(60)) + " "
        value = pii_formats.generate_synthetic_value(
            rng.choice(pii_formats.PII_TEMPLATES[kind]), rng
        )
        texts.append(symbols_of(f"{prefix}{value} {generate_text(-seed, 20)}"))
        expected.append([(kind, len(prefix), len(prefix) + len(value))])
    assert (
        np.mean(
            [
                predicted_spans == expected_spans
                for predicted_spans, expected_spans in zip(tagger.tag(texts), expected)
            ]
        )
        >= 0.9
    )


def test_spans_are_independent_of_window_boundaries(tagger):
    value = "(202) 555-0143"
    filler = generate_text(1, 100)
    prefix_lengths = range(
        span_tagger.WINDOW_CORE_CHARS
        - 2 * span_tagger.WINDOW_CONTEXT_CHARS
        - len(value),
        span_tagger.WINDOW_CORE_CHARS + 2,
    )
    predicted_spans = tagger.tag(
        [
            symbols_of(f"{filler[-length:]} {value} {filler}")
            for length in prefix_lengths
        ]
    )
    assert predicted_spans == [
        [("phone", length + 1, length + 1 + len(value))] for length in prefix_lengths
    ]


def test_redacts_edge_case_long_and_duplicate_rows(spark, tagger):
    long_text = f"{generate_text(1, 20_000)} {'a' * 50_000} @ {'1' * 50_000} and "
    expected_by_text = {
        "🚗 write to jo.doe [at] example [dot] org soon": "🚗 write to [EMAIL] soon",
        "call 202-555-0143 or +1 202 555 0143 now": "call [PHONE] or [PHONE] now",
        "paid with 4111 1111 1111 1111 from 192.0.2.7": "paid with [CARD] from [IP]",
        f"{long_text}jo@example.org": f"{long_text}[EMAIL]",
    }
    expected_by_text |= {
        text: text or ""
        for text in [
            *EDGE_CASE_TEXTS,
            "on 2021-06-30 at 12:30:59, version 3.1.4 cost $1,200,000",
        ]
    }
    docs = create_docs_df(
        spark, [(None, text) for text in [*expected_by_text, *expected_by_text]]
    )
    assert sorted(row.text for row in pii.redact(docs, tagger).collect()) == sorted(
        [*expected_by_text.values()] * 2
    )


def test_handles_empty_input_and_invalid_labels(spark):
    empty_df = create_docs_df(spark, [])
    assert pii.bootstrap_examples(empty_df, 10).count() == 10
    invalid_spans = [None, {"kind": None}, {"kind": "name", "start": 3, "end": 99}]
    for examples in (
        [],
        [{}, {"text": "a"}, {"text": "abcde", "spans": invalid_spans}],
    ):
        degenerate_tagger = pii.fit_tagger(
            frame(spark, pii.LABELLED_SCHEMA, examples), steps=2
        )
        assert pii.find_personal_data(
            create_docs_df(spark, ["a@b.c"]), degenerate_tagger
        ).first().spans == [("email", 0, 5, True)]
    assert pii.find_personal_data(empty_df, degenerate_tagger).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    model = LstmCrf(
        *(
            weights + rng.normal(0, 0.1, weights.shape)
            for weights in LstmCrf.untrained(2).weights()
        )
    )
    symbols = rng.integers(0, 129, (6, 2))
    tags = np.array([[0, 1, 2, 2, 0, 3], [4, 4, 1, 0, 0, 0]]).T
    for weights, gradient in zip(model.weights(), model.gradients(symbols, tags)[1]):
        perturbation = rng.normal(0, 1e-6, weights.shape)
        weights += perturbation
        loss_plus = model.gradients(symbols, tags)[0]
        weights -= 2 * perturbation
        loss_minus = model.gradients(symbols, tags)[0]
        weights += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(4)
    model = LstmCrf.untrained(1)
    model.transitions += rng.normal(0, 1, (3, 3))
    emission_scores = rng.normal(0, 1, (5, 3, 40)) + np.array([1.5, 0, 0])[:, None]
    paths = np.array(
        [path for path in np.ndindex(*[3] * 5) if (0, 2) not in zip(path, path[1:])]
    )
    transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    path_scores = (
        emission_scores[np.arange(5), paths].sum(axis=1) + transition_scores[:, None]
    )
    best_paths = paths[path_scores.argmax(axis=0)]
    assert (model.best_tags(emission_scores).T == best_paths).all() and (
        model.has_span(emission_scores) == best_paths.any(axis=1)
    ).all()
