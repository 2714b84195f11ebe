"""PII detection and redaction, combining standard-format regexes with a character-level BiLSTM-CRF tagger.

The tagger processes every character of every text and catches what the regexes miss: national phone numbers,
obfuscated addresses, IPv6, and values adjacent to other numbers. Detection and redaction are projections and need
no shuffle.
"""

from bisect import bisect_left
from functools import partial
from random import Random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    regexp_instr,
    substring,
    when,
    xxhash64,
)

from visitcast.core.frames import create_local_df
from visitcast.llm.algorithms.span_tagger import (
    TRAINING_STEPS,
    Span,
    SpanTagger,
    symbols_of,
)
from visitcast.llm.pii_formats import (
    HARD_NEGATIVE_TEMPLATES,
    PII_TYPES,
    PII_TEMPLATES,
    is_valid,
    generate_synthetic_value,
    find_standard_spans,
)
from visitcast.llm.tasks import flat_map_texts

MAX_EXAMPLES = 4000
MAX_SNIPPETS = 2000
SNIPPET_CHARS = 200

# Oversampling factor for snippets containing a digit or "@", which are the most informative for training.
SIGN_PREFERENCE = 10

LABELLED_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"
_DETECTED_SPANS_SCHEMA = (
    "spans array<struct<kind string, start long, end long, is_standard boolean>>"
)


def bootstrap_examples(
    docs: DataFrame, n_examples: int = MAX_EXAMPLES, max_snippets: int = MAX_SNIPPETS
) -> DataFrame:
    """Generate labeled examples by injecting synthetic PII and hard negatives into snippets of an unlabeled corpus.

    At most ``max_snippets`` snippets are sampled by hash. If a document contains a digit or "@", its snippet is taken
    around the first one, and any standard-format matches in the snippet are labeled too.
    """
    anchor_pos = regexp_instr("text", lit("[0-9@]"))
    hashed_pos = (
        pmod(xxhash64("doc_id"), greatest(length("text") - SNIPPET_CHARS, lit(1))) + 1
    )
    start = when(
        col("sign") > 0, greatest(col("sign") - SNIPPET_CHARS // 2, lit(1))
    ).otherwise(hashed_pos)
    nonempty_docs = docs.select(
        "doc_id", col("text").cast("string"), anchor_pos.alias("sign")
    ).filter("text != ''")
    snippet = substring("text", start.cast("int"), SNIPPET_CHARS)
    uniform_hash = expr("abs(double(xxhash64(doc_id, 1))) / pow(2, 63)")
    sample_key = uniform_hash / when(col("sign") > 0, SIGN_PREFERENCE).otherwise(1)
    # Prefilter with a threshold well above the keys that end up in the sample; otherwise every task would return its
    # own top snippets. Most documents are filtered out by id alone, which avoids the regex search on their text.
    threshold = 4 * max_snippets / max(1, docs.count())
    candidates = nonempty_docs.filter(
        (uniform_hash / SIGN_PREFERENCE <= threshold) & (sample_key <= threshold)
    )
    sample = (
        candidates.select(sample_key.alias("draw"), snippet.alias("prose"))
        .orderBy("draw", "prose")
        .limit(max_snippets)
    )
    snippets = sorted(
        {row[0] for row in sample.select(make_valid_utf8("prose")).collect()}
    )

    rng = Random(0)
    snippets += [
        generate_synthetic_value("* *, * * *. * * * * *.", rng)
        for _ in range(1 + n_examples // 20)
    ]
    return create_local_df(
        docs.sparkSession,
        [_inject_pii(snippets, rng) for _ in range(n_examples)],
        LABELLED_SCHEMA,
    )


def fit_tagger(
    labeled_docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    steps: int = TRAINING_STEPS,
) -> SpanTagger:
    """Train a tagger on at most ``max_examples`` short texts, sampled by hash. Spans may be of any kind."""
    valid_docs = labeled_docs.select("text", "spans").filter("text IS NOT NULL")
    sample = (
        valid_docs.orderBy(xxhash64("text", "spans"), "text")
        .limit(max_examples)
        .collect()
    )
    examples = [
        (
            text,
            [Span(*span) for span in spans or () if span and None not in tuple(span)],
        )
        for text, spans in sample
    ]
    return SpanTagger.train(examples, steps)


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Detect PII and return doc_id and spans (kind, start, end, is_standard) for each row.

    Offsets are in code points, and spans are sorted by kind and start. Standard-format spans are always included and
    may overlap if their kinds differ. Tagger spans are added if they pass validation for their kind, do not split a
    word and do not overlap a standard-format span. An empty text has no spans.
    """
    return flat_map_texts(
        docs,
        partial(_tag_texts, tagger, lambda _, spans: spans),
        _DETECTED_SPANS_SCHEMA,
    )


def redact(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return doc_id and text for each row, replacing ``find_personal_data`` spans with their kind, e.g. ``[EMAIL]``."""
    return flat_map_texts(docs, partial(_tag_texts, tagger, _mask_spans), "text string")


def _tag_texts(tagger: SpanTagger, present, contents: list[bytes]) -> tuple:
    texts = [content.decode(errors="replace") for content in contents]
    symbols = list(map(symbols_of, texts))
    return np.arange(len(texts)), list(
        map(present, texts, map(_combine_spans, symbols, tagger.tag(symbols)))
    )


def _combine_spans(symbols: bytes, tagged: list[Span]) -> list[tuple]:
    standard_spans = list(find_standard_spans(symbols))
    starts = sorted(span.start for span in standard_spans)
    ends = sorted(span.end for span in standard_spans)
    spans = [(*span, True) for span in standard_spans]
    for kind, start, end in tagged:
        overlaps = bisect_left(starts, end) > bisect_left(ends, start + 1)
        splits_word = any(
            0 < pos < len(symbols) and symbols[pos - 1 : pos + 1].isalnum()
            for pos in (start, end)
        )
        if not overlaps and not splits_word and is_valid(kind, symbols[start:end]):
            spans.append((kind, start, end, False))
    return sorted(
        spans,
        key=lambda span: (
            PII_TYPES.index(span[0]) if span[0] in PII_TYPES else len(PII_TYPES),
            span,
        ),
    )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _inject_pii(snippets: list[str], rng: Random) -> tuple[str, list[Span]]:
    """Build one example: an optional snippet, then synthetic PII and hard negatives separated by filler words.

    The snippet's first and last words are dropped because they may be truncated.
    """
    text = " ".join(rng.choice(snippets).split(" ")[1:-1]) if rng.random() < 0.5 else ""
    spans = list(find_standard_spans(symbols_of(text)))
    words = [
        word
        for word in rng.choice(snippets).split(" ")
        if not set(word) & set("0123456789@")
    ] or ["and"]
    for kind in rng.sample([*PII_TYPES, None, None, None], 5):
        prefix, suffix = rng.choice(
            [
                *[(" ", "")] * 6,
                (" ", "."),
                (" ", ","),
                (": ", ""),
                ("\n", "\n"),
                (" (", ")"),
                ("    ", "   "),
            ]
        )
        text += " " + " ".join(rng.choices(words, k=rng.randint(1, 3))) + prefix
        value = generate_synthetic_value(
            rng.choice(PII_TEMPLATES[kind] if kind else HARD_NEGATIVE_TEMPLATES), rng
        )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + suffix
    return text, spans
