"""Tests for the toxicity lexicon. The insults and their obfuscated spellings are synthetic test data."""

import zlib

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_docs_df, generate_text
from tests.support import assert_same_rows, collect_by_key, frame, get_physical_plan
from visitcast.llm import queries, toxicity
from visitcast.llm.toxicity import Lexicon

LEXICON = Lexicon(
    {"idiot*": 1.0, "loser": 0.5, "scum": 1.0, "shut up": 0.5},
    ("pond scum", "idiot proof"),
)


def match_terms(text):
    return dict(LEXICON.matches(text.encode())[1])


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "id\u200biot",
        "@idiots!!",
        "idiot$$$",
    ],
)
def test_matches_obfuscated_terms(text):
    assert match_terms(f"you {text}.") == {"idiot*": 1}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("1o$3r, $cum", {"loser": 1, "scum": 1}),
        ("closer losers scumble 10537", {}),
        ("Shut,\n  up", {"shut up": 1}),
        ("pond scum is idiot-proof", {}),
        ("p0nd scum scum scum", {"scum": 2}),
    ],
)
def test_matches_only_whole_words_outside_allowlisted_phrases(text, expected):
    assert match_terms(text) == expected


def test_score_decreases_with_length_and_equals_threshold_at_toxic_density():
    assert LEXICON.score(100, {"scum": 1}) == pytest.approx(toxicity.THRESHOLD)
    assert (
        1
        >= LEXICON.score(5, {"scum": 5})
        > LEXICON.score(5000, {"scum": 5})
        > LEXICON.score(0, {})
        == 0
    )
    assert Lexicon({}, ()).matches(b"two words") == (2, {})


def test_scores_and_filters_edge_case_long_and_duplicate_documents(spark):
    toxic = [
        (50, "idiot"),
        (50, "idiot"),
        (51, generate_text(1, 100_000) + " scum" * 1000),
    ]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (60, "fine"),
        (60, "fine"),
        (61, generate_text(2, 5000) + " scum"),
    ]
    docs = create_docs_df(spark, toxic + clean)
    scores = toxicity.score_toxicity(docs, LEXICON).collect()
    assert len(scores) == docs.count()
    assert sorted(row.doc_id for row in scores if row.score >= toxicity.THRESHOLD) == [
        50,
        50,
        51,
    ]
    assert_same_rows(
        toxicity.drop_toxic(docs, LEXICON).collect(),
        create_docs_df(spark, clean).collect(),
    )


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], [0, 1]), (["a", "b"], []), (["a", None, "b"], [0, 0, None])],
)
def test_fit_leaves_lexicon_unchanged_when_a_class_is_missing(spark, texts, labels):
    docs = create_docs_df(spark, texts)
    labels_df = frame(
        spark,
        "doc_id long, toxic int",
        ({"doc_id": n, "toxic": label} for n, label in enumerate(labels)),
    )
    assert toxicity.fit_lexicon(docs, labels_df, LEXICON) == LEXICON
    assert toxicity.score_toxicity(docs, LEXICON).count() == len(texts)


def test_fit_learns_stems_and_ignores_neutral_words_in_duplicate_documents(spark):
    suffixes = ["a", "en", "ig", "os", "um", "er", "ix", "ol", "at", "ub", "yn", "el"]
    toxic = [
        f"{generate_text(n, 100)} zork grum{suffix} grum{suffix}s"
        for n, suffix in enumerate(suffixes)
    ]
    duplicates = [f"{generate_text(99, 200)} zork zork zork"] * 4
    texts = [*toxic, *duplicates, *(generate_text(n, 100) for n in range(100, 140))]
    labels_df = frame(
        spark,
        "doc_id long, toxic int",
        ({"doc_id": n, "toxic": int(n < 16)} for n in range(len(texts))),
    )
    lexicon = toxicity.fit_lexicon(create_docs_df(spark, texts), labels_df)
    assert (
        lexicon.score(
            *lexicon.matches(f"{generate_text(7, 40)} grumpf grumix grumez".encode())
        )
        >= toxicity.THRESHOLD
    )
    assert (
        lexicon.score(*lexicon.matches(generate_text(99, 5).encode()))
        < toxicity.THRESHOLD
    )


def test_holdout_predictions_meet_minimum_f1(spark, corpus_dir, corpus, corpus_texts):
    rows = collect_by_key(queries.toxicity_scores(spark, corpus_dir), "doc_id")
    assert rows.keys() == corpus_texts.keys()
    for doc_id, row in rows.items():
        assert (row.held_out, row.predicted) == (
            zlib.crc32(str(doc_id).encode()) % 3 == 1,
            row.score >= 0.7,
        )
    labels = corpus.sql("SELECT doc_id, toxic FROM labels").fetchall()
    outcomes = [
        (label, rows[doc_id].predicted)
        for doc_id, label in labels
        if rows[doc_id].held_out
    ]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.8


def test_scoring_does_not_shuffle(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert "Exchange" not in get_physical_plan(toxicity.drop_toxic(docs, LEXICON))


def test_fit_reads_corpus_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = create_docs_df(
        spark, [f"{generate_text(n, 30)}{' zork' * (n < 5)}" for n in range(20)]
    )
    labels_df = frame(
        spark,
        "doc_id long, toxic int",
        ({"doc_id": n, "toxic": int(n < 5)} for n in range(20)),
    )
    assert (
        "zork"
        in toxicity.fit_lexicon(
            docs.mapInArrow(count_rows, docs.schema), labels_df
        ).weights
    )
    assert rows_read.value == 20
