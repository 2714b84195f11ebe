"""Toxicity scoring with a weighted lexicon, matched in a single Aho-Corasick pass over each normalized text.

Scoring and filtering are narrow transformations and require no shuffle. The lexicon can be trained on labelled
documents to support languages other than English.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    least,
    lit,
    map_keys,
    median,
    when,
    xxhash64,
)

from visitcast.core.storage import materialize
from visitcast.llm.algorithms.folding import fold_text, generate_spelling_variants
from visitcast.llm.tasks import map_texts, flat_map_texts, ship_library, to_utf8_bytes

THRESHOLD = 0.7

# Common abusive terms in English; those that are rarely benign have higher weights. A trailing * matches any suffix.
ABUSIVE_TERMS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 0.9,
    "cretin*": 0.8,
    "disgusting": 0.3,
    "dumb": 0.4,
    "dumbass*": 1.0,
    "fuck*": 0.9,
    "go to hell": 0.9,
    "idiot*": 0.8,
    "imbecile*": 0.9,
    "jerk": 0.4,
    "kill yourself": 1.0,
    "loser*": 0.4,
    "moron*": 0.9,
    "pathetic": 0.4,
    "piece of shit": 1.0,
    "scum": 0.7,
    "scumbag*": 1.0,
    "shit*": 0.6,
    "shut up": 0.5,
    "stupid*": 0.5,
    "trash": 0.2,
    "worthless": 0.3,
}

# Benign phrases that contain an abusive term.
ALLOWLIST_PHRASES = (
    "bastard sword*",
    "dumb luck",
    "dumb waiter*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "out the trash",
    "pathetic fallacy",
    "pond scum",
    "shitake*",
    "shut up shop",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can*",
)

# Smoothing term added to every word count, so a single match cannot saturate the score of a very short text.
PRIOR_WORDS = 100

MAX_EXAMPLES = 50_000
MAX_TERMS = 20_000
MIN_SUPPORT = 3
MIN_PRECISION = 0.75
STEM_LENGTHS = range(4, 9)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted phrases that suppress matches, and the match density that scores ``THRESHOLD``."""

    weights: Mapping[str, float] = field(default_factory=ABUSIVE_TERMS.copy)
    exceptions: tuple[str, ...] = ALLOWLIST_PHRASES
    toxic_density: float = 0.005

    def matches(self, text: bytes) -> tuple[int, Counter]:
        """Return the word count and term counts, excluding matches inside allowlisted phrases or longer terms."""
        normalized = fold_text(text.decode(errors="replace"))
        hits = []
        for end_index, (size, term) in (
            self._automaton.iter(normalized) if len(self._automaton) else ()
        ):
            hits.append(
                (
                    end_index + 1 - size,
                    -normalized.index(" ", end_index),
                    term is not None,
                    -size,
                    term,
                )
            )
        counts, covered_end = Counter(), 0
        for _, negated_end, is_term, _, term in sorted(hits):
            if -negated_end > covered_end:
                covered_end = -negated_end
                counts[term] += is_term
        return normalized.count(" ") - 1, +counts

    def density(self, n_words: int, counts: Mapping[str, int]) -> float:
        """Return the total match weight divided by the smoothed word count."""
        return sum(self.weights[term] * count for term, count in counts.items()) / (
            n_words + PRIOR_WORDS
        )

    def score(self, n_words: int, counts: Mapping[str, int]) -> float:
        """Return a score that is 0 with no matches, ``THRESHOLD`` at ``toxic_density``, and approaches 1 above it."""
        return 1 - (1 - THRESHOLD) ** (
            self.density(n_words, counts) / self.toxic_density
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase, term in (
            *zip(self.weights, self.weights),
            *((phrase, None) for phrase in self.exceptions),
        ):
            pattern = (
                fold_text(phrase).rstrip()
                if phrase.endswith("*")
                else fold_text(phrase)
            )
            for variant in (
                generate_spelling_variants(pattern) if pattern.strip() else ()
            ):
                automaton.add_word(variant, (len(variant), term))
        automaton.make_automaton()
        return automaton


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each row's doc_id, score, n_words and ``matches`` (a map of term to count). Empty texts score 0."""

    def score_text(text: bytes) -> tuple:
        n_words, counts = lexicon.matches(text)
        return lexicon.score(n_words, counts), n_words, sorted(counts.items())

    return map_texts(
        docs, score_text, "score double, n_words long, matches map<string, long>"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving duplicates."""
    ship_library(docs.sparkSession)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [lexicon.score(*lexicon.matches(text.as_py())) for text in texts],
                pa.float64(),
            )

    return docs.filter(arrow_udf(score_batches, "double")(to_utf8_bytes()) < threshold)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend a lexicon with words and stems that predict toxicity, then fit its weights and density threshold.

    ``labels`` has columns doc_id and toxic (0 or 1; other rows are ignored). At most ``max_examples`` labels are
    sampled by a hash of the id, and at most ``max_terms`` terms are added. If either class has no examples, the
    base lexicon is returned unchanged.
    """
    base_lexicon = base_lexicon or Lexicon()
    examples = _select_training_examples(docs, labels, max_examples)
    unit_weights = dict.fromkeys(
        (*base_lexicon.weights, *_select_toxic_terms(examples, max_terms)), 1.0
    )
    candidate_lexicon = replace(base_lexicon, weights=unit_weights)

    def extract_features(text: bytes) -> tuple:
        n_words, counts = candidate_lexicon.matches(text)
        return n_words, candidate_lexicon.density(n_words, counts), list(counts.items())

    features = map_texts(
        examples,
        extract_features,
        "n_words long, density double, matches map<string, long>",
        ["toxic"],
    )
    features = materialize(features, "toxicity-matches")
    if features.select("toxic").distinct().count() < 2:
        return base_lexicon
    weighted_lexicon = replace(
        base_lexicon,
        weights={
            **base_lexicon.weights,
            **dict(sorted(_fit_term_weights(features, base_lexicon.weights).collect())),
        },
    )
    return replace(
        weighted_lexicon,
        toxic_density=_fit_density_threshold(features, weighted_lexicon),
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample training texts and labels, materializing them so the corpus is scanned only once."""
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Prefilter with a generous cutoff; otherwise every task would send its full local top N to the global limit.
    candidate_labels = valid_labels.filter(
        sample_key * valid_labels.count() <= 2 * max_examples + 100
    )
    sampled_labels = materialize(
        candidate_labels.orderBy(sample_key, "doc_id").limit(max_examples),
        "toxicity-labels",
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return materialize(examples.select("text", "toxic"), "toxicity-examples")


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select words that occur mostly in toxic documents, plus stems of the remaining words that also do."""

    def count_doc_frequencies(texts: list[bytes]) -> tuple:
        counts = Counter(
            word
            for text in texts
            for word in set(fold_text(text.decode(errors="replace")).split())
        )
        return np.zeros(len(counts), np.int64), list(counts), list(counts.values())

    # Count each label separately so that tasks can pre-aggregate whole batches before the shuffle.
    toxic_counts, clean_counts = (
        flat_map_texts(
            examples.filter(col("toxic") == label),
            count_doc_frequencies,
            "term string, n long",
            ["toxic"],
        )
        for label in (True, False)
    )
    agg_exprs = F.sum(when(col("toxic"), col("n")).otherwise(0)).alias(
        "n_toxic"
    ), F.sum("n").alias("n")
    word_counts = materialize(
        toxic_counts.union(clean_counts).groupBy("term").agg(*agg_exprs),
        "toxicity-words",
    )

    is_predictive = f"n_toxic >= {MIN_SUPPORT} AND n_toxic >= {MIN_PRECISION} * n"
    stems = (
        word_counts.filter(f"NOT ({is_predictive})")
        .withColumn("size", explode(lit(list(STEM_LENGTHS))))
        .filter("size <= length(term)")
        .groupBy(expr("left(term, size) || '*'").alias("term"))
        .agg(
            F.sum("n_toxic").alias("n_toxic"),
            F.sum("n").alias("n"),
            count_if(col("n_toxic") > 0).alias("n_forms"),
        )
        .filter(
            f"{is_predictive} AND n_forms >= {MIN_SUPPORT} AND n_toxic >= {2 * MIN_SUPPORT}"
        )
        .drop("n_forms")
    )
    top_terms = (
        word_counts.filter(is_predictive)
        .unionByName(stems)
        .orderBy(desc("n_toxic"), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _fit_term_weights(features: DataFrame, priors: Mapping[str, float]) -> DataFrame:
    """Weight each term by the smoothed fraction of documents containing it that are toxic.

    Toxic documents with above-median match density are downweighted. Otherwise, every rare word in a toxic
    document with a few duplicates would be weighted as heavily as its abusive terms.
    """
    median_density = (
        features.filter("toxic AND density > 0").select(median("density")).first()[0]
        or 0.0
    )
    doc_weight = when(
        col("toxic"), least(lit(1.0), median_density / col("density"))
    ).otherwise(0.0)
    prior_map = create_map(
        *(lit(part) for entry in priors.items() for part in entry)
    ).cast("map<string, double>")
    prior = coalesce(prior_map[col("term")], lit(0.0))
    by_term = features.select(
        "toxic", "density", explode(map_keys("matches")).alias("term")
    ).groupBy("term")
    return by_term.agg(
        F.round((F.sum(doc_weight) + prior) / (F.count("*") + 1), 6).alias("weight")
    )


def _fit_density_threshold(features: DataFrame, lexicon: Lexicon) -> float:
    """Return the density threshold that minimizes classification errors, midway between adjacent densities."""

    def compute_densities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            densities = [
                lexicon.density(row["n_words"], dict(row["matches"]))
                for row in batch.to_pylist()
            ]
            yield pa.record_batch(
                {"density": pa.array(densities, pa.float64()), "toxic": batch["toxic"]}
            )

    density_df = features.mapInArrow(
        compute_densities, "density double, toxic boolean"
    ).filter("density > 0")
    density_gains = sorted(
        density_df.groupBy("density").agg(F.sum(expr("IF(toxic, 1, -1)"))).collect(),
        reverse=True,
    )
    cumulative_gains = np.cumsum([gain for _, gain in density_gains])
    if not density_gains or cumulative_gains.max() <= 0:
        return lexicon.toxic_density
    densities = [*(density for density, _ in density_gains), 0.0]
    return (
        densities[cumulative_gains.argmax()] + densities[cumulative_gains.argmax() + 1]
    ) / 2
