"""Near-duplicate detection with SimHash, using the anchor points of a covering code to generate candidate pairs.

The anchors are the codewords of the Hamming code on the lower 63 bits of a fingerprint. Its covering radius is 1,
so every fingerprint is at most one bit from its nearest anchor (the ``home`` column), and a fingerprint within ``d``
bits of another is within ``1 + d`` bits of the other's home anchor. Each distinct fingerprint is therefore replicated
to the anchors within ``1 + d`` bits and compared with the fingerprints assigned to them (Afrati et al., 2012).

At most 128 fingerprints share a home anchor in any corpus, so there are no hot join keys and work scales linearly.
"""

from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    expr,
    shiftleft,
    struct,
)
from xxhash import xxh64_intdigest

from visitcast.core.frames import top_n_per_group, create_local_df
from visitcast.core.storage import materialize
from visitcast.llm.components import find_connected_components
from visitcast.llm.joins import salted_join
from visitcast.llm.tasks import map_texts, id_nulls_last

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# A fingerprint has 651 candidate anchors at a Hamming distance of 2, 9,959 at 3, and 119,784 at 4.
LARGEST_DISTANCE = 3

_CODE_BITS = 63
_CODE_MASK = (1 << _CODE_BITS) - 1
_CHECK_BITS = 6
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A bit is 1 if it is set in over half of the
    shingles' XXH64 hashes, including duplicates. A text with fewer than ``shingle_words`` words forms a single
    shingle; a text with no words returns zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=HASH_SEED), shingles), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each pair ``(a, b)`` of distinct ``fingerprint`` values within ``max_distance`` bits exactly once."""
    if not 0 <= max_distance <= LARGEST_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {LARGEST_DISTANCE}")
    points = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("word", col("fingerprint").bitwiseAND(_CODE_MASK))
        # Each row explodes into hundreds, so prevent Spark from coalescing these small partitions.
        .repartition(
            int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "word",
        )
        .withColumn("syndrome", _syndrome(col("word")))
        .withColumn(
            "home", expr("IF(syndrome = 0, word, word ^ shiftleft(1L, syndrome - 1))")
        )
    )
    # The lookup table has one row per syndrome, regardless of corpus size.
    flip_masks = create_local_df(
        points.sparkSession,
        enumerate(_flip_masks_by_syndrome(1 + max_distance)),
        "syndrome int, flips array<long>",
    )
    # For each pair, only the fingerprint with the smaller home anchor needs to be replicated. Encode it as its XOR
    # with the anchor, which has few set bits and compresses far better than the full fingerprint.
    probe_df = (
        points.join(broadcast(flip_masks), "syndrome")
        .selectExpr("fingerprint", "word", "home", "explode(flips) AS flip")
        .filter("word ^ flip >= home")
        .selectExpr("word ^ flip AS anchor", "fingerprint ^ word ^ flip AS way_back")
    )
    build_df = points.selectExpr("home AS anchor", "fingerprint AS b").hint(
        "shuffle_hash"
    )
    is_home_anchor = f"bit_count(way_back & {_CODE_MASK}) <= 1"
    return (
        probe_df.join(build_df, "anchor")
        .withColumn("a", expr("anchor ^ way_back"))
        .filter(
            f"bit_count(a ^ b) <= {max_distance} AND (a < b OR NOT {is_home_anchor})"
        )
        .select("a", "b")
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's doc_id, fingerprint and component_id (the smallest doc_id in its connected component).

    Texts with no words have fingerprint zero and are clustered like any other. Fingerprints are deduplicated
    before the pair search, but duplicate input rows are preserved in the output.
    """
    fingerprints = map_texts(
        docs, lambda text: (fingerprint(text, shingle_words),), "fingerprint long"
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    roots = find_connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    fingerprint_groups = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
        .join(roots.hint("merge"), "fingerprint", "left")
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    fingerprint_groups = materialize(fingerprint_groups, "classes")
    components = fingerprint_groups.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labels = salted_join(fingerprint_groups, components, "root", "fingerprint").select(
        "fingerprint", "component_id"
    )
    return salted_join(fingerprints, labels, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, breaking ties by ascending text."""
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    canonical_ids = clusters.filter("doc_id <=> component_id").select(
        id_nulls_last().alias("id")
    )
    canonical_docs = docs.select(
        id_nulls_last().alias("id"), struct("*").alias("doc")
    ).join(canonical_ids.hint("merge"), "id", "left_semi")
    return top_n_per_group(canonical_docs, ["id"], "doc.text", 1).select("doc.*")


def _syndrome(word: Column) -> Column:
    """Return the XOR of the 1-based positions of set bits: zero for a codeword, else the position to correct."""
    masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check & 1)
        for check in range(_CHECK_BITS)
    ]
    return sum(
        shiftleft(bit_count(word.bitwiseAND(mask)) % 2, check)
        for check, mask in enumerate(masks)
    )


def _flip_masks_by_syndrome(radius: int) -> list[list[int]]:
    """List, per syndrome, all XOR masks of at most ``radius`` bits that map a word with that syndrome to a codeword."""
    by_syndrome: list[list[int]] = [[] for _ in range(1 << _CHECK_BITS)]
    for n_bits in range(radius + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), n_bits):
            by_syndrome[reduce(xor, positions, 0)].append(
                sum(1 << (position - 1) for position in positions)
            )
    return by_syndrome
