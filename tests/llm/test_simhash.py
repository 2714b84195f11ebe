"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import EDGE_CASE_TEXTS, create_docs_df, generate_text
from tests.support import assert_same_rows, frame
from visitcast.core.session import temporary_settings
from visitcast.llm import joins, queries, simhash
from visitcast.llm.components import find_connected_components


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return {node: min(component) for node, component in components.items()}


def test_near_duplicates_matches_brute_force(spark, corpus_dir, corpus_texts):
    hashes = {
        doc_id: reference_fingerprint(text) for doc_id, text in corpus_texts.items()
    }
    roots = reference_components(
        hashes,
        (
            (a, b)
            for a, b in combinations(hashes, 2)
            if (hashes[a] ^ hashes[b]).bit_count() <= 2
        ),
    )
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id]) for doc_id, value in hashes.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, corpus_dir).collect(), expected)


def test_fingerprint_matches_reference_for_edge_case_texts():
    for text in [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "a b c d",
        "of " * 70_000,
        generate_text(1, 70_000),
    ]:
        assert simhash.fingerprint(
            (text or "").encode()
        ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_finds_each_pair_within_hamming_distance_exactly_once(spark, distance):
    rng, values = random.Random(distance), set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))):
        bits = [63, 0, *rng.sample(range(1, 63), 5)]
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(4)))
            for _ in range(20)
        }
    signed = sorted(value - (value >> 63 << 64) for value in values)
    pairs = simhash.find_near_duplicate_pairs(
        frame(
            spark, "fingerprint long", [{"fingerprint": value} for value in signed * 2]
        ),
        distance,
    )
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs.collect()) == expected


def test_connected_components_of_chain_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, spoke) for spoke in range(100, 200)),
        (-5, -7),
        (-7, -5),
    ]
    result = find_connected_components(
        frame(spark, "a long, b long", ({"a": a, "b": b} for a, b in edges))
    )
    roots = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(result.collect()) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    skewed_df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, 7, id) AS key")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined = joins.salted_join(
            skewed_df,
            spark.range(9000).selectExpr("id AS key", "-id AS value"),
            "key",
            "id",
        )
        rows = joined.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted((row.id, row.value) for row in rows) == [
        (n, -n if n % 3 else -7) for n in range(9000)
    ]
    assert len({row.task for row in rows if row.key == 7}) >= 6


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text(1, 5000)
    other_text = generate_text(2, 50)
    expected = [(1, None), (4, text), (7, other_text), (None, generate_text(3, 50))]
    duplicates = [
        (2, ""),
        (3, " \n"),
        (5, text.upper()),
        (6, f"{text} end"),
        (7, other_text),
        (None, other_text),
    ]
    result = simhash.drop_near_duplicates(create_docs_df(spark, expected + duplicates))
    assert_same_rows(result.collect(), create_docs_df(spark, expected).collect())


def test_empty_input_has_no_clusters(spark):
    assert simhash.cluster_near_duplicates(create_docs_df(spark, [])).collect() == []
