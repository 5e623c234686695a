"""Tests for SimHash grouping against a brute-force reference, and for Golay key guarantees."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from farewatch.llm import golay, queries
from farewatch.llm.components import connected_components
from farewatch.llm.simhash import (
    BlockingScheme,
    find_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import to_sorted_tuples


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 4] for n in range(max(1, len(words) - 3))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(node_ids, has_edge):
    """Return the minimum ID in each node's component, using iterative label propagation."""
    edges = [(a, b) for a in range(len(node_ids)) for b in range(a) if has_edge(a, b)]
    labels = list(node_ids)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def flip_random_bits(rng, words, bit_width, num_flips):
    masks = [
        sum(1 << bit for bit in rng.sample(range(bit_width), num_flips)) for _ in words
    ]
    return words ^ np.array(masks, "u8")


def test_each_word_has_one_or_six_nearby_codewords():
    word_indices, codeword_indices = golay.fuzzy_keys(np.arange(0, 2**23, 101), 2)
    assert set(np.bincount(word_indices)) == {1, 6}
    assert set(codeword_indices) == set(range(4096))


@pytest.mark.parametrize("tolerance", [1, 2])
def test_words_within_tolerance_share_codeword_for_every_syndrome(tolerance):
    words = np.arange(2048) + (0xABC << 11)
    original_keys = set(zip(*golay.fuzzy_keys(words, tolerance), strict=True))
    masks = {
        1 << a | (1 << b if tolerance == 2 else 0)
        for a in range(23)
        for b in range(a + 1)
    }
    for mask in masks:
        shared_keys = original_keys.intersection(
            zip(*golay.fuzzy_keys(words ^ mask, tolerance), strict=True)
        )
        assert len({word_index for word_index, _ in shared_keys}) == len(words)


@pytest.mark.parametrize(
    "distance, exact_blocks", [(0, 1), (1, 1), (3, 1), (4, 1), (4, 2), (7, 1)]
)
def test_fingerprints_within_hamming_distance_share_blocking_key(
    distance, exact_blocks
):
    rng = random.Random(distance)
    scheme = BlockingScheme(distance, exact_blocks)
    left = np.array([rng.getrandbits(64) for _ in range(3000)], "u8")
    right = flip_random_bits(rng, left, 64, distance)
    matched = set()
    for (left_keys, left_fps), (right_keys, right_fps) in zip(
        scheme.keys(left.view("i8")), scheme.keys(right.view("i8")), strict=True
    ):
        right_to_left = dict(
            zip(right.view("i8").tolist(), left.view("i8").tolist(), strict=True)
        )
        candidates = {
            (key, right_to_left[fp])
            for key, fp in zip(right_keys.tolist(), right_fps.tolist())
        }
        matched |= {
            fp
            for _, fp in candidates.intersection(
                zip(left_keys.tolist(), left_fps.tolist())
            )
        }
    assert len(matched) == len(left)


def test_hot_keys_preserve_connectivity_without_emitting_all_pairs(spark):
    rng = random.Random(1)
    centres = np.array([0, 2**64 - 1, rng.getrandbits(64)], "u8").repeat(40)
    perturbed = np.concatenate(
        [flip_random_bits(rng, centres, 64, num_flips) for num_flips in (1, 3, 5)]
    )
    fingerprints = np.unique(perturbed).view("i8").tolist()
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges_df = find_similar_fingerprints(fingerprints_df, BlockingScheme(block_rows=16))
    roots = dict(connected_components(edges_df).collect())

    def is_similar(a, b):
        return ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4

    assert [roots.get(fp, fp) for fp in fingerprints] == reference_connected_components(
        fingerprints, is_similar
    )
    num_similar_pairs = sum(
        is_similar(a, b) for a in range(len(fingerprints)) for b in range(a)
    )
    assert edges_df.distinct().count() < num_similar_pairs / 2


def test_connected_components_map_chain_and_hub_nodes_to_minimum_id(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, n) for n in range(500, 600)],
        (7, 7),
        (700, 700),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "left long, right long")
    )
    expected = {n: 0 for n in range(1, 100)} | {n: 500 for n in [*range(501, 600), 999]}
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.items())


def test_groups_match_brute_force(spark, tmp_path):
    base_words = prose("base", 1500).split()
    variants = [
        " ".join([*base_words[: 1500 - 9 * n], *prose(n, 3).split()]) for n in range(25)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        variants[0].upper(),
        *[prose(n, 30) for n in range(20)],
        "one",
    ]
    rows = [(1000 - 7 * n, text) for n, text in enumerate(texts)]
    fingerprints = list(map(plain_fingerprint, texts))
    groups = reference_connected_components(
        [doc_id for doc_id, _ in rows],
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4,
    )
    assert len(set(groups)) < len(set(fingerprints))
    result_df = queries.simhash_groups(spark, write_corpus(tmp_path, rows, {}, []))
    expected = [
        (row[0], f"{fp:016x}", g)
        for row, fp, g in zip(rows, fingerprints, groups, strict=True)
    ]
    assert to_sorted_tuples(result_df) == sorted(expected, key=repr)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a = prose(1, 40)
    text_b = prose(2, 40)
    text_c = prose(3, 40)
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
    ]
    rows += [(7, None), (8, "")]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(5, text_a), (5, text_b), (None, text_c), (7, None)]
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == sorted(
        expected, key=repr
    )
    assert near_duplicate_groups(docs).count() == len(rows)
