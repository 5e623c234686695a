"""SimHash near-duplicate detection, with Golay-code fuzzy hashing for candidate generation.

Fingerprints are deduplicated first, so any number of exact copies costs one row. Each distinct
fingerprint gets a few dozen blocking keys, and any two similar fingerprints share at least one
(see :class:`BlockingScheme`). Fingerprints are grouped by key and verified by Hamming distance,
and each task emits only a spanning forest of the verified edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farewatch.llm import golay
from farewatch.llm.components import connected_components, union_sets
from farewatch.llm.rows import pack_row
from farewatch.llm.texts import map_texts
from farewatch.session import materialize

SHINGLE_WORDS = 4
BITS = 64
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BlockingScheme:
    """Generates blocking keys so that fingerprints within ``max_distance`` bits always share one.

    The pigeonhole principle is applied twice. Among ``max_distance + exact_blocks`` blocks of
    bits, at least ``exact_blocks`` match exactly. The remaining bits form Golay segments, at least
    one of which is within its error tolerance. A key combines a choice of exact blocks, their
    bits, and a codeword near one segment.

    At distance 4, one exact block gives 42 keys of 25 bits per fingerprint. Two give 127 keys of
    33 bits and 100x fewer random collisions, which pays off at billions of documents or more.
    A hot key with more than ``block_rows`` fingerprints is split into blocks of that size, and
    each pair of blocks is verified in its own task. Neither setting changes the result.
    """

    max_distance: int = 4
    exact_blocks: int = 1
    block_rows: int = 1024

    def tolerances(self) -> list[int]:
        """Return the bit errors tolerated per segment; one more in each exceeds ``max_distance``."""
        error_limit = self.max_distance + 1
        num_segments = min(
            error_limit, max(2, -(-error_limit // (golay.MAX_TOLERANCE + 1)))
        )
        return [(error_limit + i) // num_segments - 1 for i in range(num_segments)]

    def tables(self) -> Iterator[tuple[list[int], list[int], int]]:
        """Yield each hash table's exact-match bit positions, segment positions and tolerance."""
        blocks = np.array_split(np.arange(BITS), self.max_distance + self.exact_blocks)
        tolerances = self.tolerances()
        for selected_blocks in combinations(blocks, self.exact_blocks):
            exact_bits = np.concatenate(selected_blocks)
            segments = np.array_split(
                np.setdiff1d(np.arange(BITS), exact_bits), len(tolerances)
            )
            for segment, tolerance in zip(segments, tolerances, strict=True):
                yield exact_bits.tolist(), segment[
                    : golay.WORD_BITS
                ].tolist(), tolerance

    def keys(self, fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield aligned arrays of blocking keys and their fingerprints for each hash table."""
        for table_id, (exact_bits, segment, tolerance) in enumerate(self.tables()):
            row_indices, codeword_indices = golay.fuzzy_keys(
                _gather_bits(fingerprints, segment), tolerance
            )
            keys = _gather_bits(fingerprints, exact_bits)[row_indices].view(np.uint64)
            for part in (codeword_indices.view(np.uint64), np.uint64(table_id)):
                keys = keys * _HASH_MULTIPLIER + part
            yield keys.view(np.int64), fingerprints[row_indices]


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles, counting duplicates. A text shorter than a shingle is
    treated as one shingle; a null or blank text returns 0.
    """

    def hash_batch(texts: list[str]) -> list[int]:
        return [_simhash(text, shingle_words) for text in texts]

    return map_texts(lambda: hash_batch, "bigint", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    scheme: BlockingScheme = BlockingScheme(),
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Rows are connected if their fingerprints are within ``scheme.max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null and blank texts are
    matched like any other. ``component_id`` is null only if all ids in the component are null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members, representatives = _find_components(fingerprints, scheme)
    groups = members.join(representatives, "root").select("fingerprint", "component_id")
    return fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    scheme: BlockingScheme = BlockingScheme(),
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each of the :func:`near_duplicate_groups`."""
    _, representatives = _find_components(
        _compute_fingerprints(docs, shingle_words), scheme
    )
    key_cols = ["id_hash", "text_hash"]
    matched_df = docs.select(pack_row(docs), *_row_key()).join(
        representatives, key_cols, "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols))
    return (
        matched_df.withColumn("number", row_number).filter("number = 1").select("row.*")
    )


def find_similar_fingerprints(
    fingerprints: DataFrame, scheme: BlockingScheme
) -> DataFrame:
    """Return ``left``, ``right`` edges that span each component of similar distinct fingerprints."""

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in scheme.keys(batch.column(0).to_numpy()):
                yield pa.record_batch(list(columns), ["key", "fingerprint"])

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = _spanning_edges(batch.column(0), scheme.max_distance)
            yield pa.record_batch(list(edges), ["left", "right"])

    keys = fingerprints.select("fingerprint").mapInArrow(
        generate_keys, "key bigint, fingerprint bigint"
    )
    block_counts = keys.groupBy("key").agg(
        F.ceil(F.count("*") / scheme.block_rows).alias("blocks")
    )
    hot_keys = materialize(block_counts.filter("blocks > 1"), "crowded-keys")
    num_blocks = F.coalesce("blocks", F.lit(1))
    salted = keys.join(hot_keys, "key", "left").select(
        "key",
        "fingerprint",
        F.pmod(F.xxhash64("fingerprint"), num_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    )
    buckets = salted.groupBy(
        "key", F.least("own", "other"), F.greatest("own", "other")
    ).agg(F.collect_list("fingerprint").alias("members"))
    candidate_buckets = buckets.filter(F.size("members") > 1).select("members")
    return candidate_buckets.mapInArrow(verify_candidates, "left bigint, right bigint")


def _row_key() -> list[Column]:
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    return materialize(
        docs.select("doc_id", *_row_key(), fingerprint_col), "fingerprints"
    )


def _find_components(
    fingerprints: DataFrame, scheme: BlockingScheme
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's ``root`` and each component's representative document."""
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "id_hash", "text_hash"
    )
    distinct = fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    distinct = materialize(distinct, "distinct-fingerprints")
    roots = connected_components(find_similar_fingerprints(distinct, scheme))
    members = distinct.join(
        roots, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    first_docs = members.groupBy("root").agg(F.min("first").alias("first"))
    representatives = first_docs.select(
        "root",
        F.col("first.doc_id").alias("component_id"),
        "first.id_hash",
        "first.text_hash",
    )
    return members.drop("first"), materialize(representatives, "group-heads")


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _gather_bits(fingerprints: np.ndarray, positions: list[int]) -> np.ndarray:
    gathered = np.zeros_like(fingerprints)
    for position in positions:
        gathered = gathered << 1 | (fingerprints >> position & 1)
    return gathered


def _spanning_edges(
    buckets: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs in each bucket and link each fingerprint to its component's minimum."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    fingerprints, node_ids = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    roots = np.arange(len(fingerprints))
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        indices = indices[indices + offset < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        roots = union_sets(roots, node_ids[matches], node_ids[matches + offset])
    is_non_root = roots != np.arange(len(fingerprints))
    return fingerprints[is_non_root], fingerprints[roots[is_non_root]]
