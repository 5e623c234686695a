"""Group rare spelling variants under a frequent word at edit distance 1, using a permuterm index.

Each word gets a terminator and is rotated to every position. In the rotation that ends with the
edited character, both words share everything before that character. After sorting the rotations,
one prefix range contains the words that differ only at that position, and the word that omits it::

    llo$h      hllo
    llo$h a    hallo
    llo$h e    hello

A range contains at most one word per letter of the alphabet, plus one, regardless of word
frequency. A single scan of the range gives each word its neighbour count and its most frequent
neighbour, without generating pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from farewatch.llm.texts import ascii_lower, sanitize_text
from farewatch.operators.ordering import with_surrogate_ids
from farewatch.schemas import BIGINT, BOOLEAN, INT, TEXT, struct_of
from farewatch.session import materialize, materialize_with_metrics

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
MIN_FREQUENCY_RATIO = 5

_TERMINATOR = "$"
# Longer prefixes are truncated and hashed to keep the index size linear in word length.
_MAX_UNHASHED_LENGTH = 48
_ENTRIES_PER_BATCH = 50_000
_INDEX_ENTRY_SCHEMA = struct_of(
    rank=BIGINT, prefix=TEXT, edit_at=INT, is_whole=BOOLEAN, is_deletable=BOOLEAN
)


def extract_words(
    docs: DataFrame, letters: str = LETTERS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``min_length`` or more ``letters``.

    ``letters`` is the body of a regex character class. Only A-Z are lowercased. Null and empty
    texts produce no words, and duplicate rows produce duplicate words.
    """
    matches = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}"), 0)
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn("word", ascii_lower(F.col("word")))


def group_variants(
    words: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = MIN_FREQUENCY_RATIO,
) -> DataFrame:
    """Map each distinct ``word`` to its canonical spelling.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included.
    ``n`` is the word's frequency, and ``n_near`` counts the included words one code point
    insertion, deletion or substitution away. ``form`` is the most frequent of these (ties broken
    by code point order) if its frequency ``form_n`` is at least ``dominance * n``; otherwise both
    are null. ``root`` is the end of the ``form`` chain, or the word itself if it has no form.

    Null words and other columns are ignored. There is no maximum word length, and empty input
    returns an empty result.
    """
    if dominance <= 1:
        raise ValueError("A form must be more common than its variant.")
    counts = words.groupBy(F.make_valid_utf8("word").alias("word")).agg(
        F.count("*").alias("n")
    )
    counts = counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count))
    # The frequency rank is the word's surrogate key in the index; the lowest rank is the best form.
    with_rarity = materialize(counts, "word-counts").withColumn("rarity", -F.col("n"))
    ranked = with_surrogate_ids(with_rarity, ["rarity", "word"]).withColumnRenamed(
        "id", "rank"
    )
    vocabulary = materialize(ranked.drop("rarity"), "vocabulary")

    candidates = vocabulary.toDF("nearest", "form", "form_n")
    neighbours = vocabulary.join(
        _find_neighbours(_build_permuterm_index(vocabulary)), "rank", "left"
    )
    is_dominant = F.col("form_n") >= dominance * F.col("n")
    forms = neighbours.join(
        candidates,
        F.coalesce(neighbours.nearest, neighbours.rank) == candidates.nearest,
    ).select(
        "word",
        F.when(is_dominant, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_dominant, F.col("form_n")).alias("form_n"),
    )
    forms = materialize(forms, "word-forms")
    return forms.join(_resolve_roots(forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def rotation_prefixes(word: str) -> Iterator[tuple[str, int, bool, bool]]:
    """Generate index entries for each rotation of a word, with and without its last character.

    Yields ``(prefix, edit_at, is_whole, is_deletable)``: the prefix, the edit position, whether the
    rotation is complete, and whether its last character is deletable. Deleting any character in a
    run of identical characters gives the same word, so only the first is marked deletable.
    """
    is_long = len(word) > _MAX_UNHASHED_LENGTH
    prefix_hashes, suffix_hashes = (
        (_prefix_digests(word), _prefix_digests(word[::-1])[::-1])
        if is_long
        else ((), ())
    )
    for skipped in (0, 1):
        for pos in range(len(word) + 1 - skipped):
            start = pos + skipped
            if len(word) - skipped <= _MAX_UNHASHED_LENGTH:
                prefix = word[start:] + _TERMINATOR + word[:pos]
            else:
                prefix = (
                    word[start : start + _MAX_UNHASHED_LENGTH]
                    + suffix_hashes[start]
                    + _TERMINATOR
                    + prefix_hashes[pos]
                )
            yield prefix, pos, not skipped, skipped == 1 and (
                pos == 0 or word[pos] != word[pos - 1]
            )


def _prefix_digests(word: str) -> list[str]:
    """Compute a 128-bit digest of every prefix, starting with the empty one, in linear time."""
    hasher = xxhash.xxh3_128()
    digests = [hasher.hexdigest()]
    for character in word:
        hasher.update(character.encode())
        digests.append(hasher.hexdigest())
    return digests


def _build_permuterm_index(vocabulary: DataFrame) -> DataFrame:
    """Build an index of all rotations, range-partitioned by prefix and edit position."""
    schema = to_arrow_schema(_INDEX_ENTRY_SCHEMA)

    def generate_rotations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        words = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        entries = (
            (rank, *entry) for rank, word in words for entry in rotation_prefixes(word)
        )
        while entry_batch := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*entry_batch, strict=True))), schema
            )

    entries = vocabulary.select("rank", sanitize_text(F.col("word"))).mapInArrow(
        generate_rotations, _INDEX_ENTRY_SCHEMA
    )
    return entries.repartitionByRange("prefix", "edit_at")


def _find_neighbours(index: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` and ``nearest`` rank for each ``rank`` with neighbours.

    ``nearest`` is the lowest neighbour rank, or the word's own rank if it is the lowest in a range.
    """
    is_whole, rank = F.col("is_whole"), F.col("rank")
    edit_conditions = {
        "shorter": is_whole,
        "replaced": ~is_whole,
        "longer": F.col("is_deletable"),
    }
    window = Window.partitionBy("prefix", "edit_at")
    range_stats = index.withColumns(
        {
            name: F.struct(
                F.count_if(condition).over(window).alias("count"),
                F.min(F.when(condition, rank)).over(window).alias("best"),
            )
            for name, condition in edit_conditions.items()
        }
    )
    deletion_count = F.when(F.col("is_deletable"), F.col("shorter.count")).otherwise(0)
    neighbour_count = F.when(is_whole, F.col("longer.count")).otherwise(
        F.col("replaced.count") - 1 + deletion_count
    )
    best_rank = F.when(is_whole, F.col("longer.best")).otherwise(
        F.least("replaced.best", "shorter.best")
    )
    return (
        range_stats.select(
            "rank", neighbour_count.alias("count"), best_rank.alias("best")
        )
        .where(F.col("count") > 0)
        .groupBy("rank")
        .agg(F.sum("count").alias("n_near"), F.min("best").alias("nearest"))
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping.

    Each iteration doubles the path length covered. Frequencies grow geometrically along a chain,
    so few iterations are needed.
    """
    edges = forms.select("word", F.col("form").alias("root")).dropna()
    while True:
        joined = edges.join(edges.toDF("root", "further"), "root", "left")
        joined, metrics = materialize_with_metrics(
            joined, "word-roots", moved=F.count("further")
        )
        edges = joined.select("word", F.coalesce("further", "root").alias("root"))
        if not metrics.get("moved"):
            return edges
