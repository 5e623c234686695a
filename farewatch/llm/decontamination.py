"""Benchmark decontamination: find benchmark questions and answers in documents with Aho-Corasick.

Documents and benchmark texts are normalised the same way: A-Z are lower-cased, and a word is a run
of ASCII letters, ASCII digits and non-ASCII characters. Every word n-gram of a benchmark text is a
pattern, and a text shorter than the window is a single pattern. The automaton is built once and
broadcast. Each document is scanned once, regardless of the number of patterns, and is never
shuffled or persisted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.llm.rows import pack_row
from farewatch.llm.texts import map_texts, sanitize_text
from farewatch.llm.word_automaton import SEPARATOR_ID, WordAutomaton

WINDOW_WORDS = 10
# Each Python worker holds the automaton, which is about six times the size of the benchmark.
MAX_BENCHMARK_BYTES = 256 << 20
MATCH_COLUMNS = ("n_words", "n_hit", "item_ids", "spans")
_MATCH_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, "
    "spans: array<struct<start: bigint, end: bigint, first_word: bigint, words: bigint>>>"
)
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_HIT_RUN_PATTERN = re.compile(b"\x01+")
# Not a word character, so it is safe to use as a delimiter between texts.
_TEXT_SEPARATOR = "|"


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    most_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the ``fields`` of ``benchmark``.

    ``n_hit`` counts how many of the document's ``n_words`` are covered by a matching n-gram.
    ``spans`` lists the runs of matched words, with ``start`` and ``end`` as zero-based,
    end-exclusive code point offsets into the original text. ``item_ids`` lists the matched items as
    sorted strings; a null id becomes the empty string. Null texts on either side are treated as
    empty, and duplicate items count once. An empty benchmark produces no matches, and empty input
    produces empty output.

    The benchmark's size is checked before it is collected. If it exceeds ``most_bytes``, a
    ``ValueError`` is raised instead of truncating it; increase the limit along with worker memory.
    """
    scanned = _scan_documents(
        docs, benchmark, fields, window_words, most_bytes, MATCH_COLUMNS
    )
    return scanned.select("row.*", "found.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    most_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Return the rows for which :func:`find_benchmark_passages` finds no match, unchanged."""
    scanned = _scan_documents(docs, benchmark, fields, window_words, most_bytes, ())
    return scanned.filter("found.n_hit = 0").select("row.*")


@dataclass(frozen=True)
class PassageFinder:
    """An ``automaton`` over benchmark texts, with lookup arrays for its word and item indices."""

    automaton: WordAutomaton
    vocabulary: pa.Array
    item_ids: pa.Array

    @classmethod
    def build(
        cls, items: Sequence[tuple[str, str]], window_words: int
    ) -> PassageFinder:
        """Build a finder from ``(item_id, text)`` pairs."""
        encoded = _tokenize([text for _, text in items]).dictionary_encode()
        automaton = WordAutomaton.build(encoded.indices.to_numpy(), window_words)
        item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        return cls(automaton, encoded.dictionary, item_ids)

    def scan(self, texts: Sequence[str]) -> list[dict]:
        """Return one match result per text, keyed by ``MATCH_COLUMNS``."""
        token_ids = (
            pc.index_in(_tokenize(texts), self.vocabulary).fill_null(-1).to_numpy()
        )
        starts, ends, patterns = self.automaton.matches(
            np.maximum(token_ids, SEPARATOR_ID)
        )
        start_counts, end_counts = (
            np.bincount(positions, minlength=len(token_ids))
            for positions in (starts, ends)
        )
        hit_mask = (np.cumsum(start_counts - end_counts) > 0).tobytes()

        boundaries = np.flatnonzero(token_ids == SEPARATOR_ID)
        order = np.argsort(starts)
        match_offsets = np.searchsorted(starts[order], boundaries)
        results = []
        for text, (left_sep, right_sep), (match_start, match_end) in zip(
            texts,
            pairwise(boundaries.tolist()),
            pairwise(match_offsets.tolist()),
            strict=True,
        ):
            text_hits = hit_mask[left_sep + 1 : right_sep]
            item_ids = []
            spans = []
            if match_start < match_end:
                item_indices = self.automaton.texts_with(
                    patterns[order[match_start:match_end]]
                )
                item_ids = sorted(set(self.item_ids.take(item_indices).to_pylist()))
                spans = _original_spans(text, text_hits)
            results.append(
                dict(
                    zip(
                        MATCH_COLUMNS,
                        (len(text_hits), text_hits.count(1), item_ids, spans),
                    )
                )
            )
        return results


def _tokenize(texts: Sequence[str]) -> pa.Array:
    """Return the normalised words of all texts, with a separator before and after each text."""
    normalized = [
        b"",
        *(text.encode().translate(_BYTE_NORMALIZATION_TABLE) for text in texts),
        b"",
    ]
    joined = f" {_TEXT_SEPARATOR} ".encode().join(normalized).strip()
    return pc.ascii_split_whitespace(pa.array([joined], pa.large_string())).flatten()


def _original_spans(text: str, hit_mask: bytes) -> list[tuple[int, int, int, int]]:
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    runs = [run.span() for run in _HIT_RUN_PATTERN.finditer(hit_mask)]
    return [
        (word_spans[start][0], word_spans[end - 1][1], start, end - start)
        for start, end in runs
    ]


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window_words: int,
    most_bytes: int,
    replaced_columns: Sequence[str],
) -> DataFrame:
    """Return each document as a ``row`` struct, with its matches in a ``found`` struct."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.explode(F.array(*[sanitize_text(F.col(field)) for field in fields])).alias(
            "text"
        ),
    ).distinct()
    [size] = items.agg(
        F.sum(F.octet_length("item_id") + F.octet_length("text") + 1)
    ).first()
    if size and size > most_bytes:
        raise ValueError(
            f"The benchmark has {size} bytes, and at most {most_bytes} are allowed."
        )
    finder = PassageFinder.build(items.collect(), window_words)
    # Broadcast only arrays, so workers can deserialise them without this package installed.
    finder_state = (vars(finder.automaton), finder.vocabulary, finder.item_ids)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(finder_state)

    def make_scanner() -> Callable:
        automaton_arrays, *lookups = broadcast_state.value
        return PassageFinder(WordAutomaton(**automaton_arrays), *lookups).scan

    matches = map_texts(make_scanner, _MATCH_SCHEMA, F.col("text"))
    return docs.select(pack_row(docs, *replaced_columns), matches.alias("found"))
