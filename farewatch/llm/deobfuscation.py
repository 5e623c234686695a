"""Noisy-channel decoding of words obfuscated by leetspeak, spacing or repeated letters.

Each word, or run of spaced-out letters, is expanded into a lattice in which a character may be
kept, replaced by a lookalike letter, or deleted. Viterbi decoding finds the most likely path under
the channel costs and a character language model trained on the corpus. Only words whose lattice
has a single path are skipped.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import chain
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.llm.texts import batch_slices, map_texts, sanitize_text

# Maps each character to the letters it commonly replaces.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
}
SEPARATORS = " .*_-"
# Channel costs, as negative log-probabilities (natural log).
LOOKALIKE_COST = 2.0
SYMBOL_COST = 4.0
SEPARATOR_COST = 0.5
REPEAT_COST = 1.0
# A double letter is usually the correct spelling, so collapsing it costs more.
DOUBLE_COST = 4.0

# The model predicts a symbol from the previous three in the word. Symbol 0 is the word boundary,
# 1 to 26 are a to z, and all other letters map to 27.
NGRAM_ORDER = 4
_EDGE, _OTHER_LETTER, _SYMBOLS = 0, 27, 28
_NUM_CONTEXTS = _SYMBOLS ** (NGRAM_ORDER - 1)
_SPAN_CACHE_SIZE = 200_000
_MAX_CACHED_SPAN_LENGTH = 64

_WORD_CHAR = r"[\w@$!|+]"
_SPACED_WORD_REGEX = rf"[\w@$!](?:[{SEPARATORS}]++[\w@$!](?![^\W_]|[@$])){{2,}}"
# A word is ambiguous if it contains a lookalike, a repeated character or a separator.
_AMBIGUOUS_REGEX = r"[0-9@$]|[!|+]\w|(\w)\1|[.*_-]++[\w@$]"
_OBFUSCATED_WORD_REGEX = (
    rf"(?={_WORD_CHAR})(?={_WORD_CHAR}*?(?:{_AMBIGUOUS_REGEX}))[\w@$!|+.*-]*[\w@$]"
)
_CANDIDATE_PATTERN = re.compile(
    rf"(?<!{_WORD_CHAR})(?:{_SPACED_WORD_REGEX}|{_OBFUSCATED_WORD_REGEX})"
)


def _symbol_id(character: str) -> int:
    return ascii_lowercase.find(character) + 1 or (
        _OTHER_LETTER if character.isalpha() else _EDGE
    )


def train_char_model(docs: DataFrame) -> np.ndarray:
    """Train a character n-gram model and return the cost of each symbol in each context.

    Each task aggregates into a table of 28^4 counts, which bounds the data shuffled per task and
    collected to the driver. Unseen contexts back off to shorter ones with Witten-Bell smoothing.
    An empty corpus gives a uniform model.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS, np.int64)
        for batch in batches:
            for row_slice in batch_slices(texts := batch.column(0)):
                counts += np.bincount(
                    _ngram_indices(texts[row_slice].to_pylist()), minlength=len(counts)
                )
        observed = np.flatnonzero(counts)
        yield pa.record_batch([observed, counts[observed]], ["gram", "count"])

    partial_counts = docs.select(sanitize_text(F.col("text"))).mapInArrow(
        count_ngrams, "gram long, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return (
        -np.log(_smooth_counts(counts.reshape([_SYMBOLS] * NGRAM_ORDER)))
        .astype(np.float32)
        .ravel()
    )


def deobfuscate_text(text: Column, char_model: np.ndarray) -> Column:
    """Lower-case ``text`` and restore its obfuscated words. Null becomes the empty string."""

    def make_batch_decoder():
        decoder = Decoder(char_model)
        return lambda texts: list(map(decoder.restore, texts))

    return map_texts(make_batch_decoder, "string", text)


class Decoder:
    """Viterbi decoder that deobfuscates text with a character model and caches decoded spans."""

    def __init__(self, char_model: np.ndarray):
        self._costs = array("f", char_model.tobytes())
        self._known: dict[str, str] = {}

    def restore(self, text: str) -> str:
        """Lower-case ``text`` and replace each candidate span with its most likely decoding."""
        return _CANDIDATE_PATTERN.sub(self._reading, text.lower())

    def decode(self, span: str) -> str:
        """Return the lowest-cost lattice path for a span that starts and ends at word boundaries."""
        costs, paths = self._costs, {_EDGE: (0.0, None)}
        for candidates in chain(build_lattice(span), [[(" ", 0.0)]]):
            next_paths = {}
            for candidate, channel_cost in candidates:
                symbol = _symbol_id(candidate) if candidate else None
                for context, (path_cost, path) in paths.items():
                    path_cost += channel_cost
                    if candidate and (ngram := context * _SYMBOLS + symbol):
                        path_cost += costs[ngram]
                        context = ngram % _NUM_CONTEXTS if symbol else _EDGE
                    if context not in next_paths or path_cost < next_paths[context][0]:
                        next_paths[context] = (path_cost, (path, candidate))
            paths = next_paths
        characters, (path, _) = [], paths[_EDGE][1]
        while path:
            path, candidate = path
            characters.append(candidate)
        return "".join(reversed(characters))

    def _reading(self, match: re.Match) -> str:
        span = match[0]
        if span in self._known:
            return self._known[span]
        decoded = self.decode(span) if any(map(str.isalpha, span)) else span
        if len(self._known) >= _SPAN_CACHE_SIZE:
            self._known.clear()
        if len(span) <= _MAX_CACHED_SPAN_LENGTH:
            self._known[span] = decoded
        return decoded


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's ``(replacement, cost)`` candidates. An empty string is a deletion."""
    padded = f"  {span} "
    for before_previous, previous, character, following in zip(
        padded, padded[1:], span, padded[3:]
    ):
        if character in SEPARATORS:
            yield [(character, 0.0), ("", SEPARATOR_COST)]
            continue
        candidates = [(character, 0.0 if character.isalpha() else SYMBOL_COST)]
        candidates += [
            (letter, LOOKALIKE_COST) for letter in LOOKALIKES.get(character, "")
        ]
        if character == previous:
            candidates.append(
                (
                    "",
                    (
                        REPEAT_COST
                        if character in (before_previous, following)
                        else DOUBLE_COST
                    ),
                )
            )
        yield candidates


def _ngram_indices(texts: list[str]) -> np.ndarray:
    """Return the n-gram table index for every letter and word end in ``texts``."""
    joined = " " * NGRAM_ORDER + " ".join(texts).lower() + " "
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    is_ascii_letter = (code_points >= ord("a")) & (code_points <= ord("z"))
    fallback_symbols = np.strings.isalpha(code_points.view("<U1")) * np.uint32(
        _OTHER_LETTER
    )
    symbols = np.where(
        is_ascii_letter, code_points - np.uint32(ord("a") - 1), fallback_symbols
    )
    ngrams = symbols[NGRAM_ORDER:].copy()
    in_word = np.ones(len(symbols) - NGRAM_ORDER, bool)
    for lag in range(1, NGRAM_ORDER):
        lagged = symbols[NGRAM_ORDER - lag : -lag]
        in_word &= lagged != _EDGE
        ngrams += lagged * in_word * np.uint32(_SYMBOLS**lag)
    return ngrams[ngrams > 0]


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Return probabilities along the last axis, interpolated with the next lower-order model."""
    lower_order = (
        _smooth_counts(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _SYMBOLS
    )
    num_distinct = np.maximum(1, np.count_nonzero(counts, axis=-1, keepdims=True))
    return (counts + num_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_distinct
    )
