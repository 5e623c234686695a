"""Exact token counts for byte-level BPE tokenizers, using vectorized merges.

The pre-tokens of a batch are concatenated into one numpy array. Each iteration merges the
lowest-ranked pair of every pre-token at once and drops pre-tokens with no merges left. Token lists
are never built. The tokenizer's own normalizer and pre-tokenizer split the text, so Unicode is
handled exactly as in training; its BPE model is not run.
"""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from farewatch.llm.texts import map_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_PIECE_CACHE_SIZE = 500_000
_MAX_CACHED_PIECE_LENGTH = 64
_NUM_CODE_POINTS = 0x110000
# Matches a word with its leading whitespace. Unicode does not treat U+001C to U+001F as whitespace.
_PIECE_PATTERN = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
_PROBE_TEXT = "It's  a test.\n\nOf 12 pieces,\tand é \n more!\n"


def token_count(
    text: Column, tokenizer_file: str, tokenizer_dir: str | None = None
) -> Column:
    """Count the tokens in the full text, excluding BOS/EOS tokens. Null or empty text gives 0.

    ``tokenizer_file`` uses the JSON format of the ``tokenizers`` library. A relative path is
    resolved against ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``. The file is only
    needed on the driver. A special token that appears in the text counts as a single token.
    """
    path = (
        Path(tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""))
        / tokenizer_file
    )
    counter = TokenCounter(json.loads(path.read_text(encoding="utf-8")))
    return map_texts(lambda: counter.count, "bigint", text)


class MergeTable:
    """Applies the merge rules of a BPE model to ragged arrays of symbol ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        ids = np.array(
            [[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in pairs]
        )
        ids = ids.reshape(-1, 3).astype(np.int64)
        self._symbols = max(vocabulary.values()) + 1
        self._never = len(ids)
        creation_rank = np.full(self._symbols, -1)
        creation_rank[ids[:, 2]] = np.arange(len(ids))
        if (creation_rank[ids[:, :2]].max(axis=1) >= np.arange(len(ids))).any():
            raise ValueError("A merge is ranked before one that makes its parts.")
        pair_keys = np.append(ids[:, 0] * self._symbols + ids[:, 1], self._symbols**2)
        self._ranks = np.argsort(pair_keys)
        self._pair_keys = pair_keys[self._ranks]
        self._merged = ids[:, 2]
        self._joins = np.unique(
            [ord(a[-1]) * _NUM_CODE_POINTS + ord(b[0]) for a, b in pairs]
        )

    def seams(self, code_points: np.ndarray) -> np.ndarray:
        """Return the indices of code points that no merge rule joins to the next code point.

        The two sides of such a boundary merge independently. Splitting there avoids a full pass
        over a very long word for every merge rank that occurs in it.
        """
        bigram_keys = (
            code_points[:-1].astype(np.int64) * _NUM_CODE_POINTS + code_points[1:]
        )
        return np.flatnonzero(~np.isin(bigram_keys, self._joins))

    def surviving(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of symbols left in each non-empty sequence after all merges."""
        counts = lengths.copy()
        sequence_ids = np.arange(len(lengths))
        ranks = np.zeros_like(symbols)
        changed = np.ones(len(symbols), bool)
        while len(sequence_ids):
            starts = np.cumsum(lengths) - lengths
            stale = np.flatnonzero(changed[:-1] | changed[1:])
            ranks[stale] = self._rank(symbols[stale], symbols[stale + 1])
            ranks[starts + lengths - 1] = self._never
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_active = min_ranks < self._never
            keep_mask = np.repeat(is_active, lengths)
            merge_idx = _select_non_overlapping(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            changed = np.zeros(len(symbols), bool)
            changed[merge_idx], keep_mask[merge_idx + 1] = True, False
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[is_active]
            sequence_ids = sequence_ids[is_active]
            counts[sequence_ids] = lengths
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            changed = changed[keep_mask]
        return counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._symbols + right
        idx = np.searchsorted(self._pair_keys, keys)
        return np.where(self._pair_keys[idx] == keys, self._ranks[idx], self._never)


class TokenCounter:
    """Counts tokens in texts, running BPE once per distinct word in a batch."""

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        _check_supported(config)
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._merges = MergeTable(vocabulary, model["merges"])
        alphabet = ByteLevel.alphabet()
        self._inner_id, self._last_id = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
        for char in alphabet:
            self._inner_id[ord(char)] = vocabulary[char]
            self._last_id[ord(char)] = vocabulary[char + suffix]
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": empty_model, "added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        piecewise_tokens = [
            token
            for piece in _PIECE_PATTERN.findall(_PROBE_TEXT)
            for token in self._cut(piece)
        ]
        self._splits_at_spaces = piecewise_tokens == self._cut(_PROBE_TEXT) and all(
            _PIECE_PATTERN.fullmatch(token) for token in special_tokens
        )
        self._known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""
        if len(self._known) > _PIECE_CACHE_SIZE:
            self._known.clear()
        pieces = [
            _PIECE_PATTERN.findall(text) if self._splits_at_spaces else [text]
            for text in texts
        ]
        uncached = list(set().union(*pieces).difference(self._known))
        self._known.update(zip(uncached, self._count_pieces(uncached), strict=True))
        counts = [
            sum(map(self._known.__getitem__, text_pieces)) for text_pieces in pieces
        ]
        for piece in uncached:
            if len(piece) > _MAX_CACHED_PIECE_LENGTH:
                del self._known[piece]
        return counts

    def _count_pieces(self, pieces: list[str]) -> list[int]:
        counts = np.zeros(len(pieces), np.int64)
        piece_ids = []
        pre_tokens = []
        for piece_id, piece in enumerate(pieces):
            segments = self._special.split(piece)
            counts[piece_id] = len(segments) - 1
            for segment in segments:
                pre_tokens += self._cut(segment)
            piece_ids += [piece_id] * (len(pre_tokens) - len(piece_ids))
        lengths = np.fromiter(map(len, pre_tokens), np.int64)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        symbols = self._inner_id[code_points]
        last_idx = np.cumsum(lengths) - 1
        symbols[last_idx] = self._last_id[code_points[last_idx]]
        ends = np.union1d(last_idx, self._merges.seams(code_points))
        token_counts = self._merges.surviving(symbols, np.diff(ends, prepend=-1))
        np.add.at(
            counts,
            np.array(piece_ids, np.int64)[np.searchsorted(last_idx, ends)],
            token_counts,
        )
        return counts.tolist()

    def _cut(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [
            token
            for token, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
            if token
        ]


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Select non-overlapping pair positions greedily from the left, for runs such as ``aaaa``."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]


def _check_supported(config: dict) -> None:
    model = config["model"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if model.get("type") != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("Only byte-level BPE tokenizers can be counted.")
    unsupported = [name for name in model_options if model.get(name)]
    unsupported += [
        name
        for token in config["added_tokens"]
        for name in token_options
        if token[name]
    ]
    if unsupported:
        raise ValueError(f"Unsupported tokenizer options: {sorted(set(unsupported))}")
