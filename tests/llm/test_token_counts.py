"""Tests for token counting, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import json
import os
import random
from functools import cache
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farewatch.llm import queries
from farewatch.llm.token_counts import MergeTable, TokenCounter
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, write_corpus
from tests.support import to_sorted_tuples

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "'s",
    "'LL",
    "the",
    "aaaa",
    "Σ",
    "é",
    "42",
]
WHITESPACE_CHARS = list(" \n\t\x1c\x85\xa0᠎ 　​")
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS + WHITESPACE_CHARS) | st.text(max_size=4)
).map("".join)


def read_tokenizer_json(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


@cache
def counters(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_json(name))

    def reference_count(text):
        return len(tokenizer.encode(text or "", add_special_tokens=False))

    return TokenCounter(json.loads(read_tokenizer_json(name))), reference_count


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, max_size=5))
@example([text or "" for text in EDGE_CASE_TEXTS])
def test_counts_match_reference_tokenizer(name, texts):
    counter, reference_count = counters(name)
    assert counter.count(texts) == list(map(reference_count, texts))


def test_overlapping_pairs_merge_left_to_right_within_each_sequence():
    merge_table = MergeTable({"a": 0, "b": 1, "aa": 2, "ab": 3}, ["a a", "a b"])
    sequences = ["aaab", "a", "a", "aaaaa", "aab", "b"]
    symbols = np.array(["ab".index(letter) for letter in "".join(sequences)])
    lengths = np.array(list(map(len, sequences)))
    assert merge_table.surviving(symbols, lengths).tolist() == [2, 1, 1, 3, 2, 1]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_very_long_word_preserves_token_count(name):
    counter, reference_count = counters(name)
    word = "".join(random.Random(0).choices(ascii_lowercase, k=200_000))
    assert counter.count([word]) == [reference_count(word)]


def test_split_points_fall_between_unmergeable_characters():
    merge_table = MergeTable(
        {"a": 0, "b": 1, "c": 2, "ab": 3, "abc": 4}, ["a b", "ab c"]
    )
    assert merge_table.seams(np.array(list(map(ord, "abcabba")))).tolist() == [2, 4, 5]


def test_rejects_unsupported_tokenizer_configs():
    config = json.loads(read_tokenizer_json(TOKENIZER_FILES[1]))
    with pytest.raises(ValueError, match="dropout"):
        TokenCounter(config | {"model": config["model"] | {"dropout": 0.1}})
    with pytest.raises(ValueError, match="ranked before"):
        MergeTable({"a": 0, "aa": 1, "aaa": 2}, ["aa a", "a a"])


def test_counts_every_row_without_truncation(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 2048,
        "a " * 2049,
        *[prose(n, 400, "de") for n in range(3)],
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id")]
    _, reference_count = counters(TOKENIZER_FILES[0])
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text))
        for doc_id, text in rows
    ]
    result_df = queries.token_counts(spark, write_corpus(tmp_path, rows, {}, []))
    assert to_sorted_tuples(result_df) == sorted(
        [(*row, row[2] > 2048) for row in expected], key=repr
    )
