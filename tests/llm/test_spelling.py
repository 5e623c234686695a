"""Tests for spelling variant grouping against an all-pairs reference. Misspellings are synthetic."""

from __future__ import annotations

import random
from os.path import commonprefix

import pytest

from farewatch.llm.spelling import group_variants, extract_words, rotation_prefixes
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import to_sorted_tuples


def differs_only_at_first_char(left, right):
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def reference_group_variants(counts, min_length=6):
    counts = {
        word: n for word, n in counts.items() if n >= 5 and len(word) >= min_length
    }
    neighbours = {
        word: [other for other in counts if differs_only_at_first_char(word, other)]
        for word in counts
    }
    preferred_forms, rows = {}, []
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=word,
        )
        preferred_forms[word] = best if counts[best] >= 5 * counts[word] else None
    for word, form in preferred_forms.items():
        root = word
        while preferred_forms[root] is not None:
            root = preferred_forms[root]
        rows.append(
            (word, form, root, counts[word], len(neighbours[word]), counts.get(form))
        )
    return sorted(rows, key=repr)


def run_group_variants(spark, counts, **options):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    words_df = counts_df.selectExpr(
        "word", "explode(sequence(1, n)) AS rank", "'mine' AS form", "n"
    )
    return to_sorted_tuples(group_variants(words_df, **options))


@pytest.mark.parametrize(("letters", "lengths"), [("ab", (5, 9)), ("a$é😀￿", (0, 4))])
def test_groups_match_brute_force_on_dense_vocabulary(spark, letters, lengths):
    rng = random.Random(letters)
    words = ["".join(rng.choices(letters, k=rng.randint(*lengths))) for _ in range(400)]
    counts = {word: rng.choice([4, 5, 5, 5, 5, 24, 25, 25, 125]) for word in words}
    min_length = lengths[0] + 1
    assert run_group_variants(
        spark, counts, min_length=min_length
    ) == reference_group_variants(counts, min_length)


def test_variants_resolve_transitively_and_ties_break_alphabetically(spark):
    chain_counts = {"b" * n + "a" * (7 - n): 5 ** (n + 1) for n in range(7)}
    other_counts = {
        "letter": 5,
        "better": 25,
        "lettter": 25,
        "lettre": 500,
        "leter": 900,
        None: 9,
    }
    result = {
        row[0]: row[1:]
        for row in run_group_variants(spark, chain_counts | other_counts)
    }
    assert result["aaaaaaa"] == ("baaaaaa", "bbbbbba", 5, 1, 25)
    assert result["letter"] == ("better", "better", 5, 2, 25)
    assert result["lettre"] == (None, "lettre", 500, 0, None)
    assert len(result) == 11


def test_finds_neighbours_for_words_of_any_length(spark):
    counts = {"x" * length: 5 for length in [*range(45, 53), 20_000, 20_001]}
    for length in (47, 48, 49, 50, 20_000):
        word = "".join(random.Random(length).choices("abcé", k=length))
        counts |= {word: 25, word[1:]: 5, word + "z": 5, word[:20] + "z" + word[21:]: 5}
        counts[word[:-2] + "zz"] = 5
    assert run_group_variants(spark, counts) == reference_group_variants(counts)


def test_index_size_is_linear_in_word_length():
    assert {entry[0] for entry in rotation_prefixes("ab")} == {
        "ab$",
        "b$a",
        "$ab",
        "b$",
        "$a",
    }
    assert max(len(entry[0]) for entry in rotation_prefixes("ab" * 50_000)) < 120


def test_extract_words_returns_maximal_letter_sequences(spark):
    rows = [
        (1, "Straße, ÉCOLES don't short-lived abc1defghi 漢字STREETS漢"),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    words_df = extract_words(with_clashing_columns(documents(spark, rows)))
    expected = ["straße", "Écoles", "defghi", "streets", "stanbul", "x" * 50_000]
    assert sorted(row.word for row in words_df.collect()) == sorted(expected)


def test_empty_input_returns_no_rows_and_dominance_must_exceed_one(spark):
    words_df = extract_words(documents(spark, [(1, None), (None, "")]))
    assert group_variants(words_df).collect() == run_group_variants(spark, {}) == []
    with pytest.raises(ValueError):
        group_variants(words_df, dominance=1)
