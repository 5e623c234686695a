"""Test benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from farewatch.llm import queries
from farewatch.llm.decontamination import (
    PassageFinder,
    drop_contaminated,
    find_benchmark_passages,
)
from farewatch.llm.word_automaton import WordAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import to_sorted_tuples

LONG_ITEM_WORDS = prose("item", 30).split()
BENCHMARK_ITEMS = [
    " ".join(LONG_ITEM_WORDS),
    " ".join(LONG_ITEM_WORDS[5:17]),
    "Zwölf, Boxkämpfer!",
    None,
    "",
    "?!",
    "word " * 12,
]
BENCHMARK_ITEMS += [prose(n, 15) for n in range(5)]
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ".join(LONG_ITEM_WORDS[:9]),
    " ".join(LONG_ITEM_WORDS[:10]).upper(),
    "x" + " ".join(LONG_ITEM_WORDS[:10]),
    "é "
    + "_-\n".join(LONG_ITEM_WORDS[3:20])
    + " between "
    + " ".join(LONG_ITEM_WORDS[18:]),
    "zwölf boxkämpfer zwölf boxkämpfer, ZWÖLF Boxkämpfer zwölf boxkämpferin",
    f"{BENCHMARK_ITEMS[11]} {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[10]}",
]


def words_of(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force(doc_id, text):
    words = words_of(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in enumerate(map(words_of, BENCHMARK_ITEMS)):
        width = min(10, len(item))
        ngrams = (
            [item[n : n + width] for n in range(len(item) - width + 1)] if item else []
        )
        for start in range(len(words) - width + 1):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
    return (
        doc_id,
        len(words),
        len(hit_positions),
        len(item_ids),
        digest,
        bool(hit_positions),
    )


def test_contamination_matches_brute_force(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    result_df = queries.benchmark_contamination(
        spark, write_corpus(tmp_path, rows, {}, BENCHMARK_ITEMS)
    )
    assert to_sorted_tuples(result_df) == sorted(
        (brute_force(*row) for row in rows), key=repr
    )


@pytest.mark.parametrize(
    ("letters", "width"), [(1, 3), (2, 1), (2, 10), (3, 4), (30, 2)]
)
def test_automaton_matches_brute_force_ngram_search(letters, width):
    rng = random.Random(letters * width)
    vocab = range(1, letters + 1)
    texts = [
        tuple(vocab),
        *(tuple(rng.choices(vocab, k=rng.randrange(25))) for _ in range(30)),
    ]
    ngram_index = defaultdict(set)
    for text_id, text in enumerate(texts):
        for start in range(max(len(text) - width + 1, 1) if text else 0):
            ngram_index[text[start : start + width]].add(text_id)
    doc = tuple(rng.choices([0, *vocab], [1] + [20] * letters, k=2000))
    spans = [
        (a, b) for a in range(2000) for b in range(a + 1, min(a + width, 2000) + 1)
    ]
    expected = [
        (a, b, sorted(ngram_index[doc[a:b]]))
        for a, b in spans
        if doc[a:b] in ngram_index
    ]

    word_ids = np.array([0, *(word for text in texts for word in (*text, 0))], np.int32)
    automaton = WordAutomaton.build(word_ids, width)
    matches = zip(*automaton.matches(np.array(doc)), strict=True)
    assert (
        sorted((a, b, automaton.texts_with(key).tolist()) for a, b, key in matches)
        == expected
    )


def test_large_benchmark_uses_single_scan_and_enforces_size_limit(spark):
    words_expr = "transform(sequence(1, 100), n -> hex(hash(id, n)))"
    items_df = spark.range(3000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    docs_df = items_df.filter("item_id % 100 = 0").selectExpr(
        "item_id AS doc_id", "text"
    )
    result_df = find_benchmark_passages(docs_df, items_df)
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("EvalPython") == 1 and "parquet" not in plan
    expected = [(n, 100, [str(n)]) for n in range(0, 3000, 100)]
    assert (
        sorted(to_sorted_tuples(result_df, "doc_id", "n_hit", "item_ids")) == expected
    )
    with pytest.raises(ValueError, match="bytes"):
        find_benchmark_passages(docs_df, items_df, most_bytes=1_000_000)


def test_answer_shared_by_many_items_returns_all_item_ids():
    items = [(str(item_id), "True.") for item_id in range(20_000)]
    [result] = PassageFinder.build([*items, ("other", "false")], 10).scan(
        ["true or " * 20_000]
    )
    assert (result["n_hit"], result["item_ids"]) == (20_000, sorted(dict(items)))


def test_spans_index_original_text_for_questions_and_answers(spark):
    text = "😀 É: WHAT   is\tthe capital?… no: What is the capital? -- Ulan Bator."
    items = [(None, "what is the capital", None), *[("q2", None, "ulan bator")] * 2]
    benchmark_df = spark.createDataFrame(
        items, "item_id string, question string, answer string"
    )
    rows = [(1, text), (1, text), (None, "Ulan"), (3, None)]
    docs_df = with_clashing_columns(documents(spark, rows))
    fields = ["question", "answer"]
    matches = (
        find_benchmark_passages(docs_df, benchmark_df, fields)
        .filter("n_hit > 0")
        .collect()
    )

    assert [row.item_ids for row in matches] == [["", "q2"]] * 2
    passages = [text[span.start : span.end] for span in matches[0].spans]
    assert passages == ["WHAT   is\tthe capital", "What is the capital? -- Ulan Bator"]
    clean_df = drop_contaminated(docs_df, benchmark_df, fields)
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        docs_df.filter("doc_id IS DISTINCT FROM 1")
    )
