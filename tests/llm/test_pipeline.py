"""Test the corpus pipeline on synthetic documents and the queries on empty tables."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from farewatch.llm import queries
from farewatch.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    insulting,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import to_sorted_tuples

BENCHMARK_QUESTION = prose("question", 25)
LONG_TEXT = prose("long", 4000)
CLEAN_DOCS = {n: prose(n, 40) for n in range(200) if n % 5} | {
    500: LONG_TEXT,
    501: None,
    502: EDGE_CASE_TEXTS[7],
}
TOXIC_DOCS = {n: insulting(n, 40) for n in range(200) if n % 5 == 0}
OBFUSCATED_DOCS = {600: prose(600, 30) + " 1d10t l o s e r traaash"}
DUPLICATE_DOCS = {700: CLEAN_DOCS[1].upper(), 701: LONG_TEXT + " more", 702: ""}
CONTAMINATED_DOCS = {800: f"{prose(800, 30)} {BENCHMARK_QUESTION}."}


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    texts = (
        CLEAN_DOCS | TOXIC_DOCS | OBFUSCATED_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    )
    rows = [(n, text, None, ["a", "b", "c", None][n % 4]) for n, text in texts.items()]
    labels = {n: int(n in TOXIC_DOCS) for n in range(200)}
    data_dir = write_corpus(
        tmp_path, [*rows, rows[0]], labels, [BENCHMARK_QUESTION, None]
    )
    input_df = docs_df = with_clashing_columns(
        queries.read_corpus_table(spark, data_dir, "documents")
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert set(ids_by_stage["toxicity"]) == set(
        CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    )
    assert ids_by_stage["near_duplicates"] == Counter(
        list(CLEAN_DOCS | CONTAMINATED_DOCS)
    )
    assert ids_by_stage["decontamination"] == Counter(list(CLEAN_DOCS))
    assert set(ids_by_stage["mixing"]) <= set(CLEAN_DOCS) and set(
        ids_by_stage["mixing"].values()
    ) == {1, 2}
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert (
        docs_df.select("shard", "slot").distinct().count()
        == ids_by_stage["mixing"].total()
    )
    assert docs_df.select("doc_id", "shard").distinct().count() == len(
        ids_by_stage["mixing"]
    )
    assignments = to_sorted_tuples(docs_df, "shard", "slot", "doc_id")
    shard_sizes = Counter(shard for shard, _, _ in assignments)
    assert all(slot < shard_sizes[shard] for shard, slot, _ in assignments)
    adjacent_slots = [
        (shard, slot + 1, doc_id)
        for shard, slot, doc_id in assignments
        if shard_sizes[shard] > 6
    ]
    assert adjacent_slots and set(assignments).isdisjoint(adjacent_slots)
    assert all(row.text == CLEAN_DOCS[row.doc_id] for row in docs_df.collect())


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.balanced_shards,
        queries.benchmark_contamination,
        queries.token_counts,
        queries.toxicity_scores,
        queries.license_scan,
        queries.predicted_languages,
        queries.source_mixture,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [], {}, [])).collect() == []


def test_unlabeled_corpus_defaults_to_non_toxic_and_undetermined_language(
    spark, tmp_path
):
    data_dir = write_corpus(tmp_path, [(1, "idiot"), (2, None)], {}, [])
    assert {
        row.predicted for row in queries.toxicity_scores(spark, data_dir).collect()
    } == {0}
    languages = queries.predicted_languages(spark, data_dir).collect()
    assert {row.lang_pred for row in languages} == {"und"}
