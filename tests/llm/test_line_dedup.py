"""Test line deduplication against a pure-Python reference based on document frequency."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from farewatch.llm import queries
from farewatch.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_matches_sql, to_sorted_tuples

FOOTER = "All rights reserved by nobody"
LINES = [
    *[FOOTER, FOOTER.upper(), f" \t{FOOTER}\r", f"\x0b{FOOTER}\x0c", f"\xa0{FOOTER}"],
    *["É" * 20, "é" * 20, "😀" * 19, "😀" * 20, "x" * 19 + " ", "", " " * 30],
    *[prose(n, 6) for n in range(60)],
]


def generate_random_texts(count):
    rng = random.Random(count)
    return ["\n".join(rng.choices(LINES, k=rng.randint(1, 6))) for _ in range(count)]


def reference_line_dedup(rows, min_documents=3, min_length=20, keep_one=True):
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        max_doc_id = max(doc_ids - {None}, default=None)
        is_repeated = (
            len(normalize(line)) >= min_length and len(doc_ids) >= min_documents
        )
        return not is_repeated or (keep_one and doc_id == max_doc_id)

    doc_ids_by_line, results = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [line for line in lines if should_keep(doc_id, line)]
        results.append(
            (
                doc_id,
                text and "\n".join(retained),
                len(lines),
                len(lines) - len(retained),
            )
        )
    return sorted(results, key=repr)


def run_line_dedup(spark, rows, **options):
    result_df = drop_repeated_lines(documents(spark, rows), **options)
    return to_sorted_tuples(result_df, "doc_id", "text", "n_lines", "n_dropped")


@pytest.mark.parametrize(
    "options", [{}, {"min_documents": 2, "min_length": 0, "keep_one": False}]
)
def test_line_dedup_matches_reference(spark, configured, options):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = list(enumerate([*generate_random_texts(60), *EDGE_CASE_TEXTS], -5))
    rows += [
        *rows[:4],
        (3, FOOTER),
        *[(None, text) for text in generate_random_texts(5)],
    ]
    assert run_line_dedup(spark, rows, **options) == reference_line_dedup(
        rows, **options
    )


def test_keeps_all_copies_in_max_doc_id_and_lines_below_min_documents(spark):
    rare_line = "a line that only two documents have"
    rows = [
        (1, f"{FOOTER}\n{rare_line}\n{rare_line}\n"),
        (2, FOOTER),
        (9, f"{FOOTER}\n{rare_line}\n{FOOTER}"),
    ]
    assert run_line_dedup(spark, rows) == [
        (1, f"{rare_line}\n{rare_line}\n", 4, 1),
        (2, "", 1, 1),
        (9, rows[2][1], 3, 0),
    ]


def test_duplicate_rows_and_null_ids_each_count_as_one_document(spark):
    rows = [(1, FOOTER)] * 3 + [(None, FOOTER)] * 3
    assert {row[3] for row in run_line_dedup(spark, rows)} == {0}
    assert {row[:2] for row in run_line_dedup(spark, [*rows, (0, FOOTER)])} == {
        (None, ""),
        (0, ""),
        (1, FOOTER),
    }


def test_preserves_line_order_in_large_document(spark):
    unique_lines = [f"line {n}" for n in range(150_000)]
    rows = [(1, f"\n{FOOTER}\n".join(unique_lines)), (2, FOOTER), (3, FOOTER)]
    assert run_line_dedup(spark, rows)[0] == (
        1,
        "\n".join(unique_lines),
        299_999,
        149_999,
    )


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs_df = with_clashing_columns(
        documents(spark, [(n, FOOTER, "en", "web") for n in range(3)])
    )
    docs_df = docs_df.selectExpr(
        "*", "'mine' AS lines", "'mine' AS dropped", "'old' AS n_lines"
    )
    result_df = drop_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_dropped"]
    output_cols = ["text", "n_lines", "n_dropped"]
    assert to_sorted_tuples(result_df.drop(*output_cols)) == to_sorted_tuples(
        docs_df.drop(*output_cols)
    )
    assert drop_repeated_lines(docs_df.filter("false")).collect() == []


def test_query_matches_reference_sql(spark, tmp_path, sample_dir):
    edge_case_dir = write_corpus(
        tmp_path,
        list(enumerate([*generate_random_texts(50), *EDGE_CASE_TEXTS])),
        {},
        [],
    )
    for data_dir in (edge_case_dir, sample_dir):
        result_df = queries.deduplicated_lines(spark, data_dir)
        assert_matches_sql(result_df, "llm/deduplicated_lines", data_dir)
