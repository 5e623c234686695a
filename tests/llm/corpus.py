"""Builders for small test corpora. All words, insults and conversations are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
SYLLABLES = {
    "en": "th he in er an re on at nd ing tion sh wh ea".split(),
    "de": "sch ei ch ung keit ü ä ber ge zu pf tz lich ver".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ие жи щу".split(),
}
INSULTS = ["idiot", "loser", "stupid", "trash", "moron"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE two",
    "a\x0bb\x0cc\x1cd\xa0e",
    "ÀÉ İstanbul ΟΔΥΣΣΕΥΣ ǅ ß",
    "😀 😀\x00😀 é 漢字かな",
    "... 123 !!!",
    "word " * 70_000,
    "x" * 50_000,
]
# Column names that collide with the operators' internal temporary columns.
CLASHING_COLUMNS = [
    "row",
    "size",
    "group",
    "slice",
    "lot",
    "found",
    "number",
    "before",
    "a.b",
    "id_hash",
]


def prose(seed: object, words: int, lang: str = "en") -> str:
    """Generate deterministic pseudo-text from the syllables of ``lang``."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def insulting(seed: object, words: int) -> str:
    """Generate :func:`prose` text with three insults inserted at random positions."""
    rng = random.Random(f"insult {seed}")
    tokens = prose(seed, words).split()
    for insult in rng.choices(INSULTS, k=3):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return spark.createDataFrame(_to_arrow_table(rows)).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CLASHING_COLUMNS``."""
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CLASHING_COLUMNS])


def write_corpus(
    data_dir: Path, rows: list[tuple], toxic: dict[int, int], items: list[str]
) -> str:
    """Write the documents, labels and benchmark tables to ``data_dir`` and return its path."""
    labels = {
        "doc_id": pa.array(toxic, pa.int64()),
        "toxic": pa.array(toxic.values(), pa.int32()),
    }
    benchmark = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(_to_arrow_table(rows), data_dir / "documents.parquet")
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


def _to_arrow_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
