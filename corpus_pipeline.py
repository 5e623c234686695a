"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. Every stage except the last preserves its input columns, regardless
of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farewatch.llm.decontamination import drop_contaminated
from farewatch.llm.mixing import Mixer, cyclic_weights
from farewatch.llm.queries import (
    SHARDS,
    SOURCE_WEIGHTS,
    train_toxicity_with_holdout,
    read_corpus_table,
)
from farewatch.llm.rows import pack_row
from farewatch.llm.sharding import assign_shards
from farewatch.llm.simhash import drop_near_duplicates
from farewatch.llm.toxicity import drop_toxic
from farewatch.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_with_holdout(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, with the lowest id. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a whole shorter item.

    Null and empty texts have no words and never match on either side, so such documents are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 150% of the word count by source weight, treating null as its own source.

    Each document appears zero, one or two times, untruncated and with its original id. The text is
    not shuffled here, so that it only needs to be shuffled once, during sharding.
    """
    mixer = Mixer(shards=SHARDS)
    plan = mixer.plan(docs, cyclic_weights(*SOURCE_WEIGHTS))
    return mixer.take(docs.select("doc_id", "source", pack_row(docs)), plan).select(
        "row.*"
    )


def balance_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, splitting the documents into eight size-balanced shards.

    Identical texts go to the same shard, and copies of a document are spread out within it. Null
    texts form one group and count as one byte each.
    """
    return assign_shards(docs, SHARDS, scatter=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", balance_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
