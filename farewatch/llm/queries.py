"""Queries that run the corpus operators with standard settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.llm.decontamination import find_benchmark_passages
from farewatch.llm.language import train_language_model
from farewatch.llm.licenses import scan_licenses
from farewatch.llm.line_dedup import drop_repeated_lines
from farewatch.llm.mixing import Mixer, cyclic_weights
from farewatch.llm.neighbors import NeighborSearch
from farewatch.llm.sharding import assign_shards, stored_size
from farewatch.llm.simhash import near_duplicate_groups
from farewatch.llm.texts import word_count
from farewatch.llm.token_counts import token_count
from farewatch.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity_model
from farewatch.session import materialize
from farewatch.sources.datasets import table_path

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
QUERY_ID_MODULUS = 50


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string maps to ``fold``; false for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def train_toxicity_with_holdout(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, holding out a third of the labels in ``data_dir``."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(3, 1))
    return train_toxicity_model(docs, labels)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    return assign_shards(doc_sizes, SHARDS, F.col("size"), F.col("text_hash")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    matches = find_benchmark_passages(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 2,048-token context limit."""
    counts = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(F.col("text"), TOKENIZER).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third of labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = train_toxicity_with_holdout(spark, docs, data_dir).score(F.col("text"))
    scored = docs.select(
        "doc_id", in_fold(3, 1).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    licenses = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return licenses.withColumn("licenses", F.array_join("licenses", ","))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out quarter."""
    docs = read_corpus_table(spark, data_dir, "documents")
    prediction = train_language_model(docs.filter(~in_fold(4, 2))).predict(
        F.col("text")
    )
    predictions = docs.select(
        "doc_id", in_fold(4, 2).alias("held_out"), prediction.alias("found")
    )
    return predictions.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a 150% mixture, and its shards."""
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    mixer = Mixer(shards=SHARDS)
    plan = mixer.plan(doc_sizes, cyclic_weights(*SOURCE_WEIGHTS), F.col("size"))
    shard_list = F.array_join(
        F.sort_array(F.collect_list("shard")).cast("array<string>"), ","
    )
    samples_by_row = mixer.take(doc_sizes, plan).groupBy("row_no")
    sample_totals = samples_by_row.agg(
        F.sum("size").alias("taken"), shard_list.alias("shards")
    )
    targets = plan.select(F.col("source").alias("planned"), "source_size", "target")
    return (
        doc_sizes.join(targets, F.col("source").eqNullSafe(F.col("planned")))
        .join(sample_totals, "row_no", "left")
        .select("doc_id", "size", "source_size", "target", "taken", "shards")
        .fillna({"taken": 0, "shards": ""})
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top five cosine neighbours of each id that is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return NeighborSearch().nearest(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts and a digest of the cleaned text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", digest)
