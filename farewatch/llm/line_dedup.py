"""Line-level deduplication of text shared across documents, such as menus, footers and notices.

Lines are exploded, normalised and hashed, and distinct documents are counted per hash. That step
shuffles only hashes and line positions. Each document is then joined to the positions to drop, and
its text is rebuilt from the remaining lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.llm.rows import hash_bucket, pack_row
from farewatch.llm.texts import ascii_lower
from farewatch.operators.frames import null_safe_join, with_columns_evaluated_once
from farewatch.session import materialize

MIN_DOCUMENTS = 3
MIN_LENGTH = 20

_WHITE_SPACE = " \t\n\x0b\x0c\r"
# At this hash size, the probability of any collision among a trillion lines is about 1 in 10^15.
_HASH_BYTES = 16
# Rows with the same id and text drop the same lines, so the key does not need to be unique.
_ROW_KEY = ["doc_id", "text_hash"]


def drop_repeated_lines(
    docs_df: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = MIN_LENGTH,
    keep_one: bool = True,
) -> DataFrame:
    """Remove repeated lines from ``text``, adding ``n_lines`` (original count) and ``n_dropped``.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    A normalised line with at least ``min_length`` code points that appears in at least
    ``min_documents`` documents is removed everywhere. With ``keep_one``, the document with the
    largest id keeps all its occurrences of that line. Other lines are left unchanged.

    Null or empty text counts as one empty line. Null text stays null, and text with every line
    removed becomes an empty string. Rows with the same id count as one document; this includes the
    null id, which sorts lowest. All input rows are returned, including duplicates, and empty input
    produces empty output.
    """
    line_hashes_df = materialize(_hash_lines(docs_df, min_length), "line-hashes")
    duplicates_df = _find_repeated_lines(line_hashes_df, min_documents)
    if keep_one:
        duplicates_df = duplicates_df.filter(
            ~F.col("doc_id").eqNullSafe(F.col("keeper"))
        )
    drop_positions_df = duplicates_df.groupBy(*_ROW_KEY).agg(
        F.collect_set("position").alias("dropped")
    )

    packed_df = docs_df.select(pack_row(docs_df, "n_lines", "n_dropped"), *_row_key())
    packed_df = null_safe_join(
        packed_df, materialize(drop_positions_df, "dropped-lines"), _ROW_KEY, "left"
    )
    packed_df = with_columns_evaluated_once(
        packed_df, lines=_split_lines(F.col("row.text"))
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduplicated_text = F.array_join(
        F.transform(kept_positions, lambda position: F.get("lines", position)), "\n"
    )
    is_unchanged = F.isnull("dropped") | F.isnull("row.text")
    text = F.when(is_unchanged, F.col("row.text")).otherwise(deduplicated_text)
    return packed_df.select(
        F.col("row").withField("text", text).alias("row"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")


def _row_key() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(docs_df: DataFrame, min_length: int) -> DataFrame:
    """Return the ``position`` and ``line_hash`` of each trimmed line that meets ``min_length``."""
    keyed_df = docs_df.select(*_row_key(), "text")
    lines_df = keyed_df.select(
        *_ROW_KEY, F.posexplode(_split_lines(F.col("text"))).alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(_WHITE_SPACE))
    line_hash = F.substring(F.unhex(F.sha2(ascii_lower(trimmed), 256)), 1, _HASH_BYTES)
    eligible_df = lines_df.filter(F.length(trimmed) >= min_length)
    return eligible_df.select(*_ROW_KEY, "position", line_hash.alias("line_hash"))


def _find_repeated_lines(line_hashes_df: DataFrame, min_documents: int) -> DataFrame:
    """Return lines found in at least ``min_documents`` documents, with the max id as ``keeper``.

    Line hashes are salted by document id to avoid skew, and each salt bucket receives the overall
    total. A line that appears in every document is therefore spread across all tasks for both the
    aggregation and the join.
    """
    salted_df = line_hashes_df.withColumn(
        "slice", hash_bucket(line_hashes_df, F.xxhash64("doc_id"))
    )
    # Wrap the id in a struct so that count_distinct also counts a null id.
    partial_counts_df = salted_df.groupBy("line_hash", "slice").agg(
        F.count_distinct(F.struct("doc_id")).alias("documents"),
        F.max("doc_id").alias("keeper"),
    )
    hash_window = Window.partitionBy("line_hash")
    totals_df = partial_counts_df.withColumns(
        {
            "documents": F.sum("documents").over(hash_window),
            "keeper": F.max("keeper").over(hash_window),
        }
    )
    return salted_df.join(
        totals_df.filter(F.col("documents") >= min_documents), ["line_hash", "slice"]
    )
