"""Conversation digests computed by parsing the formatted text, for round-trip verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farewatch.llm.chat import parse_turns, extract_loss_text

_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
_ROWS_PER_BATCH = 10_000


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digest each conversation in the output of :func:`~farewatch.llm.chat.format_conversations`.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the ``loss_chars`` code points covered by the loss mask. Chunks are parsed in parallel
    and hashed incrementally in order, so a conversation never has to fit in memory.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    parsed = formatted.withColumn("turns", parse_turns(F.col("text")))
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    chunks = parsed.select(
        "conv_id",
        "piece",
        F.size("turns").alias("turns"),
        F.array_join(lines, "").alias("transcript"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("trained"),
        F.length("text").alias("chars"),
    )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        while output_rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*output_rows, strict=True))), arrow_schema
            )

    sorted_df = chunks.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return sorted_df.mapInArrow(digest_partition, schema)


def _digest_conversation(conv_id: object, chunks: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for chunk in chunks:
        turns_hash.update(chunk["transcript"].encode())
        loss_hash.update(chunk["trained"].encode())
        n_turns += chunk["turns"]
        loss_chars += len(chunk["trained"])
        formatted_chars += chunk["chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
