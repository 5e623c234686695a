"""Text column helpers, and Arrow UDFs that process whole texts in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 2 << 20


def sanitize_text(text: Column) -> Column:
    """Prepare text for Python UDFs: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace; 0 for null."""
    num_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("bigint")


def batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``BATCH_BYTES`` each, without splitting any individual text."""
    start = buffered_bytes = 0
    for end, size in enumerate(pc.binary_length(texts).to_pylist(), 1):
        buffered_bytes += size
        if buffered_bytes >= BATCH_BYTES or end == len(texts):
            yield slice(start, end)
            start, buffered_bytes = end, 0


def map_texts(
    make_batch_fn: Callable[[], Callable[..., Sequence]],
    result_type: str,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Compute a column by applying a Python function to batches of whole texts, without a shuffle.

    ``make_batch_fn`` is called once per task. It returns a function that takes a list of texts,
    plus one list for each of ``extra_cols``, and returns one ``result_type`` value per text.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in batch_slices(columns[0]):
                yield pa.array(
                    batch_fn(*[c[row_slice].to_pylist() for c in columns]), arrow_type
                )

    return F.arrow_udf(process_batches, spark_type)(
        F.struct(sanitize_text(text), *extra_cols)
    )
