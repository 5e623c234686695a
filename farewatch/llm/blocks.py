"""Block nested-loop comparison of queries against many rows, with bounded memory per task.

Each row is shuffled once, into a single block. A task prepares each block once and streams the
matching queries through it, so memory use does not depend on the number of queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farewatch.session import materialize

_ROWS_PER_BATCH = 10_000

# Takes a block's rows and returns a handler that maps a batch of queries to result rows.
BlockHandlerFactory = Callable[[pa.Table], Callable[[pa.Table], Iterable[tuple]]]


def query_blocks(
    rows: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    block_size: int,
    handler_factory: BlockHandlerFactory,
    result_schema: str,
) -> DataFrame:
    """Run each query against the ``rows`` with matching ``keys``, or all rows if there are no keys.

    Keys must be non-null integers. Each key's rows are hash-partitioned by ``id`` into blocks of
    about ``block_size`` rows, which spreads a hot key over many tasks. ``rows`` is scanned twice.
    """
    block_count = F.ceil(F.count("*") / block_size).alias("blocks")
    row_side = rows.select(*keys, "id", F.struct(*rows.columns).alias("row"))
    query_side = queries.select(*keys, F.struct(*queries.columns).alias("query"))
    if keys:
        blocks_per_key = materialize(
            rows.groupBy(*keys).agg(block_count), "block-counts"
        )
        row_side, query_side = (
            side.join(blocks_per_key, list(keys)) for side in (row_side, query_side)
        )
    else:
        total_blocks = F.lit(max(1, rows.agg(block_count).first().blocks)).cast(
            "bigint"
        )
        row_side, query_side = (
            side.withColumn("blocks", total_blocks) for side in (row_side, query_side)
        )

    hashed_block_id = F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    combined = row_side.select(*keys, hashed_block_id, "row").unionByName(
        query_side.select(*keys, all_block_ids, "query"), allowMissingColumns=True
    )
    sort_cols = [*keys, "block", "is_query"]
    sorted_df = (
        combined.repartition(*keys, "block")
        .withColumn("is_query", F.isnotnull("query").cast("int"))
        .sortWithinPartitions(*sort_cols)
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(result_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = _process_blocks(
            _split_sorted_batches(batches, sort_cols), handler_factory
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*output_rows, strict=True))), arrow_schema
            )

    return sorted_df.mapInArrow(process_partition, result_schema)


def _split_sorted_batches(
    batches: Iterator[pa.RecordBatch], sort_cols: Sequence[str]
) -> Iterator[tuple]:
    """Yield ``(block_key, is_query, table)`` for each run of equal ``sort_cols`` in a batch."""
    for batch in filter(len, batches):
        sort_keys = np.column_stack([batch[name].to_numpy() for name in sort_cols])
        boundaries = np.flatnonzero((sort_keys[1:] != sort_keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            *block_key, is_query = sort_keys[start].tolist()
            run = batch["query" if is_query else "row"][start:end]
            yield block_key, is_query, pa.table(
                run.flatten(), [field.name for field in run.type]
            )


def _process_blocks(
    runs: Iterator[tuple], handler_factory: BlockHandlerFactory
) -> Iterator[tuple]:
    for _, block_runs in groupby(runs, itemgetter(0)):
        row_tables, handler = [], None
        for _, is_query, run in block_runs:
            if is_query:
                handler = handler or handler_factory(pa.concat_tables(row_tables))
                yield from handler(run)
            else:
                row_tables.append(run)
