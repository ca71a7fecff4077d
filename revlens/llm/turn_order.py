"""Conversations as ordered streams: each one's rows follow each other within one partition.

Operators read such a stream row by row, so a conversation of any length needs no memory for its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def in_turn_order(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of every ``conv_id`` together, in the order of ``keys``; nulls come first."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *keys)


def batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """The rows of each batch as tuples."""
    for batch in batches:
        yield zip(*(column.to_pylist() for column in batch.columns))


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
