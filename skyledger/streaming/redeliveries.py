"""Deduplicate redelivered messages, regardless of how late they arrive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.schema import MESSAGE_KEY


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str] = (MESSAGE_KEY,)
) -> DataFrame:
    """Keep the first row for each key in the stream. Rows with the same key must be identical.

    No watermark is set because it would drop late messages, so every key stays in the state store. Streaming
    deduplication shuffles all rows for a key to one task without partial aggregation; deduplicating each Arrow batch
    before the shuffle keeps a burst of redeliveries from overloading that task.
    """
    return df.mapInArrow(
        partial(_deduplicate_within_batches, list(keys)), df.schema
    ).dropDuplicates(list(keys))


def _deduplicate_within_batches(
    keys: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())
