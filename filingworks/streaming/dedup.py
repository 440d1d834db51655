"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from filingworks.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, keeping the first occurrence of each row.

    Spark's streaming deduplication shuffles without a map-side combine, so a heavily duplicated
    row would overload a single task. Each Arrow batch is therefore deduplicated before the shuffle.
    """
    return stream.mapInArrow(
        _deduplicate_within_batches, stream.schema
    ).dropDuplicates()
