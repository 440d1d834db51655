"""Running array code over Spark columns in portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingworks.llm.ragged import portions, run_offsets

# Working arrays are some tens of times the size of their texts.
CHUNK_BYTES = 1 << 20
# Just under two portions, since a batch also holds the row that takes it over the limit.
BATCH_BYTES = 2_000_000
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Have the session send rows to Python about ``BATCH_BYTES`` at a time, unless it has a limit of its own.

    Spark's default lets a batch of texts reach 64 MiB. The executor and its worker each hold copies, several
    outside the heap, and that memory stays with the process once freed. No row is ever cut. The setting
    remains on the session, because Spark reads it only when a result is computed.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def sanitize_text(column: str | Column) -> Column:
    """A text column as every operator reads it: null is empty, and invalid UTF-8 is U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of about ``PORTION_BYTES`` of an array of texts or binaries. No value is ever cut."""
    for rows in portions(pc.binary_length(values).fill_null(0).to_numpy(), CHUNK_BYTES):
        yield values[rows]


def make_arrow_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """A Spark function of a text or binary column, from a function that maps an Arrow array to one as long."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, iter_chunks(batch))
        # The worker lives on, perhaps idle, beside those of later stages.
        pa.default_memory_pool().release_unused()

    run.__name__ = getattr(compute, "func", compute).__name__
    return F.arrow_udf(run, result_type)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any of the same name.

    The struct passes through a generator, which keeps Spark from computing it again for each
    later filter on one of its fields.
    """
    holder = "_" * (max(map(len, rows.columns), default=0) + 1)
    held = rows.withColumn(holder, F.explode(F.array(struct)))
    return held.withColumns(
        {name: held[holder][name] for name in held.schema[holder].dataType.names}
    ).drop(holder)


def filter_documents(
    docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """The rows, unchanged, for which ``condition`` holds once ``judge`` has added its columns to their ``text``."""
    return (
        judge(docs.select("text", F.struct("*").alias("whole_row")))
        .where(condition)
        .select("whole_row.*")
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by the numeric columns ``key`` anew, so that no group spans two."""
    waiting = []
    for batch in filter(len, batches):
        last_group = run_offsets(*(batch[column].to_numpy() for column in key))[-2]
        if last_group:
            yield pa.concat_batches([*waiting, batch[:last_group]])
            waiting = []
        waiting.append(batch[last_group:])
    if waiting:
        yield pa.concat_batches(waiting)
