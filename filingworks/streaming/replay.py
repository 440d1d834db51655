"""Replay historical data through a streaming job, to backfill its table or test it before deployment."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingworks.scratch import new_scratch_path
from filingworks.sources.folders import ensure_folder
from filingworks.streaming.runner import StreamJob, read_parquet_stream

DEFAULT_NUM_BATCHES = 3
_ROWS_PER_PARTITION = 250_000


def split_into_batches(
    df: DataFrame, arrival: str, n_batches: int = DEFAULT_NUM_BATCHES
) -> Iterator[DataFrame]:
    """Split ``df`` into ``n_batches`` consecutive batches of roughly equal size by the non-null column ``arrival``."""
    percentiles = [i / n_batches for i in range(1, n_batches)]
    position = F.col(arrival).cast("bigint")
    boundaries = df.agg(F.percentile_approx(position, percentiles, 100)).first()[0] or [
        0
    ] * len(percentiles)
    remaining = df
    for boundary in boundaries:
        yield remaining.where(position <= boundary)
        remaining = df.where(position > boundary)
    yield remaining


@dataclass(frozen=True)
class ReplayFeed:
    """A source that replays stored ``rows`` as files in a scratch folder, ordered by the column ``arrival``."""

    rows: DataFrame
    arrival: str
    folder: str

    @classmethod
    def of(
        cls, table: DataFrame, columns: Sequence[str], arrival: str = "src_pos"
    ) -> Self:
        """Create a feed from ``table``, selecting only the ``columns`` that the job reads."""
        spark = table.sparkSession
        return cls(
            table.select(*columns),
            arrival,
            ensure_folder(spark, new_scratch_path(spark, "feed")),
        )

    @property
    def stream(self) -> DataFrame:
        """The feed as a streaming DataFrame."""
        return read_parquet_stream(
            self.rows.sparkSession, self.folder, self.rows.schema
        )


def replay_job(job: StreamJob, *feeds: ReplayFeed) -> DataFrame:
    """Simulate scheduled runs, resuming the job after each batch of files is written, and return its final table.

    Spark never coalesces state partitions, so the partition count is sized from the input row count.
    """
    n_rows = sum(feed.rows.count() for feed in feeds)
    n_cores = job.stream.sparkSession.sparkContext.defaultParallelism
    sized_job = replace(job, partitions=max(n_cores, n_rows // _ROWS_PER_PARTITION))
    for batches in zip(
        *(split_into_batches(feed.rows, feed.arrival) for feed in feeds)
    ):
        for feed, batch in zip(feeds, batches):
            batch.write.mode("append").parquet(feed.folder)
        sized_job.run()
    return job.table.read()
