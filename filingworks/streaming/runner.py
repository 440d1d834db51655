"""Start streaming jobs and resume them from checkpoints."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from filingworks.scratch import passing_scratch
from filingworks.sources.folders import UNLIMITED_FILE_AGE
from filingworks.sources.stored import StoredTable
from filingworks.sources.tables import RawTables

# Limits the micro-batch size. Jobs that read feeds produce the same tables regardless of how files are batched.
FILES_PER_BATCH = 10_000
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Late records are always accepted, so state never expires. Keep it off-heap in RocksDB unless the session overrides it.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Jobs that share a session must start one at a time, because each temporarily overrides the session config.
_QUERY_START_LOCK = Lock()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings and restore them on exit. A streaming query keeps the settings it started with."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that updates a stored table with each micro-batch.

    Spark may replay a batch after a failure, so ``apply_batch`` must be idempotent.
    Progress and state are checkpointed under the table's location, so a new job for the same
    location resumes where the previous one stopped. Spark fixes the number of state partitions
    on the first start; ``partitions`` overrides the session's shuffle partition count for this.
    """

    stream: DataFrame
    table: StoredTable
    apply_batch: Callable[[DataFrame], None]
    partitions: int | None = None

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with ``trigger_interval`` (e.g. ``"1 minute"``), or with ``availableNow`` if omitted."""
        spark = self.stream.sparkSession
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_STORE_CONF.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.location}/_checkpoint")
            .foreachBatch(self._process)
        )
        with _QUERY_START_LOCK, _temporary_conf(spark, settings):
            return (
                writer.trigger(processingTime=trigger_interval)
                if trigger_interval
                else writer.trigger(availableNow=True)
            ).start()

    def run(self, trigger_interval: str | None = None) -> None:
        """Start the query and block until it terminates."""
        spark = self.stream.sparkSession
        # By default Spark lists a batch's files with one task per file; one task per core is enough.
        configured_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY, None)
        with _temporary_conf(
            spark,
            (
                {}
                if configured_parallelism
                else {
                    _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)
                }
            ),
        ):
            self.start(trigger_interval).awaitTermination()

    def _process(self, batch_df: DataFrame, _: int) -> None:
        with passing_scratch(self.table.spark):
            self.apply_batch(batch_df)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(path)


class RawFeeds(RawTables):
    """Streaming sources for the raw tables, each backed by a directory of incoming Parquet files."""

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_parquet_stream(
            self.spark, f"{self.data_dir}/{name}.parquet", schema
        )
