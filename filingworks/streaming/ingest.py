"""Detect new archives on the publisher's listing pages and ingest new zip files from a landing folder."""

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from filingworks.catalog import job
from filingworks.functions.expressions import aliased_columns
from filingworks.operators.keyed import first_per_key, repartition_by_key
from filingworks.operators.steps import StepSize
from filingworks.plans.archive_register import RegisteredReport
from filingworks.plans.listings import filter_archive_announcements
from filingworks.schemas import PAGES_SCHEMA
from filingworks.scratch import materialize, passing_scratch, new_scratch_path
from filingworks.sources.archives import (
    archives_among,
    list_archives,
    write_archive_folder,
)
from filingworks.sources.files import ALL_PREFIXES, FILES_SCHEMA, refresh_file_metadata
from filingworks.sources.folders import ensure_folder
from filingworks.sources.inventory import Inventory
from filingworks.sources.stored import StoredTable
from filingworks.sources.tables import RawTables
from filingworks.sources.watch import FolderWatcher
from filingworks.streaming.replay import ReplayFeed, split_into_batches, replay_job
from filingworks.streaming.runner import StreamJob


def _get_arrivals_folder(table_location: str) -> str:
    return f"{table_location.rstrip('/')}_arrivals"


@dataclass(frozen=True, kw_only=True)
class IngestJob(StreamJob):
    """A streaming job that ingests zip files from a landing folder.

    Spark's file source would list the folder on the driver, track every path there, and skip empty
    or re-downloaded files, so this stream reads file notifications instead. Each run publishes notifications
    for the files that the executors discover under ``prefixes``. With a ``watch`` they list only the changed
    subfolders, and with an ``inventory`` they read that instead of listing. A downloader can also call
    :meth:`announce` directly; if ``prefixes`` is empty, only those files are loaded.
    """

    report: RegisteredReport
    landing_folder: str
    prefixes: Sequence[str]
    watch: FolderWatcher | None
    inventory: Inventory | None

    def announce(self, files: DataFrame) -> None:
        """Publish file notifications with ``place``, ``length`` and ``modified_at``. Duplicates are harmless."""
        files.to(FILES_SCHEMA).write.mode("append").parquet(
            _get_arrivals_folder(self.table.location)
        )

    def run(self, every: str | None = None) -> None:
        """Ingest all pending files. If ``every`` is set, e.g. ``"10 minutes"``, poll with that delay between runs."""
        spark = self.stream.sparkSession
        poll_seconds = (
            every
            and spark.sql(
                f"SELECT double(timestamp_seconds(0) + INTERVAL {every!r})"
            ).first()[0]
        )
        self._catch_up(spark)
        while every:
            time.sleep(poll_seconds)
            self._catch_up(spark)

    def _catch_up(self, spark: SparkSession) -> None:
        with passing_scratch(spark):
            if self.prefixes and self.inventory:
                self.inventory.catch_up(self._announce_present, self.prefixes)
            elif self.prefixes and self.watch:
                with self.watch.look(self._unloaded, self.prefixes) as archives:
                    self._announce_pending(archives)
            elif self.prefixes:
                self._announce_pending(
                    list_archives(spark, self.landing_folder, prefixes=self.prefixes)
                )
        super().run()

    def _unloaded(self, files: DataFrame) -> DataFrame:
        return self.report.unloaded(archives_among(files, self.landing_folder)).select(
            *FILES_SCHEMA.names
        )

    def _announce_present(self, files: DataFrame) -> None:
        """Refresh metadata for unloaded files before publishing notifications, since an inventory is hours stale."""
        existing_files = refresh_file_metadata(
            repartition_by_key(self._unloaded(files), ["place"]), self.landing_folder
        )
        self._announce_pending(
            archives_among(materialize(existing_files), self.landing_folder)
        )

    def _announce_pending(self, archives: DataFrame) -> None:
        pending_files = materialize(
            self.report.pending(archives).select(*FILES_SCHEMA.names).hint("rebalance")
        )
        if not pending_files.isEmpty():
            self.announce(pending_files)


def ingest_job(
    spark: SparkSession,
    landing_folder: str,
    table_location: str,
    step_size: StepSize = StepSize(),
    prefixes: Sequence[str] = ALL_PREFIXES,
    skip_unchanged: bool = False,
    inventory: str | None = None,
) -> IngestJob:
    """Load each archive in the landing folder into the report table once, keeping each filing's first arrival.

    A batch contains all pending notifications and is committed in steps of ``step_size``, in arrival order.
    Stored filings are looked up in the table's key index rather than kept as stream state, because
    they never expire. Invalid archives and lines go to the adjacent rejects table, and an archive's
    reject record is deleted once a replacement at the same path has loaded.

    ``skip_unchanged`` produces the same table without relisting unchanged subfolders. It relies on folder
    modification times; see :mod:`filingworks.sources.watch` for the supported file systems.

    On an object store, ``inventory`` can point to the folder that receives its Parquet inventory reports. An archive
    is then loaded once it appears in an inventory, and a run that finds no new inventory reads nothing. Arrivals are
    ordered only within a run, so don't start one while an inventory is still being delivered.
    """
    report = RegisteredReport.at(spark, table_location)
    notifications = spark.readStream.schema(FILES_SCHEMA).parquet(
        ensure_folder(spark, _get_arrivals_folder(table_location))
    )
    stream = archives_among(
        refresh_file_metadata(notifications, landing_folder), landing_folder
    )

    def load_batch(archives: DataFrame) -> None:
        report.load(
            first_per_key(archives, ["place"], ["modified_at DESC"]),
            landing_folder,
            step_size,
        )

    watcher = (
        FolderWatcher.of(spark, landing_folder, f"{table_location}/_watched")
        if skip_unchanged
        else None
    )
    return IngestJob(
        stream,
        report.table,
        load_batch,
        report=report,
        landing_folder=landing_folder,
        prefixes=prefixes,
        watch=watcher,
        inventory=(
            Inventory(
                spark, inventory, landing_folder, f"{table_location}/_inventoried"
            )
            if inventory
            else None
        ),
    )


def listing_watch_job(pages: DataFrame, table_location: str) -> StreamJob:
    """Track the first-seen time, last-seen time and listing page count per site and archive name."""
    listing_stats = (
        filter_archive_announcements(pages)
        .groupBy("url", "file_name")
        .agg(
            *aliased_columns(
                first_seen="min(fetched_at)",
                last_seen="max(fetched_at)",
                n_pages="count(*)",
                first_page_id="min(struct(fetched_at, page_id)).page_id",
            )
        )
    )
    table = StoredTable(
        pages.sparkSession, table_location, listing_stats.schema, ["url", "file_name"]
    )
    return StreamJob(listing_stats, table, table.upsert)


@job
def incremental_ingest(
    spark: SparkSession, data_dir: str, files_per_step: int = StepSize.n_files
) -> DataFrame:
    """Replay the archives into a landing folder in arrival order, loading each once across restarts."""
    landing_folder = ensure_folder(spark, new_scratch_path(spark, "landing"))
    ingest = ingest_job(
        spark,
        landing_folder,
        new_scratch_path(spark, "report"),
        StepSize(files_per_step),
    )
    for archives in split_into_batches(
        RawTables(spark, data_dir).archives, "landed_at"
    ):
        write_archive_folder(archives, landing_folder)
        ingest.run()
    return ingest.table.read().selectExpr(
        "archive_id", "* EXCEPT (archive_id, line_no)"
    )


@job
def stream_listing_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fetched listing pages and record when each site first lists a new archive."""
    feed = ReplayFeed.of(
        RawTables(spark, data_dir).pages, PAGES_SCHEMA.names, arrival="page_id"
    )
    return replay_job(
        listing_watch_job(feed.stream, new_scratch_path(spark, "sightings")), feed
    )
