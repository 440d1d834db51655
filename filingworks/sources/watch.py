"""Incremental file discovery in a landing folder, avoiding a full listing on every run.

A folder's modification time changes whenever an entry is added, renamed or removed. A state table
records each subfolder's modification time as of its last listing, and only subfolders whose time has
changed are listed again. Overwriting a file in place does not update its folder's time, so pending
files are tracked too. A scan therefore costs one metadata lookup per subfolder and pending file, plus
a listing of each changed subfolder.

Local file systems and HDFS maintain these times. Object stores don't, and fall back to a full listing.
A mounted object store is indistinguishable from a local file system and must not be watched.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.scratch import materialize
from filingworks.sources.files import (
    ALL_PREFIXES,
    to_arrow_uri,
    refresh_file_metadata,
    is_arrow_accessible,
    list_files,
    walk_folders,
)
from filingworks.sources.folders import is_folder
from filingworks.sources.stored import StoredTable

_STORES_WITH_FOLDER_TIMES = ("file", "hdfs", "viewfs")

# More recent times are not recorded: a second change could get the same timestamp, and the store's clock may lag.
_GRACE_PERIOD_SECONDS = 600

# ``place`` ends in a slash for a subfolder and is empty for the root folder.
_IS_FOLDER_SQL = "(place = '' OR endswith(place, '/'))"
_WATCH_STATE_SCHEMA = "place STRING, listed_as_of TIMESTAMP"


@dataclass(frozen=True)
class FolderWatcher:
    """Track the subfolders and pending files of ``folder`` in the state table ``watched``."""

    folder: str
    watched: StoredTable

    @classmethod
    def of(cls, spark: SparkSession, folder: str, location: str) -> Self:
        """Create a watcher that stores its state at ``location``. The first scan does a full listing."""
        return cls(
            folder,
            StoredTable(
                spark, location, StructType.fromDDL(_WATCH_STATE_SCHEMA), ["place"]
            ),
        )

    @contextmanager
    def look(
        self,
        filter_pending: Callable[[DataFrame], DataFrame],
        prefixes: Sequence[str] = ALL_PREFIXES,
    ) -> Iterator[DataFrame]:
        """Yield the files that ``filter_pending`` would select from a full :func:`list_files` under ``prefixes``.

        Once filtered out, a file must never become pending again. State is committed only when the
        ``with`` block exits without an error, and a scan that finds no changes writes nothing.
        """
        spark = self.watched.spark
        if not is_folder(spark, self.folder):
            raise FileNotFoundError(f"there is no folder {self.folder}")
        scheme = urlsplit(to_arrow_uri(spark, self.folder)).scheme
        if scheme not in _STORES_WITH_FOLDER_TIMES or not is_arrow_accessible(
            spark, self.folder
        ):
            yield filter_pending(list_files(spark, self.folder, prefixes))
            return

        # Ancestor folders of a prefix are only partially listed, so they are never recorded in the state.
        in_scope = F.exists(
            F.lit(list(prefixes)), lambda prefix: F.col("place").startswith(prefix)
        )
        previous_state = materialize(self.watched.read(in_scope))
        is_past_grace_period = f"modified_at < timestamp_seconds({time.time() - _GRACE_PERIOD_SECONDS:.0f})"
        files, folders = self._survey(previous_state, prefixes)
        pending_files = materialize(filter_pending(files))
        yield pending_files
        folder_state = folders.selectExpr(
            "place", f"IF({is_past_grace_period}, modified_at, NULL) AS listed_as_of"
        )
        self._update(
            previous_state,
            folder_state.where(in_scope).union(
                pending_files.selectExpr("place", "NULL")
            ),
        )

    def _survey(
        self, previous_state: DataFrame, prefixes: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return files that are tracked or in changed or new subfolders, and all subfolders with pre-listing mtimes."""
        spark = self.watched.spark
        n_tasks = self.watched.spark.sparkContext.defaultParallelism
        folders_with_root = previous_state.where(_IS_FOLDER_SQL).union(
            spark.sql("SELECT '', NULL")
        )
        known_folders = folders_with_root.groupBy("place").agg(
            *aliased_columns(listed_as_of="max(listed_as_of)")
        )
        existing_folders = refresh_file_metadata(
            known_folders.repartition(n_tasks), self.folder, are_folders=True
        )
        existing_folders = materialize(existing_folders.join(known_folders, "place"))
        changed_folders = existing_folders.where(
            "modified_at IS DISTINCT FROM listed_as_of"
        ).selectExpr("place AS within")
        listed_files, new_folders = walk_folders(
            changed_folders.repartition(n_tasks),
            self.folder,
            prefixes,
            existing_folders.selectExpr("place AS within"),
        )
        tracked_files = refresh_file_metadata(
            previous_state.where(f"NOT {_IS_FOLDER_SQL}").repartition(n_tasks),
            self.folder,
        )
        return listed_files.union(tracked_files).dropDuplicates(
            ["place"]
        ), existing_folders.select("place", "modified_at").union(new_folders)

    def _update(self, previous_state: DataFrame, new_state: DataFrame) -> None:
        old_values = previous_state.selectExpr("place", "struct(listed_as_of) AS old")
        joined = with_sql_columns(new_state, new="struct(listed_as_of)").join(
            old_values, "place", "full"
        )
        changes = materialize(joined.where("old IS DISTINCT FROM new"))
        if not changes.isEmpty():
            self.watched.upsert(changes, delete_where="new IS NULL")
