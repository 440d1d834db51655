"""Discover files in a landing folder from object store inventory reports, without listing the folder.

Object store listings are paginated sequentially, and Arrow loads a flat folder's entire listing in one task.
S3, Google Cloud Storage and Azure can instead deliver a daily Parquet inventory of all objects. Spark reads
these reports in parallel, and streaming them ensures each is read only once.
"""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from filingworks.operators.keyed import first_per_key
from filingworks.scratch import materialize, passing_scratch
from filingworks.sources.files import ALL_PREFIXES, FILES_SCHEMA, HIDDEN_NAME_PATTERN
from filingworks.sources.folders import UNLIMITED_FILE_AGE, to_qualified_uri

logger = logging.getLogger(__name__)


class _InventoryColumns(NamedTuple):
    key: str
    length: str
    modified_at: str


# Lowercased inventory column names for each provider. Azure prefixes object names with the container.
_S3_COLUMNS = _InventoryColumns("key", "size", "last_modified_date")
_GCS_COLUMNS = _InventoryColumns("name", "size", "updated")
_AZURE_COLUMNS = _InventoryColumns("name", "content-length", "last-modified")

# Optional columns that flag old versions, deleted objects and folders, mapped to predicates that keep live files.
_LIVE_OBJECT_FILTERS = {
    "is_latest": "is_latest IS NOT FALSE",
    "is_delete_marker": "is_delete_marker IS NOT TRUE",
    "timedeleted": "timedeleted IS NULL",
    "deleted": "boolean(deleted) IS NOT TRUE",
    "hdi_isfolder": "boolean(hdi_isfolder) IS NOT TRUE",
}

_URI_PATTERN = re.compile(
    r"[^:]+:(?://(?P<bucket>[^/@]*)[^/]*)?/*(?P<path>.*?)/*", re.DOTALL
)
_INVENTORY_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}


def list_inventory_files(
    inventory_df: DataFrame, folder_uri: str, prefixes: Sequence[str] = ALL_PREFIXES
) -> DataFrame:
    """Return the equivalent of :func:`filingworks.sources.files.list_files` for a fully qualified ``folder_uri``.

    ``inventory_df`` holds one or more inventory reports for a store. Objects in other buckets or folders, hidden
    files, old versions and deleted objects are filtered out. Files are deduplicated by path, keeping the latest record.
    """
    inventory_df = inventory_df.toDF(*(name.lower() for name in inventory_df.columns))
    columns = next(
        (
            candidate
            for candidate in (_S3_COLUMNS, _GCS_COLUMNS, _AZURE_COLUMNS)
            if {*candidate} <= {*inventory_df.columns}
        ),
        None,
    )
    if columns is None:
        raise ValueError(
            f"an inventory needs each object's name, size and time, but this has {inventory_df.columns}"
        )
    bucket, path = _URI_PATTERN.fullmatch(folder_uri).groups("")
    root = "".join(
        f"{name}/"
        for name in (bucket if columns == _AZURE_COLUMNS else "", path)
        if name
    )

    key, length, modified_at = (inventory_df[name] for name in columns)
    if inventory_df.schema[columns.modified_at].dataType != LongType():
        modified_at = F.unix_millis(modified_at.cast("timestamp"))
    if bucket and "bucket" in inventory_df.columns:
        inventory_df = inventory_df.where(F.col("bucket") == bucket)
    for condition in (
        condition
        for name, condition in _LIVE_OBJECT_FILTERS.items()
        if name in inventory_df.columns
    ):
        inventory_df = inventory_df.where(condition)

    rel_path = F.substr(key, F.lit(len(root) + 1))
    in_scope = key.startswith(root) & F.exists(
        F.lit(list(prefixes)), lambda prefix: rel_path.startswith(prefix)
    )
    visible_df = inventory_df.where(
        in_scope
        & ~key.endswith("/")
        & ~rel_path.rlike(rf"(^|/)({HIDDEN_NAME_PATTERN})(/|\z)")
    )
    files_df = visible_df.select(
        rel_path, length.cast("long"), F.timestamp_millis(modified_at)
    ).toDF(*FILES_SCHEMA.names)
    return first_per_key(files_df, ["place"], ["modified_at DESC", "length DESC"])


@dataclass(frozen=True)
class Inventory:
    """Incremental reader for the inventory reports at ``location`` covering ``folder``, checkpointed in ``progress``."""

    spark: SparkSession
    location: str
    folder: str
    progress: str

    def catch_up(
        self,
        callback: Callable[[DataFrame], None],
        prefixes: Sequence[str] = ALL_PREFIXES,
    ) -> None:
        """Invoke ``callback`` with the files under ``prefixes`` in reports delivered since the last call, if any.

        If ``callback`` fails, the next call replays the same files. Each set of prefixes has its own
        checkpoint, so a new set starts from the first report.
        """
        try:
            schema = (
                self.spark.read.options(**_INVENTORY_READ_OPTIONS)
                .parquet(self.location)
                .schema
            )
        except AnalysisException as error:
            raise FileNotFoundError(
                f"there is no Parquet inventory under {self.location}"
            ) from error
        folder_uri = to_qualified_uri(self.spark, self.folder)

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with passing_scratch(self.spark):
                files_df = materialize(
                    list_inventory_files(batch_df, folder_uri, prefixes)
                )
                if files_df.isEmpty():
                    logger.warning(
                        "the inventory under %s names no file in %s",
                        self.location,
                        folder_uri,
                    )
                else:
                    callback(files_df)

        checkpoint_id = sha256(
            repr(
                (
                    to_qualified_uri(self.spark, self.location),
                    folder_uri,
                    sorted(prefixes),
                )
            ).encode()
        ).hexdigest()
        reader = self.spark.readStream.schema(schema).options(
            maxFileAge=UNLIMITED_FILE_AGE, **_INVENTORY_READ_OPTIONS
        )
        writer = (
            reader.parquet(self.location)
            .writeStream.foreachBatch(process_batch)
            .trigger(availableNow=True)
        )
        writer.start(
            checkpointLocation=f"{self.progress}/{checkpoint_id[:16]}"
        ).awaitTermination()
