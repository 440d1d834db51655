"""Tests for ingesting from an object store inventory. All buckets and inventories are synthetic."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from filingworks.sources.files import list_files
from filingworks.sources.inventory import list_inventory_files
from filingworks.streaming.ingest import ingest_job
from tests.test_folder_loads import write_landing_file, shares

EARLY = datetime(2025, 1, 1, tzinfo=UTC)
LATE = datetime(2025, 1, 2, tzinfo=UTC)
LATE_EPOCH_MILLIS = int(LATE.timestamp()) * 1000


def write_s3_inventory(landing_dir, inventory_dir, day):
    """Write an S3-style inventory of ``landing_dir`` as two Parquet files and a manifest."""
    stats = {
        path: path.stat() for path in sorted(landing_dir.rglob("*")) if path.is_file()
    }
    objects = pa.table(
        {
            "key": [str(path).lstrip("/") for path in stats],
            "size": [stat.st_size for stat in stats.values()],
            "last_modified_date": [
                datetime.fromtimestamp(stat.st_mtime, UTC) for stat in stats.values()
            ],
        }
    )
    (snapshot_dir := inventory_dir / day).mkdir(parents=True)
    (snapshot_dir / "manifest.json").write_text("{}")
    for i, part in enumerate((objects[:1], objects[1:])):
        pq.write_table(part, snapshot_dir / f"{i}.parquet")


@pytest.mark.parametrize(
    ("address", "schema", "rows"),
    [
        (
            "s3a://ours/zips/",
            "bucket string, key string, size long, last_modified_date timestamp, is_latest boolean, "
            "is_delete_marker boolean",
            [
                ("ours", "zips/a b/1.zip", 7, LATE, True, False),
                ("ours", "zips/a b/1.zip", 9, EARLY, None, None),
                ("ours", "zips/gone.zip", 1, EARLY, False, False),
                ("ours", "zips/gone.zip", None, LATE, True, True),
                ("ours", "zips/a b/", 0, LATE, True, False),
                ("ours", "zips/_partial/2.zip", 1, LATE, True, False),
                ("ours", "zips-old/3.zip", 1, LATE, True, False),
                ("theirs", "zips/4.zip", 1, LATE, True, False),
                ("ours", None, None, None, None, None),
            ],
        ),
        (
            "gs://ours",
            "bucket string, name string, size string, updated string, timeDeleted string",
            [
                ("ours", "a b/1.zip", "7", "2025-01-02T00:00:00Z", None),
                ("ours", "gone.zip", "1", "2025", "2025"),
            ],
        ),
        (
            "abfss://ours@account.example/zips",
            "Name string, `Content-Length` long, `Last-Modified` long, hdi_isfolder boolean",
            [
                ("ours/zips/a b/1.zip", 7, LATE_EPOCH_MILLIS, None),
                ("ours/zips/a b", 0, LATE_EPOCH_MILLIS, True),
                ("theirs/zips/4.zip", 1, LATE_EPOCH_MILLIS, False),
            ],
        ),
    ],
    ids=["S3", "Google", "Azure"],
)
def test_inventory_lists_only_current_files_under_directory(
    spark, address, schema, rows
):
    files = list_inventory_files(spark.createDataFrame(rows, schema), address)
    assert files.selectExpr(
        "place", "length", "unix_millis(modified_at)"
    ).collect() == [("a b/1.zip", 7, LATE_EPOCH_MILLIS)]


def test_inventory_matches_directory_listing(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    prefixes = ["2025/07", "new"]
    for relative_path in (
        "2025/07/01/a",
        "2025/071",
        "2025/07/_hidden/x",
        "2025/07/_day=1/b",
        "new/.x",
        "new-1",
        "old",
    ):
        write_landing_file(landing_dir, relative_path, relative_path.encode(), 1.5)
    write_s3_inventory(landing_dir, tmp_path / "inventory", "monday")
    inventory = spark.read.parquet(f"{tmp_path}/inventory/monday/*.parquet")
    listing = sorted(list_files(spark, str(landing_dir), prefixes).collect())
    assert (
        sorted(
            list_inventory_files(inventory, f"file:{landing_dir}", prefixes).collect()
        )
        == listing
        and len(listing) == 4
    )


def test_large_flat_directory_is_distributed_across_partitions(spark, cluster_plans):
    inventory = spark.range(80_000).selectExpr(
        "concat('zips/', id) AS key", "1 AS size", "id AS last_modified_date"
    )
    files = list_inventory_files(inventory, "s3a://ours/zips")
    partition_counts = (
        files.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    total_rows, max_partition_rows = partition_counts.selectExpr(
        "sum(count)", "max(count)"
    ).first()
    assert total_rows == 80_000 and max_partition_rows < total_rows / 6


def test_missing_inventory_or_unsupported_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no Parquet inventory"):
        ingest_job(
            spark, str(tmp_path), f"{tmp_path}/table", inventory=f"{tmp_path}/nowhere"
        ).run()
    with pytest.raises(ValueError, match="name, size and time"):
        list_inventory_files(spark.range(1), "s3a://ours/zips")
