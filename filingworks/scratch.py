"""Scratch storage for intermediate results that must survive executor loss.

Everything is written under the shared directory configured in ``spark.checkpoint.dir``.
Only a local session, which runs on a single machine, may fall back to a temporary directory.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Row, SparkSession

from filingworks.functions.expressions import aliased_columns
from filingworks.sources.folders import resolve_hadoop_path

_RUN_FOLDER = f"filingworks-{uuid.uuid4().hex}"
_CURRENT_FOLDER = ContextVar("scratch_folder", default=_RUN_FOLDER)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="filingworks-", ignore_cleanup_errors=True
    )


def _ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it first if necessary."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir().name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{_ensure_checkpoint_dir(spark)}/{_CURRENT_FOLDER.get()}/{label}-{uuid.uuid4().hex[:12]}"


def _delete_scratch_path(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)


def clear_scratch(spark: SparkSession) -> None:
    """Delete everything this process wrote under :func:`new_scratch_path`. Call it after the results are saved."""
    if spark.sparkContext.getCheckpointDir():
        _delete_scratch_path(spark, f"{_ensure_checkpoint_dir(spark)}/{_RUN_FOLDER}")


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete what the ``with`` block wrote under :func:`new_scratch_path`, leaving other threads' tables.

    Long-running jobs wrap each batch or step in this block, so that scratch usage stays bounded.
    """
    folder = f"{_CURRENT_FOLDER.get()}/step-{uuid.uuid4().hex[:12]}"
    path = f"{_ensure_checkpoint_dir(spark)}/{folder}"
    token = _CURRENT_FOLDER.set(folder)
    try:
        yield
    finally:
        _CURRENT_FOLDER.reset(token)
        _delete_scratch_path(spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving its partitioning and the row order within each partition."""
    _ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _write_and_read_back(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a scan of it.

    Unlike a checkpoint, the scan supports column pruning and gives the planner accurate size statistics.
    """
    return _write_and_read_back(
        rows, new_scratch_path(rows.sparkSession, "rows"), partition_by
    )


@contextmanager
def materialized(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Context manager version of :func:`materialize` that deletes the table on exit."""
    path = new_scratch_path(rows.sparkSession, "rows")
    try:
        yield _write_and_read_back(rows, path, partition_by)
    finally:
        _delete_scratch_path(rows.sparkSession, path)


def materialize_with_metrics(rows: DataFrame, **measures: str) -> tuple[DataFrame, Row]:
    """Like :func:`materialize`, but also return one row of aggregate ``measures`` computed over the result."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.agg(*aliased_columns(**measures)).first()
