"""Helpers for joining wide rows, such as document texts, to narrow result tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingworks.operators.keyed import skew_join

BROADCAST_CELLS = 4_000_000


def join_narrow(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to a materialized ``lookup_df`` that has only numeric columns.

    The lookup table is counted first. If it has at most ``BROADCAST_CELLS`` values, it is broadcast
    to avoid shuffling ``df``. Otherwise both sides are shuffled, and skewed keys are split.
    """
    if lookup_df.count() * len(lookup_df.columns) <= BROADCAST_CELLS:
        return df.join(F.broadcast(lookup_df), list(key), how)
    return skew_join(df, lookup_df, key, how)


def anti_join_ids(df: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Return the rows whose ``id_column`` is not in ``ids_df``, a materialized single-column table."""
    packed_df = df.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    return join_narrow(packed_df, ids_df.toDF("id"), ["id"], "left_anti").select(
        "row.*"
    )
