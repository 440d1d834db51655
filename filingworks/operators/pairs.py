"""Pair generation within groups, for jobs whose output is itself a list of pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.operators.keyed import skew_join, repartition_by_key


def generate_member_pairs(
    members: DataFrame, group_cols: Sequence[str], member_col: str, tile_size: int = 256
) -> DataFrame:
    """Return each pair ``member_a < member_b`` once per group, given distinct group and member rows.

    Each group is hashed into tiles of about ``tile_size`` members and each pair of tiles is a separate
    unit of work, so a large group is distributed across the cluster and never held in one task.
    Callers should first filter out members that cannot appear in a result. ``members`` is read twice.
    """
    tile_counts = (
        members.groupBy(*group_cols)
        .count()
        .where("count > 1")
        .selectExpr(*group_cols, f"int(ceil(count / {tile_size:d})) AS n_tiles")
    )
    tiled = with_sql_columns(
        skew_join(members, tile_counts, group_cols),
        tile=f"pmod(hash({member_col}), n_tiles)",
        other_tile="explode(sequence(0, n_tiles - 1))",
    )
    tile_pair_key = [*group_cols, "low_tile", "high_tile"]
    keyed_members = with_sql_columns(
        tiled,
        low_tile="least(tile, other_tile)",
        high_tile="greatest(tile, other_tile)",
    )
    tile_pairs = (
        repartition_by_key(keyed_members, tile_pair_key)
        .groupBy(*tile_pair_key)
        .agg(*aliased_columns(held=f"collect_list(struct({member_col}, tile))"))
    )
    return (
        tile_pairs.selectExpr("*", "inline(held) AS (member_a, tile_a)")
        .selectExpr("*", "inline(held) AS (member_b, tile_b)")
        .where("member_a < member_b AND (low_tile = high_tile OR tile_a <> tile_b)")
        .select(*group_cols, "member_a", "member_b")
    )


def with_jaccard_overlap(
    pairs: DataFrame, members: DataFrame, member_col: str
) -> DataFrame:
    """Add ``overlap``, the Jaccard similarity of the two members' sets of groups.

    ``pairs`` must have ``<member_col>_a``, ``<member_col>_b`` and their number of common groups, ``n_shared``.
    """
    group_counts = members.groupBy(member_col).count()
    pairs_with_counts = pairs
    for side in ("a", "b"):
        join_col = f"{member_col}_{side}"
        pairs_with_counts = skew_join(
            pairs_with_counts,
            group_counts.selectExpr(
                f"{member_col} AS {join_col}", f"count AS size_{side}"
            ),
            [join_col],
        )
    return pairs_with_counts.selectExpr(
        *pairs.columns, "n_shared / (size_a + size_b - n_shared) AS overlap"
    )
