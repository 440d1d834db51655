"""Row numbers, running aggregates and lookback windows over groups too large for one task.

A standard window sends every row of a key to one task. Here the rows are range-partitioned by
key and sort order into blocks of roughly equal size, so a skewed key spans many blocks. Each
block is windowed independently and then merged with a carry, the aggregate state of the earlier
blocks. Only a key at a block boundary needs a carry, so there is at most one per shuffle
partition regardless of data size, and the carries are safe to broadcast.

Sorting buffers a whole block, so each block is sorted once, before window or carry columns widen its rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.operators.keyed import top_k_per_key
from filingworks.scratch import checkpoint

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Sort ``df`` and number its rows from ``start`` in a new first column; the result stays sorted.

    Each partition numbers its own rows. Only per-partition counts and first ids are collected to compute offsets.
    """
    indexed = checkpoint(
        with_sql_columns(
            df.orderBy(*order),
            _block="spark_partition_id()",
            _id="monotonically_increasing_id()",
        )
    )
    block_stats = indexed.groupBy("_block").agg(
        *aliased_columns(first_id="min(_id)", size="count(*)")
    )
    offsets = {}
    for block, first_id, size in sorted(block_stats.collect()):
        offsets[block] = start - first_id
        start += size
    offsets_sql = ", ".join(
        f"{offsets.get(block, 0)}L" for block in range(max(offsets, default=0) + 1)
    )
    return indexed.selectExpr(
        f"_id + array({offsets_sql})[_block] AS {output_col}", "* EXCEPT (_block, _id)"
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted by ``order``. Both must be non-null, and the order must have no ties.

    ``endings`` holds the rows of each block's last key, which are enough to compute the carries.
    """

    blocks: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    endings: DataFrame
    partitioned_by_block: bool = False

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition ``df`` into blocks. The boundaries are sampled, so a checkpoint keeps them stable.

        Every boundary is a sampled row, so no block before the last is empty and a key's blocks are
        consecutive. Only a block's last key can therefore produce a carry, and only for the next block.
        """
        blocks = checkpoint(
            with_sql_columns(
                df.repartitionByRange(*key, *order), _block="spark_partition_id()"
            )
        )
        last_keys = blocks.groupBy("_block").agg(
            *aliased_columns(_last=f"max(struct({', '.join(key)}))")
        )
        last_key_rows = blocks.join(
            F.broadcast(last_keys.select("_block", "_last.*")),
            ["_block", *key],
            "left_semi",
        )
        return cls(blocks, key, order, last_key_rows)

    @property
    def rows(self) -> DataFrame:
        """The rows with all the columns added so far."""
        return self.blocks.drop("_block", "_group_hash")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``func``, which may add or drop columns but must preserve the rows, their key and their order."""
        return replace(self, blocks=func(self.blocks), endings=func(self.endings))

    def running_sum(self, **exprs: str) -> Self:
        """Add the running sum of each named non-null expression, including the current row."""
        return self._running(
            exprs, "sum({value})", "sum({value})", "{own} + coalesce({carried}, 0)"
        )

    def running_max(self, **exprs: str) -> Self:
        """Add the running maximum of each named expression, including the current row."""
        return self._running(
            exprs, "max({value})", "max({value})", "greatest({own}, {carried})"
        )

    def running_xor(self, **exprs: str) -> Self:
        """Add the running bitwise XOR of each named non-null integer expression, including the current row."""
        return self._running(
            exprs,
            "bit_xor({value})",
            "bit_xor({value})",
            "({own}) ^ coalesce({carried}, 0)",
        )

    def fill_forward(self, **exprs: str) -> Self:
        """Add the last non-null value of each named expression, up to and including the current row."""
        last_non_null = f"max_by({{value}}, struct({', '.join(self.order)})) FILTER (WHERE {{value}} IS NOT NULL)"
        return self._running(
            exprs, "last({value}, true)", last_non_null, "coalesce({own}, {carried})"
        )

    def preceding(self, output_col: str, expr: str, n: int) -> Self:
        """Add an array of ``expr``, which must be non-null, over up to ``n`` preceding rows, oldest first."""

        def last_n(array_expr: str) -> str:
            return f"reverse(slice(reverse({array_expr}), 1, {n:d}))"

        descending_order = [f"{column} DESC" for column in (*self.key, *self.order)]
        tail_expr = (
            f"sort_array(collect_list(struct(_from_end, {expr} AS value)), false).value"
        )
        block_tails = (
            top_k_per_key(self.blocks, ["_block"], descending_order, n, "_from_end")
            .groupBy("_block", *self.key)
            .agg(*aliased_columns(_tail=tail_expr, _ends_block="min(_from_end) = 1"))
            .where("_ends_block")
        )
        combined_tails = (
            f"flatten(collect_list(_tail) {self._over_blocks(f'ROWS {n:d} PRECEDING')})"
        )
        carries = block_tails.selectExpr(
            "_block + 1 AS _block", *self.key, f"{last_n(combined_tails)} AS _carried"
        )
        local_expr = f"collect_list({expr}) {self._over_rows(f'ROWS BETWEEN {n:d} PRECEDING AND 1 PRECEDING')}"
        merge_expr = f"IF(_carried IS NULL, _own, {last_n('concat(_carried, _own)')})"
        return self._windowed({"_own": local_expr}, carries, {output_col: merge_expr})

    def _running(
        self,
        exprs: dict[str, str],
        window_template: str,
        block_template: str,
        merge_template: str,
    ) -> Self:
        """Add running aggregates from SQL templates for the window aggregate, per-block aggregate and carry merge."""
        block_aggregates = self.endings.groupBy("_block", *self.key).agg(
            *aliased_columns(
                **{
                    name: block_template.format(value=expr)
                    for name, expr in exprs.items()
                }
            )
        )
        carry_exprs = {
            f"_{name}": f"{window_template.format(value=name)} {self._over_blocks(_CUMULATIVE_FRAME)}"
            for name in exprs
        }
        carries = with_sql_columns(
            with_sql_columns(block_aggregates, **carry_exprs), _block="_block + 1"
        )
        over_clause = self._over_rows(_CUMULATIVE_FRAME)
        local_exprs = {
            f"_own_{name}": f"{window_template.format(value=expr)} {over_clause}"
            for name, expr in exprs.items()
        }
        merge_exprs = {
            name: merge_template.format(own=f"_own_{name}", carried=f"_{name}")
            for name in exprs
        }
        return self._windowed(
            local_exprs, carries.select("_block", *self.key, *carry_exprs), merge_exprs
        )

    def _windowed(
        self,
        local_exprs: dict[str, str],
        carries: DataFrame,
        merge_exprs: dict[str, str],
    ) -> Self:
        """Add the ``merge_exprs`` columns, which combine the per-block windows ``local_exprs`` with ``carries``."""
        join_keys = ["_block", *self.key]
        carry_cols = [name for name in carries.columns if name not in join_keys]

        def add_columns(df: DataFrame) -> DataFrame:
            joined = with_sql_columns(df, **local_exprs).join(
                F.broadcast(carries), join_keys, "left"
            )
            return with_sql_columns(
                joined.selectExpr(*df.columns, *local_exprs, *carry_cols), **merge_exprs
            ).drop(*local_exprs, *carry_cols)

        return self._sorted().transform(add_columns)

    def _sorted(self) -> Self:
        """Give each block its own partition, sorted in window order. The windows and carry joins preserve both."""
        if self.partitioned_by_block:
            return self
        n_blocks = max(self.blocks.rdd.getNumPartitions(), 1)

        def repartition_and_sort(df: DataFrame) -> DataFrame:
            # A window's own shuffle would hash-partition the blocks, putting several of a skewed key's into one task.
            partitioned = with_sql_columns(
                df.repartitionById(n_blocks, "_block"),
                _group_hash=f"xxhash64({', '.join(self.key)})",
            )
            return partitioned.sortWithinPartitions(
                "_group_hash", "_block", *self.key, *self.order
            )

        return replace(self.transform(repartition_and_sort), partitioned_by_block=True)

    def _over_rows(self, frame: str) -> str:
        key_sql = ", ".join(self.key)
        return f"OVER (PARTITION BY _group_hash, _block, {key_sql} ORDER BY {', '.join(self.order)} {frame})"

    def _over_blocks(self, frame: str = "") -> str:
        return f"OVER (PARTITION BY {', '.join(self.key)} ORDER BY _block {frame})"
