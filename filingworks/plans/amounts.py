"""Grouping of trades by exact dollar amount, and the per-filing deduplication based on it.

Legacy reports list trades grouped by amount, in order of each amount's first appearance, and
keep the first listed trade of each filing. That is not necessarily the filing's first or largest trade.
"""

from pyspark.sql import DataFrame, SparkSession

from filingworks.catalog import job
from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.operators.keyed import (
    first_per_key,
    skew_join,
    salted_lookup,
    collect_used_salts,
)
from filingworks.operators.ordered import OrderedGroups
from filingworks.plans.cleaning import valued_trades
from filingworks.sources.tables import RawTables

_AMOUNT_KEY = ["transdollars", "src_quarter"]
_POSITIONS_PER_CHUNK = 1 << 16


def with_first_seen(
    trades: DataFrame, batch_col: str = "src_quarter", position_col: str = "src_pos"
) -> DataFrame:
    """Add ``first_seen``: the minimum position of the same exact amount across all filings in the batch."""
    amount_key = ["transdollars", batch_col]
    first_positions = trades.groupBy(*amount_key).agg(
        collect_used_salts(position_col),
        *aliased_columns(first_seen=f"min({position_col})"),
    )
    return salted_lookup(trades, first_positions, amount_key, position_col)


def _chunk_positions(trades: DataFrame, chunk_size: int) -> DataFrame:
    """Return the sorted ``positions`` and their minimum, ``piece_start``, per amount and ``chunk_size`` range."""
    positions_expr = (
        "array_join(CAST(sort_array(collect_list(src_pos)) AS ARRAY<STRING>), ',')"
    )
    grouped = trades.groupBy(
        *_AMOUNT_KEY,
        *aliased_columns(range_no=f"src_pos DIV {chunk_size:d} - int(src_pos < 0)"),
    )
    return grouped.agg(
        *aliased_columns(piece_start="min(src_pos)", positions=positions_expr)
    ).drop("range_no")


def _with_group_totals(trades: DataFrame, position_lists: DataFrame) -> DataFrame:
    totals = {
        "first_pos": "min(src_pos)",
        "n_trades": "count(*)",
        "n_filings": "count(DISTINCT accession_number)",
    }
    groups = OrderedGroups.of(
        trades.groupBy(*_AMOUNT_KEY).agg(*aliased_columns(**totals)),
        ["src_quarter"],
        ["first_pos"],
    )
    numbered = skew_join(
        position_lists.hint("merge"), groups.running_sum(group_no="1").rows, _AMOUNT_KEY
    )
    return numbered.select(
        "src_quarter",
        "group_no",
        "transdollars",
        *totals,
        *position_lists.drop(*_AMOUNT_KEY).columns,
    )


def amount_groups(trades: DataFrame) -> DataFrame:
    """Return one row per quarter and exact amount, numbered by first appearance, with its trades' positions.

    Positions are sorted and serialized in bounded chunks, so for a skewed amount a single task only concatenates
    the chunks. The resulting string must still fit in that task's memory; see :func:`group_by_amount_chunked`.
    """
    concat_exprs = aliased_columns(
        positions="array_join(sort_array(collect_list(struct(piece_start, positions))).positions, ',')"
    )
    return _with_group_totals(
        trades,
        _chunk_positions(trades, _POSITIONS_PER_CHUNK)
        .groupBy(*_AMOUNT_KEY)
        .agg(*concat_exprs),
    )


def group_by_amount_chunked(
    trades: DataFrame, positions_per_row: int = _POSITIONS_PER_CHUNK
) -> DataFrame:
    """Group like :func:`amount_groups`, splitting each group into rows of at most ``positions_per_row`` positions.

    Concatenating a group's rows with commas in ``piece_start`` order gives all its positions.
    No task holds an entire group, so groups can be of any size.
    """
    if positions_per_row < 1:
        raise ValueError("a row must have room for at least one position")
    return _with_group_totals(trades, _chunk_positions(trades, positions_per_row))


def compare_dedup_rules(trades: DataFrame) -> DataFrame:
    """Return each filing's first trade, largest trade and the trade a legacy report keeps, in its earliest quarter."""
    per_quarter = (
        with_sql_columns(
            with_first_seen(trades), filing_hash="xxhash64(accession_number)"
        )
        .groupBy("filing_hash", "accession_number", "src_quarter")
        .agg(
            *aliased_columns(
                n_trades="count(*)",
                first="min(struct(src_pos, transdollars))",
                largest="min(struct(-transdollars AS negated, src_pos, transdollars))",
                coded="min(struct(first_seen, src_pos, transdollars))",
            )
        )
    )
    rule_exprs = []
    for rule in ("first", "largest", "coded"):
        rule_exprs += [
            f"{rule}.src_pos AS {rule}_pos",
            f"{rule}.transdollars AS {rule}_dollars",
        ]
    earliest = first_per_key(per_quarter, ["accession_number"], ["src_quarter"])
    return earliest.selectExpr(
        "accession_number", "src_quarter", "n_trades", *rule_exprs
    )


@job
def group_by_amount(
    spark: SparkSession, data_dir: str, positions_per_row: int = 0
) -> DataFrame:
    """Group each quarter's trades by exact dollar amount, in the order in which amounts first appear.

    If ``positions_per_row`` is set, each group is split into rows of at most that many positions.
    """
    trades = valued_trades(RawTables(spark, data_dir).transactions)
    return (
        group_by_amount_chunked(trades, positions_per_row)
        if positions_per_row
        else amount_groups(trades)
    )


@job
def one_per_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three per-filing deduplication rules to show which report rows a rule change would affect."""
    return compare_dedup_rules(valued_trades(RawTables(spark, data_dir).transactions))
