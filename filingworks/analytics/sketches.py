"""Approximate aggregations using sketches, whose size is independent of the data volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filingworks.catalog import job
from filingworks.functions.expressions import (
    with_sql_columns,
    coalesce_to_empty,
    aliased_columns,
    non_blank,
)
from filingworks.plans.cleaning import valued_trades
from filingworks.scratch import new_scratch_path
from filingworks.sources.stored import StoredTable
from filingworks.sources.tables import RawTables

# 2^16 HyperLogLog registers: at most 64 KiB per sketch, with a standard error of 0.4 percent.
_HLL_BITS = 16
# The rank error of a quantile is at most 1 / _QUANTILE_ACCURACY of the group's row count.
_QUANTILE_ACCURACY = 2000
# The error of a frequent item's count is below 3.5 / _MAX_ITEMS_TRACKED of the quarter's row count.
_MAX_ITEMS_TRACKED = 6000
# The smallest share for which the relative error of that count stays under 10 percent.
_MIN_SUPPORTED_SHARE = 10 * 3.5 / _MAX_ITEMS_TRACKED

PERCENTILES = (25, 50, 75, 90, 99)


def get_sketch_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the table that stores each quarter's sketches of distinct owners and filings."""
    schema = StructType.fromDDL("src_quarter STRING, owners BINARY, filings BINARY")
    return StoredTable(spark, location, schema, ["src_quarter"])


def build_quarterly_sketches(owners_df: DataFrame) -> DataFrame:
    """Aggregate owner records into one row of HyperLogLog sketches per quarter."""
    return owners_df.groupBy("src_quarter").agg(
        *aliased_columns(
            owners=f"hll_sketch_agg(xxhash64(rptownercik), {_HLL_BITS}) FILTER (WHERE {non_blank('rptownercik')})",
            filings=f"hll_sketch_agg(xxhash64(accession_number), {_HLL_BITS})",
        )
    )


def estimate_distinct_over_ranges(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct owners and filings for every range of quarters, using only the sketches."""
    quarters = sketches_df.selectExpr("collect_list(src_quarter)").scalar()
    ranges_df = (
        sketches_df.withColumn("quarters", quarters)
        .selectExpr(
            "*", "explode(filter(quarters, q -> q <= src_quarter)) AS from_quarter"
        )
        .selectExpr(
            "*", "explode(filter(quarters, q -> q >= src_quarter)) AS to_quarter"
        )
    )
    return ranges_df.groupBy("from_quarter", "to_quarter").agg(
        *aliased_columns(
            approx_owners="hll_sketch_estimate(hll_union_agg(owners))",
            approx_filings="hll_sketch_estimate(hll_union_agg(filings))",
        )
    )


def estimate_dollar_quantiles(trades_df: DataFrame) -> DataFrame:
    """Estimate the ``PERCENTILES`` of the dollar amount per quarter and transaction code."""
    fractions = ", ".join(f"{pct / 100}D" for pct in PERCENTILES)
    percentiles_expr = (
        f"percentile_approx(transdollars, array({fractions}), {_QUANTILE_ACCURACY})"
    )
    aggregated_df = (
        with_sql_columns(trades_df, **coalesce_to_empty("trans_code"))
        .groupBy("src_quarter", "trans_code")
        .agg(*aliased_columns(n_trades="count(*)", amounts=percentiles_expr))
    )
    exploded_df = aggregated_df.selectExpr(
        "*", f"inline(arrays_zip(array{PERCENTILES}, amounts)) AS (pct, approx_dollars)"
    )
    return exploded_df.select(
        "src_quarter", "trans_code", "pct", "n_trades", "approx_dollars"
    )


def find_heavy_hitters(
    transactions_df: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find the filings and filing agents that account for at least ``min_share`` of a quarter's rows.

    The agent is the part of the accession number before the first hyphen. The threshold is 10 percent
    below ``min_share``, a margin larger than the sketch's error bound, so there are no false negatives.
    """
    if not _MIN_SUPPORTED_SHARE <= min_share <= 1:
        raise ValueError(f"min_share must lie from {_MIN_SUPPORTED_SHARE:.4f} to 1")
    threshold = 0.9 * min_share
    keys_df = transactions_df.selectExpr(
        "src_quarter",
        "stack(2, 'filing', accession_number, 'agent', substring_index(accession_number, '-', 1)) AS (key_kind, value)",
    )
    top_k_df = keys_df.groupBy("src_quarter", "key_kind").agg(
        *aliased_columns(
            quarter_lines="count(*)",
            top=f"approx_top_k(value, {int(2 / threshold)}, {_MAX_ITEMS_TRACKED})",
        )
    )
    exploded_df = top_k_df.selectExpr(
        "src_quarter",
        "key_kind",
        "inline(top) AS (key_value, approx_lines)",
        "quarter_lines",
    )
    return exploded_df.where(f"approx_lines >= {threshold}D * quarter_lines")


@job
def approx_active_owners(
    spark: SparkSession, data_dir: str, table_location: str | None = None
) -> DataFrame:
    """Estimate distinct owners and filings for every range of quarters from stored sketches."""
    table = get_sketch_table(
        spark, table_location or new_scratch_path(spark, "sketches")
    )
    table.upsert(build_quarterly_sketches(RawTables(spark, data_dir).owners))
    return estimate_distinct_over_ranges(table.read())


@job
def approx_dollar_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size percentiles per quarter and transaction code, for setting large-trade thresholds."""
    return estimate_dollar_quantiles(
        valued_trades(RawTables(spark, data_dir).transactions)
    )


@job
def approx_heavy_filers(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the filings and filing agents that account for a large share of a quarter's transaction rows."""
    return find_heavy_hitters(RawTables(spark, data_dir).transactions, min_share)
