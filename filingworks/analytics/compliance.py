"""Reporting compliance checks: late filings and duplicate trade reports."""

from pyspark.sql import DataFrame, SparkSession

from filingworks.catalog import job
from filingworks.functions.days import weekdays_between
from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.plans.ledger import ledger_from, filter_open_market_trades

# A Form 4 is due on the second business day after the trade.
DEADLINE_WEEKDAYS = 2


def compute_filing_delays(ledger: DataFrame, **extra_aggs: str) -> DataFrame:
    """Count the weekdays from first trade to filing date for each dated Form 4. Holidays count as weekdays.

    ``extra_aggs`` maps additional output columns to SQL aggregates over the filing's ledger rows.
    """
    filings = (
        ledger.where("document_type = '4' AND filing_date IS NOT NULL")
        .groupBy("accession_number", "issuercik", "rptownercik", "filing_date")
        .agg(
            *aliased_columns(
                first_trade_date="min(trans_date)",
                declared_late="bool_or(trans_timeliness <=> 'L')",
                **extra_aggs,
            )
        )
        .where("first_trade_date IS NOT NULL")
    )
    return with_sql_columns(
        filings, weekdays_taken=weekdays_between("first_trade_date", "filing_date")
    ).selectExpr(
        "accession_number",
        "issuercik",
        "rptownercik",
        "first_trade_date",
        "filing_date",
        "weekdays_taken",
        f"weekdays_taken > {DEADLINE_WEEKDAYS} AS is_late",
        "declared_late",
        *extra_aggs,
    )


def find_duplicate_trades(trades: DataFrame) -> DataFrame:
    """Find trades reported in multiple filings with the same issuer, date, code, shares and price.

    The filing with the lowest accession number is kept; ``excess_dollars`` is the amount double-counted by the others.
    """
    trade_key = (
        "issuercik",
        "trans_date",
        "trans_code",
        "trans_shares",
        "trans_pricepershare",
    )
    per_filing = trades.groupBy(*trade_key, "rptownercik", "accession_number").agg(
        *aliased_columns(n_lines="count(*)")
    )
    per_trade = per_filing.groupBy(
        *aliased_columns(trade_hash=f"xxhash64({', '.join(trade_key)})"), *trade_key
    ).agg(
        *aliased_columns(
            n_lines="sum(n_lines)",
            n_filings="count(*)",
            n_owners="count(DISTINCT rptownercik)",
            kept="min(struct(accession_number, n_lines))",
        )
    )
    return per_trade.where("n_filings > 1").selectExpr(
        *trade_key,
        "n_lines",
        "n_filings",
        "n_owners",
        "kept.accession_number AS kept_accession",
        "(n_lines - kept.n_lines) * (trans_shares * trans_pricepershare) AS excess_dollars",
    )


@job
def late_filings(
    spark: SparkSession, data_dir: str, ledger_location: str | None = None
) -> DataFrame:
    """Check every Form 4 against the deadline of two business days after the trade."""
    return compute_filing_delays(ledger_from(spark, data_dir, ledger_location))


@job
def duplicate_trade_reports(
    spark: SparkSession, data_dir: str, ledger_location: str | None = None
) -> DataFrame:
    """Find trades reported in multiple filings and the dollar amount that is double-counted."""
    return find_duplicate_trades(
        filter_open_market_trades(ledger_from(spark, data_dir, ledger_location))
    )
