"""The trade ledger: every trade with its issuer and owner. This is the base table for all analyses."""

from pyspark.sql import DataFrame, SparkSession

from filingworks.catalog import job
from filingworks.functions.expressions import non_blank
from filingworks.plans.cleaning import IS_OPEN_MARKET, valued_trades
from filingworks.plans.filings import join_filing_details
from filingworks.schemas import REPORT_FIELDS, typed_schema
from filingworks.scratch import new_scratch_path
from filingworks.sources.stored import StoredTable
from filingworks.sources.tables import FilingLines, RawTables

LEDGER_SCHEMA = typed_schema(
    ["src_pos", "src_quarter", "period_of_report", *REPORT_FIELDS]
)


def build_ledger(lines: FilingLines) -> DataFrame:
    """Return each filing's trades from the earliest batch in which it has trades, a submission and an owner.

    A republished filing is therefore counted once, while duplicate lines within a filing remain
    separate trades. Joint filers and duplicate submissions never cause join fan-out.
    """
    ledger = join_filing_details(valued_trades(lines.transactions), lines)
    return ledger.selectExpr(
        lines.position, lines.batch, "period_of_report", *REPORT_FIELDS
    )


def ledger_from(
    spark: SparkSession, data_dir: str, ledger_location: str | None = None
) -> DataFrame:
    """Read the ledger stored by :func:`trade_ledger` at ``ledger_location`` if given, or build it from the raw tables.

    In both cases the result is a lazy plan that supports column pruning.
    """
    if ledger_location is None:
        return build_ledger(RawTables(spark, data_dir).lines)
    table = ledger_table(spark, ledger_location)
    if not table.exists():
        raise FileNotFoundError(f"no ledger is stored at {ledger_location}")
    return table.read()


def filter_attributable_trades(ledger: DataFrame) -> DataFrame:
    """Keep trades with a trade date, positive shares and price, and non-blank issuer and owner CIKs."""
    has_ciks = non_blank("issuercik", "rptownercik")
    return ledger.where(
        f"trans_shares > 0 AND trans_pricepershare > 0 AND trans_date IS NOT NULL AND {has_ciks}"
    )


def filter_open_market_trades(ledger: DataFrame) -> DataFrame:
    """Keep attributable trades that are purchases (``P``) or sales (``S``)."""
    return filter_attributable_trades(ledger).where(IS_OPEN_MARKET)


def ledger_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the stored ledger table, partitioned by publication quarter."""
    return StoredTable(
        spark, location, LEDGER_SCHEMA, ["src_pos"], partition_by=["src_quarter"]
    )


@job
def trade_ledger(
    spark: SparkSession, data_dir: str, table_location: str | None = None
) -> DataFrame:
    """Build and store the ledger of all valued trades with their issuers and owners."""
    table = ledger_table(spark, table_location or new_scratch_path(spark, "ledger"))
    table.replace(ledger_from(spark, data_dir))
    return table.read()
