"""Clean transaction lines and compute their dollar values.

A *trade* is a line whose shares and price are numbers with a finite, non-zero product,
``transdollars``. The product is not rounded and keeps its sign.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from filingworks.catalog import job
from filingworks.functions.days import in_date_range
from filingworks.functions.expressions import (
    with_sql_columns,
    is_blank,
    is_finite,
    non_blank,
)
from filingworks.functions.fields import (
    as_date,
    as_number,
    format_legacy_date,
    with_typed_fields,
)
from filingworks.schemas import (
    FOOTNOTE_MARKER,
    RAW_TRANSACTION_FIELDS,
    raw_line_schema,
    typed_schema,
)
from filingworks.scratch import new_scratch_path
from filingworks.sources.archives import parse_quarter
from filingworks.sources.stored import StoredTable
from filingworks.sources.tables import RawTables

# Security title prefixes that identify common stock.
STOCK_TITLE_PREFIXES = ("Common", "Shares", "Stock")

IS_TRADE = f"transdollars <> 0 AND {is_finite('transdollars')}"
IS_OPEN_MARKET = "trans_code IN ('P', 'S')"

_LINE_ID_COLUMNS = ("src_pos", "src_quarter", "accession_number")


def drop_footnote_columns(lines: DataFrame) -> DataFrame:
    """Drop the footnote reference columns."""
    return lines.drop(
        *(name for name in lines.columns if FOOTNOTE_MARKER in name.lower())
    )


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add numeric ``shares``, ``price`` and ``transdollars`` (null if unparseable), keeping the raw columns."""
    amounts_sql = (
        f"struct({as_number('trans_shares')}, {as_number('trans_pricepershare')})"
    )
    # Use a generator so both numbers are parsed only once, as ``evaluate_once`` does for a single value.
    parsed = lines.selectExpr("*", f"inline(array({amounts_sql})) AS (shares, price)")
    return with_sql_columns(parsed, transdollars="shares * price")


def with_reject_reason(lines: DataFrame) -> DataFrame:
    """Add the amounts and the first applicable reject ``reason``, which is null for valid trades."""
    reason_sql = f"""
        CASE WHEN {is_blank("trans_shares")} THEN 'blank_shares'
             WHEN {is_blank("trans_pricepershare")} THEN 'blank_price'
             WHEN ({is_finite("transdollars")}) IS NOT TRUE THEN 'bad_number'
             WHEN transdollars = 0 THEN 'zero_value'
        END"""
    return with_sql_columns(with_amounts(lines), reason=reason_sql)


def extract_trades(lines: DataFrame) -> DataFrame:
    """Filter raw transaction lines to trades, dropping footnotes and casting only the amount columns."""
    trades = with_amounts(drop_footnote_columns(lines)).where(IS_TRADE)
    return with_sql_columns(
        trades, trans_shares="shares", trans_pricepershare="price"
    ).drop("shares", "price")


def valued_trades(lines: DataFrame) -> DataFrame:
    """Return typed trades from raw transaction lines, with ``transdollars`` added and footnotes dropped."""
    return with_typed_fields(extract_trades(lines))


def filter_trades(
    trades: DataFrame,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
    title_prefixes: Sequence[str] = (),
) -> DataFrame:
    """Filter trades by an inclusive date range and by security title prefix.

    Each filter is optional. Prefix matching is case-sensitive.
    """
    trades_in_range = trades.where(in_date_range("trans_date", first_day, last_day))
    if not title_prefixes:
        return trades_in_range
    return trades_in_range.where(
        reduce(
            or_,
            (F.col("security_title").startswith(prefix) for prefix in title_prefixes),
        )
    )


def unpivot_date_fields(lines: DataFrame) -> DataFrame:
    """Return one row per line and non-blank date field, with its raw text, parsed date and legacy export text."""
    date_columns = [
        field.name
        for field in typed_schema(lines.columns)
        if field.dataType == DateType()
    ]
    unpivoted = lines.unpivot("src_pos", date_columns, "column_name", "raw_text").where(
        non_blank("raw_text")
    )
    return with_sql_columns(
        with_sql_columns(unpivoted, parsed_date=as_date("raw_text")),
        legacy_text=format_legacy_date("parsed_date"),
    )


def rejected_lines_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the quarantine table, which stores all raw transaction columns and the reject reason."""
    return StoredTable(
        spark,
        location,
        raw_line_schema([*RAW_TRANSACTION_FIELDS, "reason"]),
        ["src_pos"],
    )


@job
def trade_rejects(
    spark: SparkSession, data_dir: str, table_location: str | None = None
) -> DataFrame:
    """Quarantine transaction lines that are not valid trades, recording the reject reason for each."""
    table = rejected_lines_table(
        spark, table_location or new_scratch_path(spark, "rejects")
    )
    table.insert_absent(
        with_reject_reason(RawTables(spark, data_dir).transactions).where(
            "reason IS NOT NULL"
        )
    )
    return table.read().select(
        *_LINE_ID_COLUMNS, "trans_shares", "trans_pricepershare", "reason"
    )


@job
def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every date field in the raw tables and format it for the legacy export."""
    tables = RawTables(spark, data_dir)
    transaction_dates = unpivot_date_fields(tables.transactions).selectExpr(
        "'nonderiv_trans' AS table_name", "*"
    )
    return transaction_dates.unionByName(
        unpivot_date_fields(tables.submissions).selectExpr(
            "'submissions' AS table_name", "*"
        )
    )


@job
def drop_footnotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transaction lines without the footnote reference columns."""
    return drop_footnote_columns(RawTables(spark, data_dir).transactions)


@job
def require_shares_and_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep transaction lines with non-blank shares and price, whether or not they parse as numbers."""
    amount_columns = ("trans_shares", "trans_pricepershare")
    return (
        RawTables(spark, data_dir)
        .transactions.where(non_blank(*amount_columns))
        .select(*_LINE_ID_COLUMNS, *amount_columns)
    )


@job
def transaction_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shares times price for every transaction line, or null if the result is not a finite number."""
    return with_amounts(RawTables(spark, data_dir).transactions).selectExpr(
        *_LINE_ID_COLUMNS,
        "shares AS trans_shares",
        "price AS trans_pricepershare",
        f"IF({is_finite('transdollars')}, transdollars, NULL) AS transdollars",
    )


@job
def drop_zero_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed trades, dropping transaction lines with a zero or invalid dollar value."""
    return valued_trades(RawTables(spark, data_dir).transactions)


@job
def security_title_filter(
    spark: SparkSession, data_dir: str, prefixes: Sequence[str] = STOCK_TITLE_PREFIXES
) -> DataFrame:
    """Filter trades by security title prefix, keeping common stock by default."""
    trades = filter_trades(
        valued_trades(RawTables(spark, data_dir).transactions), title_prefixes=prefixes
    )
    return trades.select(
        *_LINE_ID_COLUMNS, "security_title", "trans_date", "transdollars"
    )


@job
def trade_date_filter(
    spark: SparkSession,
    data_dir: str,
    first_day: str | None = "2025-04-01",
    last_day: str | None = "2025-06-15",
) -> DataFrame:
    """Filter trades to an inclusive range of trade dates, regardless of publication quarter."""
    trades = filter_trades(
        valued_trades(RawTables(spark, data_dir).transactions), first_day, last_day
    )
    return trades.select(*_LINE_ID_COLUMNS, "trans_date", "transdollars")


@job
def quarter_select(
    spark: SparkSession, data_dir: str, quarter: str | None = None
) -> DataFrame:
    """Return the trades published in one quarter, such as ``2025Q2``, defaulting to the latest in the table."""
    lines = RawTables(spark, data_dir).transactions
    target_quarter = (
        lines.agg(F.max("src_quarter")).scalar()
        if quarter is None
        else F.lit(parse_quarter(quarter))
    )
    return valued_trades(lines.where(F.col("src_quarter") == target_quarter))
