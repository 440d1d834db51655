"""Price history loading and lookups.

After deduplication, a symbol has at most one row per calendar day, so a window partitioned by
symbol stays small at any scale. Every range or as-of join here is rewritten as an equi-join,
prepared on the price side so that trades are shuffled only once.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingworks.catalog import job
from filingworks.functions.days import date_literal, parse_day, in_date_range
from filingworks.functions.expressions import (
    with_sql_columns,
    is_finite,
    aliased_columns,
    non_blank,
)
from filingworks.operators.keyed import skew_join, repartition_by_key
from filingworks.plans.cleaning import IS_OPEN_MARKET
from filingworks.plans.ledger import ledger_from
from filingworks.schemas import PRICES_SCHEMA
from filingworks.scratch import new_scratch_path
from filingworks.sources.stored import StoredTable
from filingworks.sources.tables import RawTables

# Join key from ledger trades to prices.
TRADE_DAY_KEY = ("issuertradingsymbol", "trans_date")

IS_USABLE_CLOSE = f"close_price > 0 AND {is_finite('close_price')}"
SYMBOL_DATE_WINDOW = "OVER (PARTITION BY symbol ORDER BY price_date)"


def lookup_end_offset(n_days: int) -> int:
    """Return a lookup window's end offset, ``n_days + 1``. Both bounds are inclusive, so it covers ``n_days + 2`` dates."""
    if n_days < 0:
        raise ValueError(f"the number of days cannot be negative: {n_days}")
    return n_days + 1


def build_price_history(raw_prices: DataFrame) -> DataFrame:
    """Deduplicate by symbol and date, keeping the first downloaded row even if its close is null or was later revised."""
    return raw_prices.groupBy("symbol", "price_date").agg(
        *aliased_columns(
            close_price="min_by(close_price, src_pos)", src_pos="min(src_pos)"
        )
    )


def filter_usable_closes(history: DataFrame) -> DataFrame:
    """Keep only the rows with a finite, positive close."""
    return history.where(IS_USABLE_CLOSE).drop("src_pos")


def read_usable_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated, usable closes from the raw price table in ``data_dir``."""
    return filter_usable_closes(build_price_history(RawTables(spark, data_dir).prices))


def compute_returns(closes: DataFrame) -> DataFrame:
    """Number each symbol's closes as ``close_no`` and compute the return (``change``) since ``previous_date``."""
    return closes.selectExpr(
        "symbol AS issuertradingsymbol",
        "price_date",
        f"row_number() {SYMBOL_DATE_WINDOW} AS close_no",
        f"lag(price_date) {SYMBOL_DATE_WINDOW} AS previous_date",
        f"close_price / lag(close_price) {SYMBOL_DATE_WINDOW} - 1 AS change",
    )


def get_prices_between(
    history: DataFrame,
    first_day: date | str,
    last_day: date | str,
    ticker: str | None = None,
) -> DataFrame:
    """Return prices from ``first_day`` to ``last_day`` inclusive, optionally filtered to one ticker."""
    prices = history if ticker is None else history.where(F.col("symbol") == ticker)
    return prices.where(in_date_range("price_date", first_day, last_day)).select(
        "symbol", "price_date", "close_price"
    )


def get_prices_after(
    history: DataFrame, start: date | str, n_days: int, ticker: str | None = None
) -> DataFrame:
    """Return prices in the ``n_days`` lookup window from ``start``, with each row's ``day_offset``."""
    prices = get_prices_between(
        history, start, parse_day(start) + timedelta(lookup_end_offset(n_days)), ticker
    )
    return with_sql_columns(
        prices, day_offset=f"datediff(price_date, {date_literal(start)})"
    )


def explode_by_trade_day(prices: DataFrame, n_days: int) -> DataFrame:
    """Explode each price into one row per ``TRADE_DAY_KEY`` whose ``n_days`` lookup window contains it.

    Rows are exploded after repartitioning by symbol, so a subsequent aggregation needs no extra shuffle.
    """
    valid_prices = prices.where(non_blank("symbol")).selectExpr(
        "symbol AS issuertradingsymbol", "price_date", "close_price"
    )
    day_offset_expr = f"explode(sequence(0, {lookup_end_offset(n_days):d}))"
    exploded = with_sql_columns(
        repartition_by_key(valid_prices, ["issuertradingsymbol"]),
        day_offset=day_offset_expr,
    )
    return with_sql_columns(exploded, trans_date="date_sub(price_date, day_offset)")


def get_last_known_closes(closes: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Return the as-of close for each ``TRADE_DAY_KEY``, looking back at most ``max_age_days``."""
    last_day_expr = f"least(date_add(price_date, {max_age_days:d}), date_sub(lead(price_date) {SYMBOL_DATE_WINDOW}, 1))"
    return with_sql_columns(
        closes.where(non_blank("symbol")), last_day=last_day_expr
    ).selectExpr(
        "symbol AS issuertradingsymbol",
        "explode(sequence(price_date, last_day)) AS trans_date",
        "price_date",
        "close_price",
    )


def join_subsequent_prices(
    trades: DataFrame, prices: DataFrame, n_days: int
) -> DataFrame:
    """Range-join each trade to its symbol's prices in the ``n_days`` lookup window from its date, adding ``day_offset``.

    Dates are binned into periods as long as the lookup window. Each trade joins only to the prices
    in its own bin and the next, rather than to the symbol's full history.
    """
    bin_size = lookup_end_offset(n_days) + 1
    replicated_prices = prices.where(non_blank("symbol")).selectExpr(
        "symbol AS issuertradingsymbol",
        "price_date",
        "close_price",
        "explode(array(0, 1)) AS periods_back",
    )
    joined = skew_join(
        with_sql_columns(trades, period=f"floor(unix_date(trans_date) / {bin_size:d})"),
        with_sql_columns(
            replicated_prices,
            period=f"floor(unix_date(price_date) / {bin_size:d}) - periods_back",
        ),
        ["issuertradingsymbol", "period"],
    ).drop("period", "periods_back")
    return with_sql_columns(
        joined, day_offset="datediff(price_date, trans_date)"
    ).where(f"day_offset BETWEEN 0 AND {bin_size - 1:d}")


def find_mispriced_trades(
    ledger: DataFrame, closes: DataFrame, factor: float = 2.0
) -> DataFrame:
    """Return purchases and sales priced more than ``factor`` times above or below the last known close."""
    trades = ledger.where(f"{IS_OPEN_MARKET} AND trans_pricepershare > 0")
    price = F.col("trans_pricepershare")
    close = F.col("close_price")
    return (
        skew_join(trades, get_last_known_closes(closes), TRADE_DAY_KEY)
        .where((price > close * factor) | (price < close / factor))
        .selectExpr(
            "src_pos",
            "accession_number",
            "trans_pricepershare",
            "price_date",
            "close_price",
            "trans_pricepershare / close_price AS price_ratio",
            "trans_shares * close_price AS dollars_at_close",
        )
    )


def get_price_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the stored price table, keyed by symbol and date. Each load is sorted by that key for data skipping."""
    key_cols = ["symbol", "price_date"]
    return StoredTable(
        spark, location, PRICES_SCHEMA, key_cols, sort_by=key_cols, index=()
    )


def read_price_history(
    spark: SparkSession, data_dir: str, table_location: str | None = None
) -> DataFrame:
    """Read the table written by :func:`load_prices`, or build the history from raw prices if no location is given."""
    if table_location is None:
        return build_price_history(RawTables(spark, data_dir).prices)
    table = get_price_table(spark, table_location)
    if not table.exists():
        raise FileNotFoundError(f"no prices are stored at {table_location}")
    return table.read()


def load_prices(
    raw_prices: DataFrame, table_location: str, ticker: str | None = None
) -> StoredTable:
    """Insert the rows missing from the price table, optionally for one ticker. Existing rows are never updated."""
    table = get_price_table(raw_prices.sparkSession, table_location)
    table.insert_absent(
        build_price_history(
            raw_prices
            if ticker is None
            else raw_prices.where(F.col("symbol") == ticker)
        )
    )
    return table


@job
def price_history_load(
    spark: SparkSession,
    data_dir: str,
    table_location: str | None = None,
    ticker: str | None = None,
) -> DataFrame:
    """Incrementally load the price table from overlapping downloads, keeping the first row per symbol and day."""
    raw_prices = RawTables(spark, data_dir).prices
    return load_prices(
        raw_prices, table_location or new_scratch_path(spark, "prices"), ticker
    ).read()


@job
def price_series_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated price history without storing it."""
    return build_price_history(RawTables(spark, data_dir).prices)


@job
def select_days(
    spark: SparkSession,
    data_dir: str,
    ticker: str = "ZYVQRA",
    first_day: str = "2025-04-01",
    last_day: str = "2025-04-09",
    table_location: str | None = None,
) -> DataFrame:
    """Look up one ticker's prices in an inclusive date range."""
    return get_prices_between(
        read_price_history(spark, data_dir, table_location), first_day, last_day, ticker
    )


@job
def select_n_days(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-12-12",
    n_days: int = 7,
    ticker: str | None = None,
    table_location: str | None = None,
) -> DataFrame:
    """Look up prices in the window beginning at a start date, for one ticker or all tickers."""
    return get_prices_after(
        read_price_history(spark, data_dir, table_location), start, n_days, ticker
    )


@job
def price_window_join(
    spark: SparkSession,
    data_dir: str,
    n_days: int = 7,
    ledger_location: str | None = None,
) -> DataFrame:
    """Join each trade to its ticker's prices on the trade date and the following days."""
    joined = join_subsequent_prices(
        ledger_from(spark, data_dir, ledger_location),
        price_series_dedup(spark, data_dir),
        n_days,
    )
    return joined.selectExpr(
        "src_pos",
        "price_date",
        "accession_number",
        "trans_date",
        "issuertradingsymbol AS symbol",
        "day_offset",
        "close_price",
    )


@job
def reported_price_check(
    spark: SparkSession,
    data_dir: str,
    factor: float = 2.0,
    ledger_location: str | None = None,
) -> DataFrame:
    """Detect mistyped prices that would distort the dollar ranking by comparing them with the last known close."""
    return find_mispriced_trades(
        ledger_from(spark, data_dir, ledger_location),
        read_usable_closes(spark, data_dir),
        factor,
    )
