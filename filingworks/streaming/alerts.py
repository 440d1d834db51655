"""Streaming alerts for very large trades and for sharp price moves after known trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filingworks.analytics.prices import (
    TRADE_DAY_KEY,
    lookup_end_offset,
    filter_usable_closes,
)
from filingworks.analytics.screens import (
    HAS_DIRECTION,
    PriceMoveScreen,
    is_favourable_move,
)
from filingworks.catalog import job
from filingworks.functions.expressions import (
    with_sql_columns,
    aliased_columns,
    non_blank,
    evaluate_once,
)
from filingworks.operators.keyed import skew_join
from filingworks.plans.cleaning import valued_trades
from filingworks.plans.filings import get_latest_submissions
from filingworks.plans.ledger import ledger_from
from filingworks.schemas import FILING_KEY, PRICES_SCHEMA, typed_schema
from filingworks.scratch import materialize, materialized, new_scratch_path
from filingworks.sources.stored import StoredTable
from filingworks.sources.tables import RawTables
from filingworks.streaming.replay import ReplayFeed, replay_job
from filingworks.streaming.runner import StreamJob

_LARGE_TRADE_COLUMNS = (*FILING_KEY, "nonderiv_trans_sk", "trans_date", "transdollars")
_ISSUER_COLUMNS = ("issuercik", "issuertradingsymbol")
_SYMBOL_MONTH_KEY = ("issuertradingsymbol", "month")
_PRICE_MOVE_ALERT_SCHEMA = """
    src_pos BIGINT, accession_number STRING, base_close DOUBLE, alert_date DATE, alert_close DOUBLE, month STRING"""


def large_trade_job(
    transactions: DataFrame,
    submissions: DataFrame,
    table_location: str,
    min_dollars: float = 1e6,
) -> StreamJob:
    """Append one alert per distinct trade of at least ``min_dollars``, with its issuer from static ``submissions``.

    Trades are deduplicated against the alert table itself, so duplicates are dropped however late they arrive.
    """
    schema = typed_schema([*_LARGE_TRADE_COLUMNS, *_ISSUER_COLUMNS])
    table = StoredTable(
        transactions.sparkSession,
        table_location,
        schema,
        _LARGE_TRADE_COLUMNS,
        index=(),
    )
    issuers = materialize(
        get_latest_submissions(submissions).select(*FILING_KEY, *_ISSUER_COLUMNS)
    )
    trades = valued_trades(transactions)

    def append_new_alerts(large_trades: DataFrame) -> None:
        table.update(
            lambda snapshot: snapshot.append(
                skew_join(
                    snapshot.absent(large_trades.distinct()),
                    issuers,
                    FILING_KEY,
                    "left",
                )
            )
        )

    return StreamJob(
        trades.where(trades.transdollars >= min_dollars).select(*_LARGE_TRADE_COLUMNS),
        table,
        append_new_alerts,
    )


def _month_sql(date_expr: str) -> str:
    return f"date_format({date_expr}, 'yyyy-MM')"


def _in_trade_window_sql(date_expr: str, window_days: int) -> str:
    return f"{date_expr} >= trans_date AND datediff({date_expr}, trans_date) <= {window_days:d}"


def _aggregate_prices_by_trade_month(
    prices: DataFrame, window_days: int, **aggregations: str
) -> DataFrame:
    """Aggregate, per ``_SYMBOL_MONTH_KEY``, the prices its trade windows can cover. Assumes windows under a month."""
    months = f"array_distinct(array({_month_sql('price_date')}, {_month_sql(f'date_sub(price_date, {window_days:d})')}))"
    exploded_prices = with_sql_columns(
        prices, issuertradingsymbol="symbol", month=f"explode({months})"
    )
    return exploded_prices.groupBy(*_SYMBOL_MONTH_KEY).agg(
        *aliased_columns(**aggregations)
    )


def find_first_threshold_crossings(
    trades: DataFrame,
    updated_dates: DataFrame,
    closes: DataFrame,
    screen: PriceMoveScreen,
) -> DataFrame:
    """Return each affected trade with its base close and the first close to cross the threshold, if any.

    A trade is affected if its window contains any of the ``days`` in ``updated_dates``. Closes are collected into
    one array per symbol and month, bounded in size by the calendar, so each trade is shuffled only once.
    """
    window_days = lookup_end_offset(screen.interval_days)
    close_struct = "struct(price_date AS alert_date, close_price AS alert_close)"
    price_paths = _aggregate_prices_by_trade_month(
        closes, window_days, path=f"sort_array(collect_list({close_struct}))"
    )
    monthly_prices = updated_dates.join(
        price_paths.hint("merge"), list(_SYMBOL_MONTH_KEY), "left"
    )
    is_affected = f"exists(days, day -> {_in_trade_window_sql('day', window_days)})"
    affected_trades = skew_join(
        trades, monthly_prices.hint("merge"), _SYMBOL_MONTH_KEY
    ).where(is_affected)
    trade_windows = with_sql_columns(
        affected_trades,
        path=evaluate_once(
            f"filter(path, close -> {_in_trade_window_sql('close.alert_date', window_days)})"
        ),
    )
    crosses_threshold = is_favourable_move(
        "close.alert_close", "close.alert_close", screen.threshold_pct
    )
    first_crossing = (
        f"inline_outer(slice(filter(path, close -> {crosses_threshold}), 1, 1))"
    )
    return with_sql_columns(
        trade_windows, base_close="get(path, 0).alert_close"
    ).selectExpr(*trades.columns, "base_close", first_crossing)


def _month_range_predicate(prices: DataFrame, window_days: int) -> str:
    """Build a predicate for months within ``window_days`` of any ``price_date``. It lists each month only once."""
    date_range = f"sequence(date_sub(price_date, {window_days:d}), date_add(price_date, {window_days:d}))"
    days = (
        prices.select("price_date")
        .distinct()
        .selectExpr(f"explode({date_range}) AS day")
    )
    months = days.selectExpr(f"collect_set({_month_sql('day')})").first()[0]
    # Prices with a null date are stored in the empty-string month partition.
    return f"month IN ({', '.join(map(repr, ['', *months]))})"


def price_move_job(
    prices: DataFrame,
    ledger: DataFrame,
    location: str,
    screen: PriceMoveScreen = PriceMoveScreen(),
) -> StreamJob:
    """Maintain price move alerts for the trades in the static ``ledger`` as prices arrive.

    Prices are deduplicated by symbol and date across batches, keeping the lowest ``src_pos``. Prices
    and alerts are partitioned by month under ``location``. Each batch reads only the months that its
    prices can affect, re-evaluates only the trades whose window contains one of its dates, and
    writes only the alerts that it inserts, updates or deletes.
    """
    spark = prices.sparkSession
    partition_columns = ["month"]
    table = StoredTable(
        spark,
        f"{location}/alerts",
        StructType.fromDDL(_PRICE_MOVE_ALERT_SCHEMA),
        ["src_pos"],
        partition_columns,
    )
    price_key = ["symbol", "price_date"]
    price_history = StoredTable(
        spark,
        f"{location}/closes",
        typed_schema([*PRICES_SCHEMA.names, "month"]),
        price_key,
        partition_columns,
    )
    trade_columns = [*TRADE_DAY_KEY, "trans_acquired_disp_cd"]
    window_days = lookup_end_offset(screen.interval_days)
    eligible_trades = ledger.where(
        f"{HAS_DIRECTION} AND {non_blank('issuertradingsymbol')} AND trans_date IS NOT NULL"
    )
    trades_with_month = eligible_trades.selectExpr(
        "src_pos",
        "accession_number",
        *trade_columns,
        f"{_month_sql('trans_date')} AS month",
    )
    trades = StoredTable(
        spark, new_scratch_path(spark, "trades"), trades_with_month.schema, ["src_pos"]
    )
    # Mistyped dates would create too many month partitions. Sort instead, so file statistics allow data skipping.
    trades.append(
        trades_with_month.hint("rebalance", "month").sortWithinPartitions("month")
    )

    def update_alerts(price_batch: DataFrame) -> None:
        with materialized(
            _aggregate_prices_by_trade_month(
                price_batch, window_days, days="collect_set(price_date)"
            )
        ) as updated_dates:
            month_predicate = _month_range_predicate(
                updated_dates.selectExpr("explode(days) AS price_date"), window_days
            )
            price_history.upsert_if_ahead(
                with_sql_columns(price_batch, month=_month_sql("price_date")),
                ["src_pos"],
                month_predicate,
            )
            candidate_trades = trades.read(
                month_predicate, near=updated_dates, by=_SYMBOL_MONTH_KEY
            )
            symbols = updated_dates.selectExpr("issuertradingsymbol AS symbol")
            closes = filter_usable_closes(
                price_history.read(month_predicate, near=symbols, by=["symbol"])
            )
            with materialized(
                find_first_threshold_crossings(
                    candidate_trades, updated_dates, closes, screen
                ).select(*table.schema.names)
            ) as affected_trades:
                alert_expr = "IF(alert_date IS NULL, NULL, struct(base_close, alert_date, alert_close))"
                existing_alerts = table.read(
                    month_predicate, near=affected_trades
                ).selectExpr("src_pos", f"{alert_expr} AS stored")
                joined = affected_trades.join(existing_alerts, "src_pos", "left")
                table.upsert(
                    joined.where(f"{alert_expr} IS DISTINCT FROM stored"),
                    delete_where="alert_date IS NULL",
                )

    return StreamJob(prices, table, update_alerts)


@job
def stream_large_trade_alerts(
    spark: SparkSession, data_dir: str, min_dollars: float = 1e6
) -> DataFrame:
    """Replay transaction lines and emit one deduplicated alert for each very large trade."""
    tables = RawTables(spark, data_dir)
    columns = [
        "src_pos",
        *FILING_KEY,
        "nonderiv_trans_sk",
        "trans_date",
        "trans_shares",
        "trans_pricepershare",
    ]
    feed = ReplayFeed.of(tables.transactions, columns)
    return replay_job(
        large_trade_job(
            feed.stream,
            tables.submissions,
            new_scratch_path(spark, "alerts"),
            min_dollars,
        ),
        feed,
    )


@job
def stream_price_move_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold_pct: int = 10,
    interval_days: int = 7,
    ledger_location: str | None = None,
) -> DataFrame:
    """Replay prices against the known trades and record the first threshold crossing for each trade."""
    screen = PriceMoveScreen(threshold_pct, interval_days)
    feed = ReplayFeed.of(RawTables(spark, data_dir).prices, PRICES_SCHEMA.names)
    ledger = ledger_from(spark, data_dir, ledger_location)
    return replay_job(
        price_move_job(feed.stream, ledger, new_scratch_path(spark, "moves"), screen),
        feed,
    ).drop("month")
