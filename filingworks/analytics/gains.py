"""Match an owner's sales with their purchases and option exercises in the same issuer."""

from pyspark.sql import DataFrame, SparkSession

from filingworks.catalog import job
from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.operators.exact import DecimalArithmetic, WideDecimalArithmetic
from filingworks.operators.keyed import skew_join, salted_lookup, collect_used_salts
from filingworks.operators.ordered import OrderedGroups
from filingworks.plans.ledger import (
    filter_attributable_trades,
    ledger_from,
    filter_open_market_trades,
)
from filingworks.scratch import materialize, materialize_with_metrics

_POSITION_KEY = ("issuercik", "rptownercik")
_TRADE_COLUMNS = (
    *_POSITION_KEY,
    "trans_date",
    "src_pos",
    "trans_code",
    "trans_shares",
    "trans_pricepershare",
)


def find_short_swings(trades: DataFrame, window_days: int = 182) -> DataFrame:
    """Find sales priced above the same owner's cheapest purchase within ``window_days`` before or after.

    Purchases are pre-aggregated to one row per day, so the sliding window is bounded by the number
    of days regardless of trade volume, and sales are never joined to individual purchases.
    """
    trades = materialize(trades.select(*_TRADE_COLUMNS))
    day_key = [*_POSITION_KEY, "trans_date"]
    daily_stats = trades.groupBy(*day_key).agg(
        collect_used_salts("src_pos"),
        *aliased_columns(
            n_purchases="count_if(trans_code = 'P')",
            cheapest="min(struct(trans_pricepershare AS price, src_pos)) FILTER (WHERE trans_code = 'P')",
            best_sale="max(trans_pricepershare) FILTER (WHERE trans_code = 'S')",
        ),
    )
    window_sql = (
        f"OVER (PARTITION BY {', '.join(_POSITION_KEY)} ORDER BY trans_date"
        f" RANGE BETWEEN {window_days:d} PRECEDING AND {window_days:d} FOLLOWING)"
    )
    window_stats = with_sql_columns(
        daily_stats,
        n_nearby=f"sum(n_purchases) {window_sql}",
        purchase=f"min(cheapest) {window_sql}",
    )
    return (
        salted_lookup(
            trades.where("trans_code = 'S'"),
            window_stats.where("best_sale > purchase.price"),
            day_key,
            "src_pos",
        )
        .where("trans_pricepershare > purchase.price")
        .selectExpr(
            "src_pos",
            *_POSITION_KEY,
            "trans_pricepershare AS sale_price",
            "n_nearby",
            "purchase.src_pos AS purchase_pos",
            "purchase.price AS purchase_price",
            "(trans_pricepershare - purchase.price) * trans_shares AS profit_ceiling",
        )
    )


def _add_share_ranges(trades: DataFrame, arithmetic: DecimalArithmetic) -> DataFrame:
    """Number each position's purchased shares sequentially, and add the range that each trade acquires or consumes.

    The cumulative uncovered quantity is the running maximum of cumulative sales minus cumulative
    purchases. The remaining shares sold so far are matched, and their total is the end of the sale's range.
    """
    with_shares = with_sql_columns(trades, shares=arithmetic.of("trans_shares")).drop(
        "trans_shares"
    )
    positions = OrderedGroups.of(with_shares, _POSITION_KEY, ["trans_date", "src_pos"])
    running_totals = arithmetic.running_sum(
        positions,
        bought=f"IF(trans_code = 'P', shares, {arithmetic.zero})",
        sold=f"IF(trans_code = 'S', shares, {arithmetic.zero})",
    )
    prior_excess_sql = arithmetic.combined(
        "{sold} - {bought} - IF(trans_code = 'S', {shares}, -{shares})"
    )
    return with_sql_columns(
        running_totals.running_max(uncovered=prior_excess_sql).rows,
        range_start=arithmetic.combined(
            "IF(trans_code = 'P', {bought}, {sold} - {uncovered}) - {shares}"
        ),
        range_end=f"IF(trans_code = 'P', bought, least({arithmetic.combined('{sold} - {uncovered}')}, bought))",
    ).drop("bought", "sold", "uncovered", "trans_date")


def _match_sales(trades: DataFrame, arithmetic: DecimalArithmetic) -> DataFrame:
    unmatched_sql = arithmetic.as_double(
        arithmetic.combined("{shares} - {range_end} + {range_start}")
    )
    with_ranges = with_sql_columns(
        _add_share_ranges(trades, arithmetic), unmatched_shares=unmatched_sql
    ).drop("shares")
    ordered_ranges = OrderedGroups.of(
        with_ranges, _POSITION_KEY, ["range_start", "range_end", "src_pos"]
    )
    matched_sql = arithmetic.as_double(
        arithmetic.combined("{range_end} - {range_start}")
    )
    match_fields_sql = f"{matched_sql} AS matched_shares, unmatched_shares"
    segments = ordered_ranges.fill_forward(
        lot="IF(trans_code = 'P', struct(range_end, trans_pricepershare), NULL)",
        sale=f"IF(trans_code = 'S', struct(range_end, trans_pricepershare, src_pos, {match_fields_sql}), NULL)",
    ).rows.where("sale IS NOT NULL")
    segment_shares_sql = arithmetic.as_double(
        arithmetic.combined("{stretch_end} - {range_start}")
    )
    segment_cost_sql = f"IF(lot IS NOT NULL AND stretch_end > range_start, {segment_shares_sql} * lot.trans_pricepershare, 0)"
    sales = (
        with_sql_columns(segments, stretch_end="least(lot.range_end, sale.range_end)")
        .groupBy(
            "sale.src_pos",
            *_POSITION_KEY,
            "sale.matched_shares",
            "sale.unmatched_shares",
            "sale.trans_pricepershare",
        )
        .agg(*aliased_columns(cost_basis=f"sum({segment_cost_sql})"))
    )
    return with_sql_columns(
        sales, proceeds="matched_shares * trans_pricepershare"
    ).drop("trans_pricepershare")


def match_sales_fifo(trades: DataFrame) -> DataFrame:
    """Match each sale to earlier purchases in FIFO order, returning its matched shares, cost basis and proceeds.

    Matching does not iterate over a position's trades. Each trade is assigned a range of share numbers,
    and each range start begins a segment that belongs to a single lot and a single sale, both found
    by forward fill. Share counts of any size are exact to four decimal places; the few positions with
    a count at or above ``DecimalArithmetic.LIMIT`` are processed separately with wider decimals.
    """
    trades, metrics = materialize_with_metrics(
        trades.select(*_TRADE_COLUMNS), largest="coalesce(max(trans_shares), 0)"
    )
    if metrics["largest"] < DecimalArithmetic.LIMIT:
        return _match_sales(trades, DecimalArithmetic())
    oversized_keys = (
        trades.where(f"trans_shares >= {DecimalArithmetic.LIMIT}D")
        .select(*_POSITION_KEY)
        .distinct()
    )
    regular, oversized = (
        skew_join(trades, oversized_keys, _POSITION_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return _match_sales(regular, DecimalArithmetic()).union(
        _match_sales(oversized, WideDecimalArithmetic.up_to(metrics["largest"]))
    )


def summarize_option_exercises(trades: DataFrame) -> DataFrame:
    """Sum the shares sold (``S``) and withheld for tax (``F``) per owner, issuer and day with an option exercise (``M``).

    ``realized_gain`` is the average sale price minus the average strike price, times the exercised shares that were sold.
    """

    def sum_for_code(column: str, code: str) -> str:
        return f"sum(IF(trans_code = '{code}', {column}, 0))"

    daily_totals = (
        trades.where("trans_code IN ('M', 'S', 'F')")
        .groupBy(*_POSITION_KEY, "trans_date")
        .agg(
            *aliased_columns(
                shares_exercised=sum_for_code("trans_shares", "M"),
                strike_price=f"try_divide({sum_for_code('transdollars', 'M')}, {sum_for_code('trans_shares', 'M')})",
                shares_sold=sum_for_code("trans_shares", "S"),
                sale_price=f"try_divide({sum_for_code('transdollars', 'S')}, {sum_for_code('trans_shares', 'S')})",
                shares_withheld=sum_for_code("trans_shares", "F"),
            )
        )
    )
    return with_sql_columns(
        daily_totals.where("shares_exercised > 0"),
        share_kept="greatest(1 - (shares_sold + shares_withheld) / shares_exercised, 0)",
        realized_gain="least(shares_sold, shares_exercised) * coalesce(sale_price - strike_price, 0)",
    )


@job
def short_swing_sales(
    spark: SparkSession,
    data_dir: str,
    window_days: int = 182,
    ledger_location: str | None = None,
) -> DataFrame:
    """Find sales made within six months of a cheaper purchase by the same owner in the same issuer."""
    return find_short_swings(
        filter_open_market_trades(ledger_from(spark, data_dir, ledger_location)),
        window_days,
    )


@job
def fifo_realized_gains(
    spark: SparkSession, data_dir: str, ledger_location: str | None = None
) -> DataFrame:
    """Compute each owner's realized gains by matching sales to earlier purchases in FIFO order."""
    return match_sales_fifo(
        filter_open_market_trades(ledger_from(spark, data_dir, ledger_location))
    )


@job
def exercise_and_sell(
    spark: SparkSession, data_dir: str, ledger_location: str | None = None
) -> DataFrame:
    """Distinguish option exercises whose shares were sold the same day from those whose shares were retained."""
    return summarize_option_exercises(
        filter_attributable_trades(ledger_from(spark, data_dir, ledger_location))
    )
