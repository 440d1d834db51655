"""Analyses of the holdings that owners report after each transaction, including transactions without a price."""

from pyspark.sql import DataFrame, SparkSession

from filingworks.analytics.prices import read_usable_closes, get_last_known_closes
from filingworks.catalog import job
from filingworks.functions.days import date_literal
from filingworks.functions.expressions import (
    with_sql_columns,
    coalesce_to_empty,
    aliased_columns,
    non_blank,
    evaluate_once,
)
from filingworks.functions.fields import with_typed_fields
from filingworks.operators.keyed import first_per_key, skew_join
from filingworks.operators.ordered import OrderedGroups
from filingworks.plans.filings import join_filing_details
from filingworks.sources.tables import FilingLines, RawTables

# An owner holds each security of an issuer directly or indirectly, and reports each such account separately.
ACCOUNT_KEY = (
    "issuercik",
    "rptownercik",
    "security_title",
    "direct_indirect_ownership",
)
HAS_ISSUER_AND_OWNER = non_blank("issuercik", "rptownercik")


def get_reported_holdings(transactions: DataFrame) -> DataFrame:
    """Return the typed transaction lines that have both a date and a post-transaction share count."""
    required_columns = ["trans_date", "shrs_ownd_folwng_trans"]
    holdings = with_sql_columns(
        with_typed_fields(transactions),
        **{name: evaluate_once(name) for name in required_columns},
    ).dropna(subset=required_columns)
    return with_sql_columns(
        holdings, **coalesce_to_empty("security_title", "direct_indirect_ownership")
    )


def prepare_holdings(lines: FilingLines) -> DataFrame:
    """Return reported holdings with a known issuer and owner, from the earliest quarter in which their filing has any."""
    return join_filing_details(
        get_reported_holdings(lines.transactions), lines, usable=HAS_ISSUER_AND_OWNER
    )


def find_holding_discrepancies(
    holdings: DataFrame, tolerance: float = 1.5
) -> DataFrame:
    """Find lines whose holding differs by more than ``tolerance`` shares from the previous one plus the shares traded."""
    share_changes = holdings.selectExpr(
        *ACCOUNT_KEY,
        "trans_date",
        "src_pos",
        "shrs_ownd_folwng_trans AS reported_shares",
        "CASE trans_acquired_disp_cd WHEN 'A' THEN trans_shares WHEN 'D' THEN -trans_shares END AS change",
    )
    accounts = OrderedGroups.of(share_changes, ACCOUNT_KEY, ["trans_date", "src_pos"])
    with_expected = accounts.preceding(
        "before", "struct(src_pos, reported_shares)", 1
    ).rows.selectExpr(
        "src_pos",
        "issuercik",
        "rptownercik",
        "get(before, 0).src_pos AS previous_pos",
        "get(before, 0).reported_shares + change AS expected_shares",
        "reported_shares",
    )
    return with_expected.where(f"abs(reported_shares - expected_shares) > {tolerance}D")


def find_monthly_sell_downs(holdings: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find months in which an account sold at least ``min_share`` of the shares it would otherwise hold at month end."""
    per_month = holdings.groupBy(
        *ACCOUNT_KEY, *aliased_columns(month_start="trunc(trans_date, 'MONTH')")
    ).agg(
        *aliased_columns(
            shares_sold="sum(trans_shares) FILTER (WHERE trans_code = 'S' AND trans_shares > 0)",
            shares_left="max_by(shrs_ownd_folwng_trans, struct(trans_date, src_pos))",
        )
    )
    sell_ratios = with_sql_columns(
        per_month.where("shares_left >= 0"),
        share_sold="try_divide(shares_sold, shares_sold + shares_left)",
    )
    return sell_ratios.where(sell_ratios.share_sold >= min_share)


def _quarter_index(date_sql: str) -> str:
    return f"(year({date_sql}) * 4 + quarter({date_sql}) - 1)"


def value_holdings(
    holdings: DataFrame, closes: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Aggregate positive account positions per issuer and quarter end, and value them at the last known close.

    Covers the quarters containing ``first_day`` through ``last_day``. An account's position is
    its last reported holding, carried forward indefinitely.
    """
    first_quarter = _quarter_index(date_literal(first_day))
    last_quarter = _quarter_index(date_literal(last_day))
    with_quarter = with_sql_columns(
        holdings, since=f"greatest({_quarter_index('trans_date')}, {first_quarter})"
    ).where(f"since <= {last_quarter}")
    latest_per_quarter = first_per_key(
        with_quarter, [*ACCOUNT_KEY, "since"], ["trans_date DESC", "src_pos DESC"]
    )
    account_window = f"OVER (PARTITION BY {', '.join(ACCOUNT_KEY)} ORDER BY since)"
    positions = (
        with_sql_columns(
            latest_per_quarter,
            until=f"coalesce(lead(since) {account_window} - 1, {last_quarter})",
        )
        .where("shrs_ownd_folwng_trans > 0")
        .selectExpr("*", "explode(sequence(since, until)) AS number")
        .selectExpr(
            "*",
            "last_day(make_date(int(number DIV 4), number % 4 * 3 + 3, 1)) AS quarter_end",
        )
        .groupBy("issuercik", "quarter_end", "issuertradingsymbol")
        .agg(
            *aliased_columns(
                n_accounts="count(*)", shares_held="sum(shrs_ownd_folwng_trans)"
            )
        )
    )
    quarter_end_closes = (
        get_last_known_closes(closes)
        .where("quarter(trans_date) <> quarter(date_add(trans_date, 1))")
        .withColumnRenamed("trans_date", "quarter_end")
    )
    return (
        skew_join(
            positions,
            quarter_end_closes,
            ["issuertradingsymbol", "quarter_end"],
            "left",
        )
        .groupBy("issuercik", "quarter_end")
        .agg(
            *aliased_columns(
                n_accounts="sum(n_accounts)",
                shares_held="sum(shares_held)",
                n_priced="sum(IF(close_price IS NULL, 0, n_accounts))",
                market_value="sum(shares_held * close_price)",
            )
        )
    )


@job
def holdings_continuity(
    spark: SparkSession, data_dir: str, tolerance: float = 1.5
) -> DataFrame:
    """Find holdings that don't reconcile with the previous holding and the shares traded."""
    return find_holding_discrepancies(
        prepare_holdings(RawTables(spark, data_dir).lines), tolerance
    )


@job
def holdings_market_value(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-03-31",
    last_day: str = "2025-12-31",
) -> DataFrame:
    """Value the reported holdings of each issuer's owners at every quarter end."""
    holdings = prepare_holdings(RawTables(spark, data_dir).lines)
    return value_holdings(
        holdings, read_usable_closes(spark, data_dir), first_day, last_day
    )


@job
def stake_reductions(
    spark: SparkSession, data_dir: str, min_share: float = 0.5
) -> DataFrame:
    """Find owners who sold a large fraction of a holding within a month, which a ranking by dollars alone misses."""
    return find_monthly_sell_downs(
        prepare_holdings(RawTables(spark, data_dir).lines), min_share
    )
