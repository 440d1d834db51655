"""Ledger aggregates by filing, by issuer and month, by role, and for the whole market."""

from pyspark.sql import DataFrame, SparkSession

from filingworks.catalog import job
from filingworks.functions.days import date_literal, in_date_range
from filingworks.functions.expressions import (
    with_sql_columns,
    coalesce_to_empty,
    aliased_columns,
)
from filingworks.functions.fields import parse_owner_roles
from filingworks.operators.keyed import top_k_per_key
from filingworks.plans.ledger import ledger_from, filter_open_market_trades
from filingworks.scratch import checkpoint


def aggregate_filing_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate shares, dollars and average price acquired and disposed per filing, over trades with positive amounts."""
    aggs = {"n_trades": "count(*)"}
    for side, code in (("acquired", "A"), ("disposed", "D")):
        shares_sql = f"sum(IF(trans_acquired_disp_cd = '{code}', trans_shares, 0))"
        dollars_sql = f"sum(IF(trans_acquired_disp_cd = '{code}', transdollars, 0))"
        aggs[f"shares_{side}"] = shares_sql
        aggs[f"dollars_{side}"] = dollars_sql
        aggs[f"price_{side}"] = f"try_divide({dollars_sql}, {shares_sql})"
    valid_trades = ledger.where("trans_shares > 0 AND trans_pricepershare > 0")
    return valid_trades.groupBy("accession_number", "issuercik", "rptownercik").agg(
        *aliased_columns(**aggs)
    )


def aggregate_monthly_flows(trades: DataFrame) -> DataFrame:
    """Aggregate buy and sell dollars and owner counts per issuer and month, with the trailing three-month buy share."""
    per_owner = trades.groupBy(
        "issuercik",
        *aliased_columns(month_start="trunc(trans_date, 'MONTH')"),
        "rptownercik",
    ).agg(
        *aliased_columns(
            bought="sum(IF(trans_code = 'P', transdollars, 0))",
            sold="sum(IF(trans_code = 'S', transdollars, 0))",
        )
    )
    per_month = per_owner.groupBy("issuercik", "month_start").agg(
        *aliased_columns(
            dollars_bought="sum(bought)",
            dollars_sold="sum(sold)",
            n_buyers="count_if(bought > 0)",
            n_sellers="count_if(sold > 0)",
        )
    )
    window_3m = "OVER (PARTITION BY issuercik ORDER BY year(month_start) * 12 + month(month_start) RANGE 2 PRECEDING)"
    return with_sql_columns(
        per_month,
        buy_share_3m=f"sum(dollars_bought) {window_3m} / sum(dollars_bought + dollars_sold) {window_3m}",
    )


def cube_by_role(ledger: DataFrame) -> DataFrame:
    """Build a cube of trades, filings and dollars by quarter, role and code, with ``*`` marking subtotals.

    Each filing has one quarter and one owner, so distinct filing counts are computed once (per code
    and across all codes) and are additive from there. Roles are exploded last, on the small aggregated
    result, and a trade with two roles is counted only once in the all-roles total.
    """
    filing_dims = ["src_quarter", "rptowner_relationship"]
    per_code = (
        with_sql_columns(ledger, **coalesce_to_empty("trans_code"))
        .groupBy("accession_number", *filing_dims, "trans_code")
        .agg(*aliased_columns(n_trades="count(*)", dollars="sum(transdollars)"))
    )
    aggregated = per_code.groupingSets(
        [[*filing_dims, "trans_code"], filing_dims], *filing_dims, "trans_code"
    ).agg(
        *aliased_columns(
            code_bit="int(grouping(trans_code))",
            n_trades="sum(n_trades)",
            n_filings="count(DISTINCT accession_number)",
            dollars="sum(dollars)",
        )
    )
    with_roles = with_sql_columns(
        aggregated, roles=parse_owner_roles("rptowner_relationship")
    )
    cells = with_sql_columns(
        with_sql_columns(
            with_roles,
            owner_role="explode(array_append(IF(size(roles) = 0, array(''), roles), NULL))",
        ),
        src_quarter="explode(array(src_quarter, NULL))",
    )
    return cells.groupBy(
        *aliased_columns(
            total_mask="4 * int(src_quarter IS NULL) + 2 * int(owner_role IS NULL) + code_bit",
            src_quarter="coalesce(src_quarter, '*')",
            owner_role="coalesce(owner_role, '*')",
            trans_code="coalesce(trans_code, '*')",
        )
    ).agg(
        *aliased_columns(
            n_trades="sum(n_trades)", n_filings="sum(n_filings)", dollars="sum(dollars)"
        )
    )


def get_top_traders(trades: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` owners by dollar volume per issuer and code, with each owner's share of the total."""
    group_key = ["issuercik", "trans_code"]
    owner_totals = checkpoint(
        trades.groupBy(*group_key, "rptownercik").agg(
            *aliased_columns(n_trades="count(*)", dollars="sum(transdollars)")
        )
    )
    group_totals = owner_totals.groupBy(*group_key).agg(
        *aliased_columns(all_dollars="sum(dollars)")
    )
    return (
        top_k_per_key(
            owner_totals, group_key, ["dollars DESC", "rptownercik"], k, "owner_rank"
        )
        .join(group_totals, group_key)
        .selectExpr(
            *group_key,
            "owner_rank",
            "rptownercik",
            "n_trades",
            "dollars",
            "dollars / all_dollars AS dollar_share",
        )
    )


def count_active_owners_by_day(
    trades: DataFrame, first_day: str, last_day: str, window_days: int = 30
) -> DataFrame:
    """Compute exact distinct counts of buyers and sellers over the trailing ``window_days`` for each day in a period.

    Each trade date starts an interval that ends when the window expires or the owner trades again with
    the same code. These intervals never overlap for an owner and code, so the distinct counts reduce to sums.
    """
    next_trade_date = "lead(trans_date) OVER (PARTITION BY rptownercik, trans_code ORDER BY trans_date)"
    owner_days = trades.select("rptownercik", "trans_code", "trans_date").distinct()
    intervals = (
        with_sql_columns(
            owner_days,
            until=f"date_sub(least(date_add(trans_date, {window_days:d}), {next_trade_date}), 1)",
        )
        .groupBy("trans_code", "trans_date", "until")
        .count()
    )
    # A placeholder interval with no owners spans the whole period, so days without trades still get a row.
    full_period = trades.sparkSession.sql(
        f"SELECT {date_literal(first_day)} AS trans_date, {date_literal(last_day)} AS until"
    )
    daily_counts = (
        with_sql_columns(
            intervals.unionByName(full_period, allowMissingColumns=True),
            as_of="explode(sequence(trans_date, until))",
        )
        .where(in_date_range("as_of", first_day, last_day))
        .groupBy("as_of")
        .agg(
            *aliased_columns(
                n_buyers="sum(IF(trans_code = 'P', count, 0))",
                n_sellers="sum(IF(trans_code = 'S', count, 0))",
            )
        )
    )
    return with_sql_columns(
        daily_counts, buy_sell_ratio="try_divide(n_buyers, n_sellers)"
    )


@job
def filing_totals(
    spark: SparkSession, data_dir: str, ledger_location: str | None = None
) -> DataFrame:
    """Aggregate all trades in each filing, rather than keeping a single trade per filing."""
    return aggregate_filing_totals(ledger_from(spark, data_dir, ledger_location))


@job
def issuer_monthly_flow(
    spark: SparkSession, data_dir: str, ledger_location: str | None = None
) -> DataFrame:
    """Aggregate monthly open-market buying and selling per issuer, with trailing three-month sentiment."""
    return aggregate_monthly_flows(
        filter_open_market_trades(ledger_from(spark, data_dir, ledger_location))
    )


@job
def role_code_cube(
    spark: SparkSession, data_dir: str, ledger_location: str | None = None
) -> DataFrame:
    """Aggregate trades and dollars by quarter, owner role and transaction code, with all subtotals."""
    return cube_by_role(ledger_from(spark, data_dir, ledger_location))


@job
def top_owners_per_issuer(
    spark: SparkSession, data_dir: str, k: int = 3, ledger_location: str | None = None
) -> DataFrame:
    """Rank each issuer's top buyers and sellers by dollar volume."""
    return get_top_traders(
        filter_open_market_trades(ledger_from(spark, data_dir, ledger_location)), k
    )


@job
def market_buy_sell_ratio(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-01-01",
    last_day: str = "2025-12-31",
    ledger_location: str | None = None,
) -> DataFrame:
    """Compute the daily market-wide ratio of distinct buyers to distinct sellers over the trailing 30 days."""
    return count_active_owners_by_day(
        filter_open_market_trades(ledger_from(spark, data_dir, ledger_location)),
        first_day,
        last_day,
    )
