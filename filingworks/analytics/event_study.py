"""A market-adjusted event study of prices around owners' purchases and sales."""

from pyspark.sql import DataFrame, SparkSession

from filingworks.analytics.prices import (
    TRADE_DAY_KEY,
    read_usable_closes,
    compute_returns,
)
from filingworks.catalog import job
from filingworks.functions.expressions import (
    with_sql_columns,
    aliased_columns,
    non_blank,
)
from filingworks.operators.keyed import skew_join
from filingworks.plans.cleaning import IS_OPEN_MARKET
from filingworks.plans.ledger import ledger_from
from filingworks.scratch import materialize


def compute_abnormal_returns(
    ledger: DataFrame,
    closes: DataFrame,
    steps_before: int = 10,
    steps_after: int = 20,
    max_wait_days: int = 8,
) -> DataFrame:
    """Compute the mean and cumulative abnormal return per transaction code and step (offset in closes from the event).

    An event is a distinct symbol, date and code with at least one trade. Step 0 is the first close
    0 to ``max_wait_days`` days after that date. A close's abnormal return is its return since the
    previous close, minus the mean return of all symbols on that date.
    """
    returns = materialize(compute_returns(closes))
    market_returns = materialize(
        returns.groupBy("price_date").agg(*aliased_columns(market_change="avg(change)"))
    )
    # Collect one array per symbol, bounded by the number of dates, so events can be exploded into steps without a shuffle.
    return_histories = (
        skew_join(returns, market_returns, ["price_date"])
        .groupBy("issuertradingsymbol")
        .agg(
            *aliased_columns(
                history="sort_array(collect_list(struct(close_no, change - market_change AS value))).value"
            )
        )
    )
    earliest_trade_date = (
        f"greatest(date_sub(price_date, {max_wait_days:d}), date_add(previous_date, 1))"
    )
    next_closes = with_sql_columns(
        returns, trans_date=f"explode(sequence({earliest_trade_date}, price_date))"
    )
    events = ledger.where(f"{IS_OPEN_MARKET} AND {non_blank('issuertradingsymbol')}")
    step_means = (
        events.select(*TRADE_DAY_KEY, "trans_code")
        .distinct()
        .join(next_closes, list(TRADE_DAY_KEY))
        .join(return_histories, "issuertradingsymbol")
        .selectExpr(
            "*", f"explode(sequence({-steps_before:d}, {steps_after:d})) AS step_no"
        )
        .selectExpr(
            "trans_code", "step_no", "get(history, close_no - 1 + step_no) AS abnormal"
        )
        .where("abnormal IS NOT NULL")
        .groupBy("trans_code", "step_no")
        .agg(*aliased_columns(n_events="count(*)", mean_abnormal="avg(abnormal)"))
    )
    return with_sql_columns(
        step_means,
        cumulative_abnormal="sum(mean_abnormal) OVER (PARTITION BY trans_code ORDER BY step_no)",
    )


@job
def abnormal_return_study(
    spark: SparkSession, data_dir: str, ledger_location: str | None = None
) -> DataFrame:
    """Measure market-adjusted returns in the trading days around purchases and sales."""
    return compute_abnormal_returns(
        ledger_from(spark, data_dir, ledger_location),
        read_usable_closes(spark, data_dir),
    )
