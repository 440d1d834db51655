"""Anomaly scores that rank trades for review by their deviation from their peer group."""

from pyspark.sql import DataFrame, SparkSession

from filingworks.analytics.prices import (
    TRADE_DAY_KEY,
    read_usable_closes,
    get_last_known_closes,
)
from filingworks.analytics.screens import PriceMoveScreen
from filingworks.catalog import job
from filingworks.functions.days import weekdays_between
from filingworks.functions.expressions import (
    with_sql_columns,
    coalesce_to_empty,
    aliased_columns,
)
from filingworks.operators.keyed import skew_join
from filingworks.plans.ledger import ledger_from
from filingworks.scratch import materialize

# Group by both columns because options are exercised below market price and a Form 5 is filed months after the trade.
_PEER_GROUP_KEY = ("trans_code", "document_type")

# Higher values are more suspicious. A trade dated after its own filing also counts as delayed.
_MEASURES = {
    "size": "ln(abs(transdollars))",
    "timing": """
        CASE trans_acquired_disp_cd
             WHEN 'A' THEN ln(max_close) - ln(base_close)
             WHEN 'D' THEN ln(base_close) - ln(min_close)
        END""",
    "price": "abs(ln(abs(trans_pricepershare)) - ln(close_price))",
    "delay": f"""
        log1p(CASE WHEN filing_date >= trans_date THEN {weekdays_between("trans_date", "filing_date")}
                   ELSE datediff(trans_date, filing_date)
              END)""",
}

# Lower bound on the spread, so a trivial difference does not look extreme in a peer group with near-zero variance.
_MIN_SPREAD = {"size": 0.5, "timing": 0.02, "price": 0.1, "delay": 0.7}

# The median and the quantile one standard deviation above it under a normal distribution.
_QUANTILES = "array(0.5, 0.8413)"


def score_anomalies(ledger_df: DataFrame, closes_df: DataFrame) -> DataFrame:
    """Score each trade on size, timing, price and filing delay, and add a combined score and ``main_reason``.

    Timing is the price move in the trader's favour over the following days, and price is the distance
    from the last close. Each component is a robust z-score within the trade's peer group, and is 0 if
    the value is missing or at or below the median. ``anomaly_score`` sums ``ln(1 + z^2)``, the surprisal
    under a heavy-tailed distribution, so several moderate outliers outrank a single large one.
    """
    priced_df = skew_join(
        PriceMoveScreen().apply(ledger_df, closes_df),
        get_last_known_closes(closes_df),
        TRADE_DAY_KEY,
        "left",
    )
    measures_df = materialize(
        priced_df.select(
            "src_pos",
            "accession_number",
            "transdollars",
            *aliased_columns(**coalesce_to_empty(*_PEER_GROUP_KEY), **_MEASURES),
        )
    )
    peer_stats_df = measures_df.groupBy(*_PEER_GROUP_KEY).agg(
        *aliased_columns(
            **{
                f"{name}_norm": f"percentile_approx({name}, {_QUANTILES}, 1000)"
                for name in _MEASURES
            }
        )
    )
    score_exprs = {
        f"{name}_score": f"greatest(({name} - {name}_norm[0]) / greatest({name}_norm[1] - {name}_norm[0], {min_spread}D), 0)"
        for name, min_spread in _MIN_SPREAD.items()
    }
    # Materialize the peer stats so Spark knows they are small enough to broadcast, which avoids shuffling the trades.
    joined_df = skew_join(measures_df, materialize(peer_stats_df), _PEER_GROUP_KEY)
    scored_df = joined_df.select(
        "src_pos", "accession_number", "transdollars", *aliased_columns(**score_exprs)
    )
    reason_clauses = " ".join(f"WHEN {name}_score THEN '{name}'" for name in _MEASURES)
    return with_sql_columns(
        scored_df,
        anomaly_score=" + ".join(
            f"log1p({column} * {column})" for column in score_exprs
        ),
        main_reason=f"CASE greatest({', '.join(score_exprs)}) WHEN 0 THEN 'none' {reason_clauses} END",
    )


@job
def trade_anomaly_scores(
    spark: SparkSession, data_dir: str, ledger_location: str | None = None
) -> DataFrame:
    """Compute an anomaly score for every trade from its size, timing, price and filing delay."""
    return score_anomalies(
        ledger_from(spark, data_dir, ledger_location),
        read_usable_closes(spark, data_dir),
    )
