"""Binary classifiers that predict sharp price moves and late filings from target-encoded history."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingworks.analytics.compliance import DEADLINE_WEEKDAYS, compute_filing_delays
from filingworks.analytics.prices import read_usable_closes, lookup_end_offset
from filingworks.analytics.screens import (
    TRADE_EVENT_KEY,
    PriceMoveScreen,
    screened_occasions,
)
from filingworks.catalog import job
from filingworks.functions.days import date_literal, parse_day, weekdays_between
from filingworks.functions.expressions import (
    with_sql_columns,
    coalesce_to_empty,
    aliased_columns,
)
from filingworks.functions.fields import parse_owner_roles
from filingworks.operators.keyed import skew_join
from filingworks.plans.ledger import ledger_from
from filingworks.scratch import checkpoint, materialize_with_metrics

_N_FOLDS = 10
# Number of pseudo-observations at the base rate, which shrink the encodings of rare keys towards the prior.
_SMOOTHING_WEIGHT = 8


def _with_target_encoding(
    df: DataFrame,
    source_df: DataFrame,
    output_col: str,
    key: Sequence[str],
    base_rate: float,
) -> DataFrame:
    """Add the smoothed log-odds of the outcome among the training rows that share ``key``.

    Training rows are encoded out-of-fold. Otherwise a row's own label would leak into the
    feature, and the model would overfit to the encoding.
    """
    fold_counts_df = source_df.groupBy(*key, "fold").agg(
        *aliased_columns(
            n="count_if(is_training)", hits="count_if(is_training AND outcome)"
        )
    )
    key_window = f"OVER (PARTITION BY {', '.join(key)})"
    out_of_fold_df = with_sql_columns(
        fold_counts_df,
        n=f"sum(n) {key_window} - n",
        hits=f"sum(hits) {key_window} - hits",
    )
    log_odds = f"ln((hits + {_SMOOTHING_WEIGHT * base_rate}D) / (n - hits + {_SMOOTHING_WEIGHT * (1 - base_rate)}D))"
    return skew_join(
        df,
        out_of_fold_df.selectExpr(*key, "fold", f"{log_odds} AS {output_col}"),
        [*key, "fold"],
    )


def score_outcomes(
    df: DataFrame,
    id_cols: Sequence[str],
    encoding_keys: Mapping[str, Sequence[str]],
    features: Sequence[str],
) -> DataFrame:
    """Fit a logistic regression for ``outcome`` on the ``is_training`` rows and return the others with a ``score``.

    ``encoding_keys`` maps each target-encoded column name to its non-null key columns. ``features``
    are numeric SQL expressions over the input and encoded columns. If the training set has only
    one class, every score is its base rate; if it is empty, every score is 0.5.
    """
    folds_df = with_sql_columns(
        df, fold=f"IF(is_training, pmod(hash({', '.join(id_cols)}), {_N_FOLDS}), -1)"
    )
    materialized_df, (base_rate,) = materialize_with_metrics(
        folds_df, rate="avg(double(outcome)) FILTER (WHERE is_training)"
    )
    if base_rate in (None, 0, 1):
        return materialized_df.where("NOT is_training").withColumn(
            "score", F.lit(0.5 if base_rate is None else base_rate)
        )

    encoded_df = materialized_df
    for name, key in encoding_keys.items():
        encoded_df = _with_target_encoding(
            encoded_df, materialized_df, name, key, base_rate
        )
    feature_exprs = [f"double({feature})" for feature in features]
    train_df = encoded_df.where("is_training").select(
        array_to_vector(F.expr(f"array({', '.join(feature_exprs)})")).alias("features"),
        *aliased_columns(label="double(outcome)"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(checkpoint(train_df))
    weighted_sum = " + ".join(
        f"{float(weight)}D * {expr}"
        for weight, expr in zip(model.coefficients, feature_exprs)
    )
    return with_sql_columns(
        encoded_df.where("NOT is_training"),
        score=f"1 / (1 + exp(-({model.intercept}D + {weighted_sum})))",
    )


def predict_price_moves(
    ledger_df: DataFrame,
    closes_df: DataFrame,
    score_from: str,
    screen: PriceMoveScreen = PriceMoveScreen(),
) -> DataFrame:
    """Return the probability that the screen flags each trade event from ``score_from`` on, with the actual result.

    The training cutoff ensures that all training labels are known before ``score_from``. Features include
    the owner's history, encoded separately for open-market trades, and how often the symbol moves sharply.
    """
    train_until = parse_day(score_from) - timedelta(
        lookup_end_offset(screen.interval_days) + 1
    )
    labeled_df = with_sql_columns(
        screened_occasions(ledger_df, closes_df, screen).select(
            *TRADE_EVENT_KEY, "open_market", "flagged"
        ),
        is_training=f"trans_date <= {date_literal(train_until)}",
        outcome="flagged",
    ).where(f"is_training OR trans_date >= {date_literal(score_from)}")
    encoding_keys = {
        "owner_record": ["rptownercik", "open_market"],
        "symbol_record": ["issuertradingsymbol"],
    }
    is_acquisition = "trans_acquired_disp_cd = 'A'"
    features = [
        *encoding_keys,
        "IF(open_market, owner_record, 0)",
        "open_market",
        is_acquisition,
        f"open_market AND {is_acquisition}",
    ]
    return score_outcomes(labeled_df, TRADE_EVENT_KEY, encoding_keys, features).select(
        *TRADE_EVENT_KEY, "flagged", "score"
    )


def predict_late_filings(ledger_df: DataFrame, score_from: str) -> DataFrame:
    """Return the probability that each Form 4 filed from ``score_from`` on is late, with the actual result.

    Features cover the owner's and issuer's history, the owner's role and the filing's trades.
    None of them leak the filing date.
    """
    roles = parse_owner_roles("rptowner_relationship")
    filings_df = compute_filing_delays(
        ledger_df,
        n_trades="count(*)",
        trading_weekdays=weekdays_between("min(trans_date)", "max(trans_date)"),
        holds_office=f"bool_or(arrays_overlap({roles}, array('Director', 'Officer')))",
        large_holder=f"bool_or(array_contains({roles}, 'TenPercentOwner'))",
    )
    labeled_df = with_sql_columns(
        filings_df,
        is_training=f"filing_date < {date_literal(score_from)}",
        outcome="is_late",
        **coalesce_to_empty("rptownercik", "issuercik"),
    )
    encoding_keys = {"owner_record": ["rptownercik"], "issuer_record": ["issuercik"]}
    features = [
        *encoding_keys,
        "holds_office",
        "large_holder",
        "ln(n_trades)",
        f"least(trading_weekdays, {DEADLINE_WEEKDAYS})",
        f"trading_weekdays > {DEADLINE_WEEKDAYS}",
    ]
    return score_outcomes(
        labeled_df, ["accession_number"], encoding_keys, features
    ).select("accession_number", "is_late", "score")


@job
def price_move_model(
    spark: SparkSession,
    data_dir: str,
    score_from: str = "2025-07-01",
    ledger_location: str | None = None,
) -> DataFrame:
    """Train on past trades to predict which new ones will be followed by a sharp favourable price move."""
    return predict_price_moves(
        ledger_from(spark, data_dir, ledger_location),
        read_usable_closes(spark, data_dir),
        score_from,
    )


@job
def late_filing_model(
    spark: SparkSession,
    data_dir: str,
    score_from: str = "2025-07-01",
    ledger_location: str | None = None,
) -> DataFrame:
    """Predict which filings will miss the two-day deadline, from the owner's history, role and trades."""
    return predict_late_filings(
        ledger_from(spark, data_dir, ledger_location), score_from
    )
