"""Imputation of missing transaction codes and prices."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingworks.catalog import job
from filingworks.functions.expressions import (
    with_sql_columns,
    is_blank,
    aliased_columns,
    non_blank,
    evaluate_once,
)
from filingworks.functions.fields import as_date
from filingworks.operators.keyed import skew_join, salted_lookup, collect_used_salts
from filingworks.plans.cleaning import IS_OPEN_MARKET, with_amounts
from filingworks.plans.filings import join_latest_submission
from filingworks.schemas import FILING_KEY
from filingworks.scratch import materialize_with_metrics
from filingworks.sources.tables import RawTables

# Grants and gifts often have no price, option strikes are round amounts below the filing's sale prices,
# tax withholding produces irregular share counts, and market trades have sub-cent prices.
_CODE_FEATURES = (
    "trans_acquired_disp_cd = 'A'",
    "trans_acquired_disp_cd = 'D'",
    "price > 0",
    is_blank("trans_pricepershare"),
    "price",
    "price = rint(price)",
    "price = rint(price * 100) / 100",
    "shares",
    "shares = rint(shares)",
    "shares % 100 = 0",
    "trans_form_type = '5'",
    "src_pos = first_pos",
    "n_acquired",
    "n_disposed",
    "IF(price > 0, price / highest_price, 0)",
)


def predict_codes(transactions_df: DataFrame, score_from: str) -> DataFrame:
    """Return a ``predicted_code`` for each transaction from quarter ``score_from`` on, training on earlier quarters.

    The decision tree uses the transaction's direction and amounts plus filing-level aggregates. Transaction
    codes are never used as features. The prediction is null only if no earlier row has a code from A to Z.
    """
    amounts_df = with_amounts(transactions_df)
    filing_stats_df = amounts_df.groupBy(
        *aliased_columns(filing_hash="xxhash64(accession_number)"), *FILING_KEY
    ).agg(
        collect_used_salts("src_pos"),
        *aliased_columns(
            first_pos="min(src_pos)",
            n_acquired="count_if(trans_acquired_disp_cd = 'A')",
            n_disposed="count_if(trans_acquired_disp_cd = 'D')",
            highest_price="max(price)",
        ),
    )
    flagged_df = amounts_df.withColumn("is_scored", F.col("src_quarter") >= score_from)
    enriched_df = salted_lookup(flagged_df, filing_stats_df, FILING_KEY, "src_pos")
    materialized_df, label_metrics = materialize_with_metrics(
        enriched_df.selectExpr(
            "src_pos",
            "trans_code",
            "is_scored",
            r"IF(NOT is_scored AND trans_code RLIKE r'^[A-Z]\z', ascii(trans_code) - ascii('A'), NULL) AS label",
            f"array({', '.join(f'coalesce(double({feature}), 0)' for feature in _CODE_FEATURES)}) AS features",
        ).where("is_scored OR label IS NOT NULL"),
        n="count(label)",
    )
    features_df = materialized_df.withColumn("features", array_to_vector("features"))
    if not label_metrics["n"]:
        return features_df.selectExpr(
            "src_pos", "trans_code", "string(NULL) AS predicted_code"
        )
    model = DecisionTreeClassifier(maxDepth=9, minInstancesPerNode=10, seed=0).fit(
        features_df.where("NOT is_scored")
    )
    predictions_df = model.transform(features_df.where("is_scored"))
    return predictions_df.selectExpr(
        "src_pos", "trans_code", "char(int(prediction) + ascii('A')) AS predicted_code"
    )


def estimate_prices(transactions_df: DataFrame) -> DataFrame:
    """Return the rows with a null ``known_price``, adding an ``estimated_price`` by ``issuercik`` and ``trans_date``.

    The estimate is the issuer's median known price on that day. Days without a known price are linearly
    interpolated between the nearest priced days, backfilled before the first and forward-filled after
    the last. Issuers with no known price fall back to the global median.
    """
    materialized_df, metrics = materialize_with_metrics(
        transactions_df, median="percentile_approx(known_price, 0.5)"
    )
    day_key = ["issuercik", "trans_date"]
    # The two percentiles select the middle pair for an even number of prices, and the same price for an odd number.
    daily_df = materialized_df.groupBy(*day_key).agg(
        *aliased_columns(
            middle="percentile_approx(known_price, array(0.49999, 0.50001), 1000)"
        )
    )
    point_expr = (
        "struct(trans_date AS day, middle[0] + (middle[1] - middle[0]) / 2 AS price)"
    )
    medians_df = with_sql_columns(
        daily_df, point=f"IF(middle IS NULL, NULL, {point_expr})"
    )
    neighbours_df = with_sql_columns(
        medians_df,
        before="last(point, true) OVER (PARTITION BY issuercik ORDER BY trans_date)",
        after="last(point, true) OVER (PARTITION BY issuercik ORDER BY trans_date DESC)",
    )
    fraction_expr = (
        "try_divide(datediff(trans_date, before.day), datediff(after.day, before.day))"
    )
    interpolated_price = F.expr(
        f"coalesce(before.price + (after.price - before.price) * {fraction_expr}, before.price, after.price)"
    )
    estimates_df = neighbours_df.select(
        *day_key,
        F.coalesce(interpolated_price, F.lit(metrics["median"])).alias(
            "estimated_price"
        ),
    )
    return skew_join(
        materialized_df.where("known_price IS NULL"), estimates_df, day_key
    )


@job
def trans_code_model(
    spark: SparkSession, data_dir: str, score_from: str = "2025q3"
) -> DataFrame:
    """Predict transaction codes from the other fields, to impute blank codes and flag suspect ones."""
    return predict_codes(RawTables(spark, data_dir).transactions, score_from)


@job
def missing_price_model(
    spark: SparkSession, data_dir: str, held_out_ending: str = "0"
) -> DataFrame:
    """Impute missing purchase and sale prices using only filing data.

    Priced transactions whose accession number ends with ``held_out_ending`` form a holdout set. They
    are estimated too, so the accuracy of every run can be measured against ``filed_price``.
    """
    tables = RawTables(spark, data_dir)
    open_market_df = with_amounts(tables.transactions.where(IS_OPEN_MARKET))
    dated_df = with_sql_columns(
        open_market_df, trans_date=evaluate_once(as_date("trans_date"))
    ).where(
        f"trans_date IS NOT NULL AND (price > 0 OR {is_blank('trans_pricepershare')})"
    )
    transactions_df = (
        join_latest_submission(dated_df, tables.submissions)
        .where(non_blank("issuercik"))
        .select(
            "src_pos",
            "issuercik",
            "trans_date",
            F.col("price").alias("filed_price"),
            F.when(
                ~F.col("accession_number").endswith(held_out_ending), F.col("price")
            ).alias("known_price"),
        )
    )
    return estimate_prices(transactions_df).select(
        "src_pos", "filed_price", "estimated_price"
    )
