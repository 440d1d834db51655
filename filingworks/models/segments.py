"""Owner segmentation by trading behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingworks.catalog import job
from filingworks.functions.expressions import (
    with_sql_columns,
    aliased_columns,
    non_blank,
)
from filingworks.plans.ledger import ledger_from
from filingworks.scratch import materialize_with_metrics

_CLUSTERING_FEATURES = ("ln(n_trades)", "mean_log_dollars", "buy_share", "sale_share")


def build_owner_profiles(ledger_df: DataFrame) -> DataFrame:
    """Aggregate each owner's trade count, mean log dollar value, and proportions of purchases and sales."""
    return (
        ledger_df.where(f"transdollars > 0 AND {non_blank('rptownercik')}")
        .groupBy("rptownercik")
        .agg(
            *aliased_columns(
                n_trades="count(*)",
                mean_log_dollars="avg(ln(transdollars))",
                buy_share="avg(double(trans_code <=> 'P'))",
                sale_share="avg(double(trans_code <=> 'S'))",
            )
        )
    )


def segment_owners(
    profiles_df: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add ``segment_no`` by running k-means on the profiles, with features standardized to mean 0 and variance 1."""
    moments_expr = ", ".join(
        f"struct(avg({feature}), stddev_pop({feature}))"
        for feature in _CLUSTERING_FEATURES
    )
    materialized_df, metrics = materialize_with_metrics(
        profiles_df, moments=f"array({moments_expr})"
    )
    scaled_features = [
        (F.expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(_CLUSTERING_FEATURES, metrics["moments"])
        if stddev is not None and stddev > 1e-12
    ]
    if not scaled_features:
        return with_sql_columns(materialized_df, segment_no="0")
    features_df = materialized_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=n_segments, predictionCol="segment_no", maxIter=100, tol=5e-3, seed=seed
    ).fit(features_df)
    return model.transform(features_df).drop("features")


@job
def owner_segments(
    spark: SparkSession,
    data_dir: str,
    n_segments: int = 5,
    ledger_location: str | None = None,
) -> DataFrame:
    """Cluster owners by trading behaviour for peer comparison."""
    return segment_owners(
        build_owner_profiles(ledger_from(spark, data_dir, ledger_location)), n_segments
    )
