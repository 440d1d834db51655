"""Data quality checks for wrong or missing trade prices: revised closes and malformed ticker symbols."""

from pyspark.sql import DataFrame, SparkSession

from filingworks.analytics.prices import IS_USABLE_CLOSE
from filingworks.catalog import job
from filingworks.functions.expressions import (
    with_sql_columns,
    aliased_columns,
    non_blank,
)
from filingworks.operators.keyed import first_per_key, skew_join
from filingworks.plans.filings import get_latest_submissions
from filingworks.scratch import materialize
from filingworks.sources.tables import RawTables


def find_revised_closes(raw_prices: DataFrame) -> DataFrame:
    """Return symbols and dates whose latest usable close differs from the first download, which the price table keeps."""
    daily_closes = raw_prices.groupBy("symbol", "price_date").agg(
        *aliased_columns(
            n_downloads="count(*)",
            stored_close="min_by(close_price, src_pos)",
            latest_close=f"max_by(close_price, src_pos) FILTER (WHERE {IS_USABLE_CLOSE})",
        )
    )
    return daily_closes.where(
        "latest_close IS NOT NULL AND latest_close IS DISTINCT FROM stored_close"
    )


def suggest_symbols(submissions: DataFrame, prices: DataFrame) -> DataFrame:
    """Suggest a priced symbol for each issuer and filed symbol without prices, with the match rule in ``evidence``.

    Prefers the normalized filed symbol (upper-cased, and split if it is a list). Falls back to
    the priced symbol under which the same issuer filed most recently.
    """
    priced_symbols = (
        prices.where(non_blank("symbol"))
        .selectExpr("symbol", "true AS is_priced")
        .distinct()
    )
    filed_symbols = (
        get_latest_submissions(submissions)
        .where(non_blank("issuercik"))
        .groupBy(
            "issuercik", *aliased_columns(symbol="coalesce(issuertradingsymbol, '')")
        )
        .agg(*aliased_columns(n_filings="count(*)", last_filed="max(filing_date)"))
    )
    symbol_coverage = materialize(
        skew_join(filed_symbols, priced_symbols, ["symbol"], "left")
    )
    unpriced_symbols = symbol_coverage.where("is_priced IS NULL").selectExpr(
        "issuercik", "symbol AS filed_symbol", "n_filings"
    )

    tokens = unpriced_symbols.selectExpr(
        "*", "posexplode(split(upper(filed_symbol), '[ ,;]+')) AS (place, symbol)"
    )
    normalized_matches = (
        skew_join(tokens, priced_symbols, ["symbol"], "left_semi")
        .groupBy("issuercik", "filed_symbol")
        .agg(*aliased_columns(tidied="min_by(symbol, place)"))
    )
    fallback_symbols = first_per_key(
        symbol_coverage.where("is_priced"), ["issuercik"], ["last_filed DESC", "symbol"]
    )
    candidates = skew_join(
        unpriced_symbols.join(
            normalized_matches, ["issuercik", "filed_symbol"], "left"
        ),
        fallback_symbols.selectExpr("issuercik", "symbol AS usual"),
        ["issuercik"],
        "left",
    )
    suggestions = with_sql_columns(
        candidates,
        symbol="coalesce(tidied, usual)",
        evidence="IF(tidied IS NULL, 'same_issuer', 'tidied_text')",
    )
    return suggestions.where("symbol IS NOT NULL").drop("tidied", "usual")


@job
def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List closes that later downloads corrected or backfilled, which the insert-only price table ignores."""
    return find_revised_closes(RawTables(spark, data_dir).prices)


@job
def symbol_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest priced symbols for blank, padded, lower-case or outdated ones, before buying more price history."""
    tables = RawTables(spark, data_dir)
    return suggest_symbols(tables.submissions, tables.prices)
