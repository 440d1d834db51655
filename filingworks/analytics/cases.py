"""Ranked review cases: the issuer-owner pairs flagged by the screens, with their filings as evidence.

The ledger is built once and shared by all four screens. A case does not indicate whether a trade was lawful.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingworks.analytics.compliance import compute_filing_delays
from filingworks.analytics.gains import find_short_swings
from filingworks.analytics.patterns import find_outlier_filings
from filingworks.analytics.prices import (
    TRADE_DAY_KEY,
    build_price_history,
    filter_usable_closes,
)
from filingworks.analytics.screens import PriceMoveScreen
from filingworks.catalog import job
from filingworks.functions.expressions import (
    with_sql_columns,
    aliased_columns,
    non_blank,
)
from filingworks.operators.keyed import skew_join
from filingworks.operators.ordered import with_row_number
from filingworks.plans.amendments import drop_superseded_filings
from filingworks.plans.ledger import ledger_from, filter_open_market_trades
from filingworks.scratch import materialize, new_scratch_path
from filingworks.sources.csv_files import fail_if_exists, write_csv
from filingworks.sources.stored import StoredTable
from filingworks.sources.tables import RawTables

SCREENS = ("price_move", "short_swing", "late", "large")

_PARTY_COLUMNS = ("issuercik", "rptownercik")
_FILING_COLUMNS = (
    "accession_number",
    *_PARTY_COLUMNS,
    "document_type",
    "filing_date",
    "period_of_report",
)
_TRADE_COLUMNS = (
    "src_pos",
    *TRADE_DAY_KEY,
    "trans_code",
    "trans_timeliness",
    "trans_shares",
    "trans_pricepershare",
    "trans_acquired_disp_cd",
    "transdollars",
)
_EVIDENCE_SCHEMA = """
    case_no BIGINT, issuercik STRING, rptownercik STRING, accession_number STRING, screen STRING,
    finding DOUBLE, filing_date DATE, largest_dollars DOUBLE"""


def compute_screen_findings(
    ledger: DataFrame,
    filings: DataFrame,
    closes: DataFrame,
    price_screen: PriceMoveScreen,
) -> DataFrame:
    """Return one row per filing and screen that flags it. ``filings`` holds each filing's largest ``transdollars``.

    Depending on the screen, ``finding`` is the number of flagged trades, the number of short-swing sales,
    the filing delay in weekdays, or the filing's size as a multiple of the owner's recent median.
    """
    short_swings = ledger.join(
        find_short_swings(filter_open_market_trades(ledger)), "src_pos", "left_semi"
    )
    outliers = find_outlier_filings(filings)
    findings = {
        "price_move": price_screen.apply(ledger, closes, "inner")
        .where("flagged")
        .groupBy("accession_number")
        .count(),
        "short_swing": short_swings.groupBy("accession_number").count(),
        "late": compute_filing_delays(ledger)
        .where("is_late")
        .select("accession_number", "weekdays_taken"),
        "large": outliers.selectExpr(
            "accession_number", "try_divide(largest_dollars, median_dollars)"
        ),
    }
    labelled = (
        with_sql_columns(
            findings[name].toDF("accession_number", "finding"), screen=f"'{name}'"
        )
        for name in SCREENS
    )
    return reduce(DataFrame.union, labelled)


def screen_filings(
    ledger: DataFrame,
    closes: DataFrame,
    price_screen: PriceMoveScreen = PriceMoveScreen(),
) -> DataFrame:
    """Return the non-superseded filings that have a known issuer and owner, with their ``findings`` keyed by screen.

    The screens run on the full ledger, so a filing superseded by an amendment still counts as history for other filings.
    """
    ledger = materialize(ledger.select(*_FILING_COLUMNS, *_TRADE_COLUMNS))
    filings = materialize(
        ledger.groupBy(*_FILING_COLUMNS).agg(
            *aliased_columns(transdollars="max(transdollars)")
        )
    )
    findings_agg = aliased_columns(
        findings="map_from_entries(collect_list((screen, finding)))"
    )
    findings = (
        compute_screen_findings(ledger, filings, closes, price_screen)
        .groupBy("accession_number")
        .agg(*findings_agg)
    )
    eligible = (
        drop_superseded_filings(filings)
        .where(non_blank(*_PARTY_COLUMNS))
        .withColumnRenamed("transdollars", "largest_dollars")
    )
    return eligible.join(findings, "accession_number", "left")


def rank_cases(filings: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`screen_filings` into one case per flagged issuer-owner pair.

    Cases are ranked by the number of screens triggered, then by the largest flagged filing, both descending.
    """
    count_aggs = {
        f"n_{name}": f"count_if(map_contains_key(findings, '{name}'))"
        for name in SCREENS
    }
    lead_agg = "min(struct(-largest_dollars AS negated, accession_number)) FILTER (WHERE findings IS NOT NULL)"
    pairs = filings.groupBy(*_PARTY_COLUMNS).agg(
        *aliased_columns(
            n_filings="count(*)", n_hit="count(findings)", **count_aggs, lead=lead_agg
        )
    )
    cases = pairs.where("n_hit > 0").selectExpr(
        "* EXCEPT (lead)",
        "-lead.negated AS largest_dollars",
        "lead.accession_number AS lead_accession",
    )
    n_screens = F.expr(
        " + ".join(f"int({count_column} > 0)" for count_column in count_aggs)
    )
    return with_row_number(
        cases, [n_screens.desc(), F.desc("largest_dollars"), *_PARTY_COLUMNS], "case_no"
    )


@dataclass(frozen=True)
class ReviewResult:
    """The ranked ``cases`` and the stored ``evidence`` table, with one row per case, filing and triggered screen."""

    cases: DataFrame
    evidence: StoredTable


def run_review(
    ledger: DataFrame,
    prices: DataFrame,
    location: str,
    threshold_pct: int = 10,
    interval_days: int = 7,
) -> ReviewResult:
    """Screen a ledger against downloaded ``prices``, and write the ``evidence`` table and the ``cases`` CSV.

    Both are written under ``location``. The CSV is written last and never overwritten, so a run that
    fails before that step can be retried, and a completed review is never modified.
    """
    spark = ledger.sparkSession
    price_screen = PriceMoveScreen(threshold_pct, interval_days)
    fail_if_exists(spark, f"{location}/cases")
    filings = materialize(
        screen_filings(
            ledger, filter_usable_closes(build_price_history(prices)), price_screen
        )
    )
    cases = rank_cases(filings)

    evidence_key = ["case_no", "accession_number", "screen"]
    evidence = StoredTable(
        spark,
        f"{location}/evidence",
        StructType.fromDDL(_EVIDENCE_SCHEMA),
        evidence_key,
        sort_by=evidence_key,
    )
    findings = filings.selectExpr("*", "explode(findings) AS (screen, finding)")
    evidence.replace(
        skew_join(findings, cases.select("case_no", *_PARTY_COLUMNS), _PARTY_COLUMNS)
    )
    write_csv(cases, f"{location}/cases")
    return ReviewResult(cases, evidence)


@job
def review_cases(
    spark: SparkSession,
    data_dir: str,
    threshold_pct: int = 10,
    interval_days: int = 7,
    location: str | None = None,
    ledger_location: str | None = None,
) -> DataFrame:
    """Rank the issuer-owner pairs flagged by any of four screens for review, with their filings as evidence."""
    ledger = ledger_from(spark, data_dir, ledger_location)
    prices = RawTables(spark, data_dir).prices
    return run_review(
        ledger,
        prices,
        location or new_scratch_path(spark, "review"),
        threshold_pct,
        interval_days,
    ).cases
