"""Incrementally maintained filing tables that handle out-of-order and arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filingworks.analytics.holdings import (
    ACCOUNT_KEY,
    HAS_ISSUER_AND_OWNER,
    get_reported_holdings,
)
from filingworks.catalog import job
from filingworks.functions.days import week_start
from filingworks.functions.expressions import aliased_columns, non_blank
from filingworks.functions.fields import is_amendment, with_typed_fields
from filingworks.operators.keyed import first_per_key, skew_join, top_k_per_key
from filingworks.plans.cleaning import valued_trades
from filingworks.plans.filings import build_filing_details
from filingworks.schemas import FILING_KEY, typed_schema
from filingworks.scratch import materialize, new_scratch_path
from filingworks.sources.stored import StoredTable
from filingworks.sources.tables import FilingLines, RawTables
from filingworks.streaming.dedup import deduplicate_stream
from filingworks.streaming.replay import ReplayFeed, replay_job
from filingworks.streaming.runner import StreamJob

_LINE_KEY = ("src_pos", *FILING_KEY)
_AMOUNT_COLUMNS = ("trans_shares", "trans_pricepershare")
_SECURITY_COLUMNS = ("security_title", "direct_indirect_ownership")
_LEADERBOARD_SCHEMA = "src_quarter STRING, board_pos INT, accession_number STRING, src_pos BIGINT, transdollars DOUBLE"


def report_upsert_job(lines: FilingLines, table_location: str) -> StreamJob:
    """Upsert each filing's largest trade, issuer and owner from three input streams.

    The streams are unioned and aggregated instead of joined, so the state holds one small row
    per filing rather than every line, and each batch writes only the affected filings.
    """
    trades = valued_trades(lines.transactions).selectExpr(
        *FILING_KEY, "struct(-transdollars AS negated, src_pos) AS trade"
    )
    issuers = lines.submissions.selectExpr(
        *FILING_KEY, "struct(src_pos, issuercik, issuername) AS issuer"
    )
    owners = lines.owners.selectExpr(
        *FILING_KEY, "struct(src_pos, rptownercik, rptownername) AS owner"
    )
    unioned = trades.unionByName(issuers, allowMissingColumns=True).unionByName(
        owners, allowMissingColumns=True
    )
    filings = (
        unioned.groupBy(
            *aliased_columns(filing_hash="xxhash64(accession_number)"), *FILING_KEY
        )
        .agg(
            *aliased_columns(
                n_trades="count(trade)",
                trade="min(trade)",
                issuer="max(issuer)",
                owner="max(owner)",
            )
        )
        .where("n_trades > 0")
        .selectExpr(
            *FILING_KEY,
            "n_trades",
            "trade.src_pos",
            "-trade.negated AS transdollars",
            "issuer.issuercik",
            "issuer.issuername",
            "owner.rptownercik",
            "owner.rptownername",
            "issuer IS NOT NULL AND owner IS NOT NULL AS is_complete",
        )
    )
    table = StoredTable(
        filings.sparkSession, table_location, filings.schema, FILING_KEY
    )
    return StreamJob(filings, table, table.upsert)


def leaderboard_job(
    transactions: DataFrame, table_location: str, k: int = 10
) -> StreamJob:
    """Maintain the top ``k`` filings per quarter, ranked by their largest trade.

    A filing's maximum trade value never decreases, so the stored leaderboard is the only state needed.
    """
    schema = StructType.fromDDL(_LEADERBOARD_SCHEMA)
    table = StoredTable(
        transactions.sparkSession, table_location, schema, ["src_quarter", "board_pos"]
    )

    def update_leaderboard(trades: DataFrame) -> None:
        candidates = table.read().drop("board_pos").unionByName(trades)
        filings = first_per_key(
            candidates, FILING_KEY, ["transdollars DESC", "src_pos"]
        )
        table.replace(
            top_k_per_key(
                filings,
                ["src_quarter"],
                ["transdollars DESC", "accession_number"],
                k,
                "board_pos",
            )
        )

    return StreamJob(
        valued_trades(transactions).select(*_LINE_KEY, "transdollars"),
        table,
        update_leaderboard,
    )


def filing_counts_job(
    submissions: DataFrame, table_location: str, window_weeks: int = 4
) -> StreamJob:
    """Maintain exact filing and amendment counts per issuer in windows of ``window_weeks`` starting every Monday."""
    valid_submissions = with_typed_fields(submissions).where(
        f"{non_blank('issuercik')} AND filing_date IS NOT NULL"
    )
    windowed_submissions = valid_submissions.selectExpr(
        "*", f"explode(sequence(0, {window_weeks - 1:d})) AS weeks_back"
    )
    filing_events = windowed_submissions.selectExpr(
        "issuercik",
        f"date_sub({week_start('filing_date')}, 7 * weeks_back) AS period_start",
        "accession_number",
        f"explode(IF({is_amendment('document_type')}, array(false, true), array(false))) AS as_amendment",
    )
    group_key = ["issuercik", "period_start"]
    counts = (
        deduplicate_stream(filing_events)
        .groupBy(*group_key)
        .agg(
            *aliased_columns(
                n_filings="count_if(NOT as_amendment)",
                n_amendments="count_if(as_amendment)",
            )
        )
    )
    table = StoredTable(
        counts.sparkSession, table_location, counts.schema, group_key, is_narrow=True
    )
    return StreamJob(counts, table, table.upsert)


def latest_holdings_job(
    transactions: DataFrame, filings: DataFrame, table_location: str
) -> StreamJob:
    """Maintain the latest holding per account, looking up the issuer and owner in the static ``filings``."""
    schema = typed_schema([*ACCOUNT_KEY, "src_pos", "trans_date"]).add(
        "shares_held", "double"
    )
    table = StoredTable(transactions.sparkSession, table_location, schema, ACCOUNT_KEY)
    filing_parties = materialize(
        filings.where(HAS_ISSUER_AND_OWNER).select(
            *FILING_KEY, "issuercik", "rptownercik"
        )
    )
    holdings = get_reported_holdings(transactions).selectExpr(
        *_LINE_KEY,
        *_SECURITY_COLUMNS,
        "trans_date",
        "shrs_ownd_folwng_trans AS shares_held",
    )

    def upsert_holdings(holdings_batch: DataFrame) -> None:
        latest_first = ["trans_date DESC", "src_pos DESC"]
        latest_per_filing = first_per_key(
            holdings_batch, [*FILING_KEY, *_SECURITY_COLUMNS], latest_first
        )
        table.upsert_if_ahead(
            skew_join(latest_per_filing, filing_parties, FILING_KEY), latest_first
        )

    return StreamJob(holdings, table, upsert_holdings)


@job
def stream_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay trade, submission and owner lines as three streams and upsert the results into the report."""
    tables = RawTables(spark, data_dir)
    feeds = (
        ReplayFeed.of(tables.transactions, [*_LINE_KEY, *_AMOUNT_COLUMNS]),
        ReplayFeed.of(tables.submissions, [*_LINE_KEY, "issuercik", "issuername"]),
        ReplayFeed.of(tables.owners, [*_LINE_KEY, "rptownercik", "rptownername"]),
    )
    lines = FilingLines(*(feed.stream for feed in feeds))
    return replay_job(
        report_upsert_job(lines, new_scratch_path(spark, "live-report")), *feeds
    )


@job
def stream_top_filings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Replay transaction lines into a live leaderboard of each quarter's largest filings."""
    feed = ReplayFeed.of(
        RawTables(spark, data_dir).transactions, [*_LINE_KEY, *_AMOUNT_COLUMNS]
    )
    return replay_job(
        leaderboard_job(feed.stream, new_scratch_path(spark, "leaderboard"), k), feed
    )


@job
def stream_issuer_filing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay submissions to track bursts of filings per issuer in four-week sliding windows."""
    feed = ReplayFeed.of(
        RawTables(spark, data_dir).submissions,
        [*_LINE_KEY, "issuercik", "filing_date", "document_type"],
    )
    return replay_job(
        filing_counts_job(feed.stream, new_scratch_path(spark, "filing-counts")), feed
    )


@job
def stream_latest_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay transaction lines to maintain each owner's latest holding per issuer and security."""
    tables = RawTables(spark, data_dir)
    columns = [*_LINE_KEY, *_SECURITY_COLUMNS, "trans_date", "shrs_ownd_folwng_trans"]
    feed = ReplayFeed.of(tables.transactions, columns)
    return replay_job(
        latest_holdings_job(
            feed.stream,
            build_filing_details(tables.lines),
            new_scratch_path(spark, "holdings"),
        ),
        feed,
    )
