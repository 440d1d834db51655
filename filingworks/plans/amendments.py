"""A table of current trades in which an amendment supersedes the filings it corrects.

An amendment does not reference the filing it corrects. Filings are assumed to describe the same
report if they match on issuer, owner, period and form type.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from filingworks.catalog import job
from filingworks.functions.expressions import (
    with_sql_columns,
    aliased_columns,
    non_blank,
)
from filingworks.functions.fields import is_amendment
from filingworks.operators.keyed import skew_join
from filingworks.plans.ledger import ledger_from
from filingworks.schemas import typed_schema
from filingworks.scratch import materialize, new_scratch_path
from filingworks.sources.stored import StoredTable

_TRADE_COLUMNS = ("src_pos", "accession_number", "document_type", "transdollars")
_FILING_COLUMNS = ("accession_number", "report_key", "document_type", "filing_date")

_BASE_FORM_TYPE = f"IF({is_amendment('document_type')}, left(document_type, length(document_type) - 2), document_type)"
_REPORT_KEY = f"""
    to_json(IF({non_blank("issuercik", "rptownercik", _BASE_FORM_TYPE)} AND period_of_report IS NOT NULL,
               array(issuercik, rptownercik, string(period_of_report), {_BASE_FORM_TYPE}),
               array(accession_number)))"""

# The ledger columns that a merge reads.
MERGE_COLUMNS = (
    *_TRADE_COLUMNS,
    "filing_date",
    "period_of_report",
    "issuercik",
    "rptownercik",
)


def _with_replaced_count(filings: DataFrame) -> DataFrame:
    """Add ``n_replaced``: how many filings of the same report a filing supersedes, or null if it is superseded."""
    reports = filings.groupBy("report_key").agg(
        *aliased_columns(
            n_filings="count(*)",
            latest=f"max(struct(filing_date, accession_number)) FILTER (WHERE {is_amendment('document_type')})",
        )
    )
    joined = skew_join(
        filings, reports.where("latest IS NOT NULL"), ["report_key"], "left"
    )
    n_replaced_expr = "CASE WHEN latest IS NULL THEN 0 WHEN latest.accession_number = accession_number THEN n_filings - 1 END"
    return with_sql_columns(joined, n_replaced=n_replaced_expr).drop(
        "n_filings", "latest"
    )


def drop_superseded_filings(filings: DataFrame) -> DataFrame:
    """Drop filings superseded by an amendment in the same input. Expects one row per ledger filing."""
    return (
        _with_replaced_count(with_sql_columns(filings, report_key=_REPORT_KEY))
        .where("n_replaced IS NOT NULL")
        .select(*filings.columns)
    )


@dataclass(frozen=True)
class CurrentTrades:
    """The ``trades`` of current filings, and a registry of all merged ``filings`` with their superseded status."""

    trades: StoredTable
    filings: StoredTable

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        """Open the trades and filings tables under ``location``."""
        return cls(
            StoredTable(
                spark,
                f"{location}/trades",
                typed_schema([*_TRADE_COLUMNS, "n_replaced"]),
                ["src_pos"],
            ),
            StoredTable(
                spark,
                f"{location}/filings",
                typed_schema([*_FILING_COLUMNS, "n_replaced"]),
                ["accession_number"],
            ),
        )

    def merge(self, ledger: DataFrame) -> None:
        """Merge the ledger rows of complete filings, which may arrive in any order.

        Only reports with a new filing are re-evaluated, and only changed rows are upserted.
        The filings table is written last, so an interrupted merge can be completed by retrying it.
        The same applies to a merge that conflicts with a concurrent one and raises ``Overtaken``.
        """
        trades = self.trades.snapshot()
        filings = self.filings.snapshot()
        new_filings = materialize(
            filings.absent(
                with_sql_columns(ledger, report_key=_REPORT_KEY)
                .select(*_FILING_COLUMNS)
                .distinct()
            )
        )
        stored_filings = filings.read(near=new_filings, by=["report_key"])
        related_filings = skew_join(
            stored_filings,
            new_filings.select("report_key").distinct(),
            ["report_key"],
            "left_semi",
        )
        existing_filings = related_filings.selectExpr(
            *_FILING_COLUMNS, "false AS is_new", "n_replaced AS n_before"
        )
        affected_filings = with_sql_columns(new_filings, is_new="true").unionByName(
            existing_filings, allowMissingColumns=True
        )
        changed_filings = materialize(
            _with_replaced_count(affected_filings).where(
                "is_new OR n_replaced IS DISTINCT FROM n_before"
            )
        )

        def join_filing_status(df: DataFrame, statuses: DataFrame) -> DataFrame:
            return skew_join(
                df.select(*_TRADE_COLUMNS),
                statuses.select("accession_number", "n_replaced"),
                ["accession_number"],
            )

        new_trades = join_filing_status(
            ledger, changed_filings.where("is_new AND n_replaced IS NOT NULL")
        )
        revised_filings = changed_filings.where("NOT is_new OR n_replaced IS NULL")
        revised_trades = join_filing_status(
            trades.read(near=revised_filings, by=["accession_number"]), revised_filings
        )
        trades.upsert(
            new_trades.unionByName(revised_trades), delete_where="n_replaced IS NULL"
        )
        filings.upsert(changed_filings)


@job
def amendment_merge(
    spark: SparkSession,
    data_dir: str,
    merge_from: str = "2025q1",
    location: str | None = None,
    ledger_location: str | None = None,
) -> DataFrame:
    """Store the earlier quarters' trades, then merge the later ones so that amendments replace what they correct."""
    ledger = materialize(
        ledger_from(spark, data_dir, ledger_location).select(
            "src_quarter", *MERGE_COLUMNS
        )
    )
    current = CurrentTrades.at(
        spark, location or new_scratch_path(spark, "current-trades")
    )
    current.merge(ledger.where(ledger.src_quarter < merge_from))
    current.merge(ledger.where(ledger.src_quarter >= merge_from))
    return current.trades.read()
