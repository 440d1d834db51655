"""Owner and issuer dimensions: each owner's current record and each issuer's name history."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filingworks.catalog import job
from filingworks.functions.expressions import (
    with_sql_columns,
    aliased_columns,
    non_blank,
)
from filingworks.functions.fields import with_typed_fields
from filingworks.operators.keyed import first_per_key
from filingworks.schemas import FILING_KEY, typed_schema
from filingworks.scratch import new_scratch_path
from filingworks.sources.stored import StoredTable
from filingworks.sources.tables import RawTables

# Store each name and title with its source quarter and position, so an older line never overwrites it.
_SOURCED_TEXT_TYPE = "STRUCT<src_quarter: STRING, src_pos: BIGINT, text: STRING>"
_OWNER_SCHEMA = f"""
    rptownercik STRING, name {_SOURCED_TEXT_TYPE}, title {_SOURCED_TEXT_TYPE},
    first_quarter STRING, last_quarter STRING, n_filings BIGINT"""


def latest_text_sql(column: str) -> str:
    """Build a SQL aggregate for the latest non-blank value, as a struct of quarter, position and ``text``."""
    return f"max(struct(src_quarter, src_pos, {column} AS text)) FILTER (WHERE {non_blank(column)})"


@dataclass(frozen=True)
class OwnerDirectory:
    """A table with one record per owner, plus a table of owner-filing pairs that keeps filing counts exact."""

    records: StoredTable
    filings: StoredTable

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        """Return the directory backed by the two tables under ``location``."""
        owner_filing_key = ["rptownercik", "accession_number"]
        return cls(
            StoredTable(
                spark,
                f"{location}/records",
                StructType.fromDDL(_OWNER_SCHEMA),
                ["rptownercik"],
            ),
            StoredTable(
                spark,
                f"{location}/filings",
                typed_schema(owner_filing_key),
                owner_filing_key,
                index=(),
            ),
        )

    def upsert(self, owners: DataFrame) -> None:
        """Upsert owner lines into the directory. Loads are idempotent and order-independent."""
        lines = owners.where(non_blank("rptownercik"))
        self.filings.insert_absent(lines.select(*self.filings.key).distinct())
        self.records.update(lambda records: self._fold(lines, records))

    def _fold(self, lines: DataFrame, records: StoredTable) -> None:
        incoming = lines.groupBy("rptownercik").agg(
            *aliased_columns(
                name=latest_text_sql("rptownername"),
                title=latest_text_sql("rptowner_title"),
                first_quarter="min(src_quarter)",
                last_quarter="max(src_quarter)",
            )
        )
        filings = self.filings.read(near=lines, by=["rptownercik"])
        filing_counts = filings.groupBy("rptownercik").agg(
            *aliased_columns(n_filings="count(*)")
        )
        existing = records.read(near=lines).selectExpr(
            "rptownercik", "struct(*) AS stored"
        )
        merged = with_sql_columns(
            incoming.join(filing_counts, "rptownercik").join(
                existing, "rptownercik", "left"
            ),
            name="greatest(name, stored.name)",
            title="greatest(title, stored.title)",
            first_quarter="least(first_quarter, stored.first_quarter)",
            last_quarter="greatest(last_quarter, stored.last_quarter)",
        )
        records.upsert(
            merged.where(
                f"struct({', '.join(records.schema.names)}) IS DISTINCT FROM stored"
            )
        )

    def read(self) -> DataFrame:
        """Return each owner's latest name and title, first and last quarter, and distinct filing count."""
        return self.records.read().selectExpr(
            "rptownercik",
            "name.text AS rptownername",
            "title.text AS rptowner_title",
            "first_quarter",
            "last_quarter",
            "n_filings",
        )


def build_issuer_history(submissions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which an issuer used the same name and symbol.

    Names and symbols are trimmed and uppercased before comparison, and only the issuer's last line
    for each filing date is used. ``valid_to`` is exclusive, and null for the current version.
    """
    filings = with_typed_fields(
        first_per_key(submissions, FILING_KEY, ["src_pos DESC"])
    )
    valid_filings = filings.where(
        f"filing_date IS NOT NULL AND {non_blank('issuercik', 'trim(issuername)')}"
    )
    daily_latest = first_per_key(
        valid_filings, ["issuercik", "filing_date"], ["src_pos DESC"]
    ).selectExpr(
        "issuercik",
        "filing_date",
        "upper(trim(issuername)) AS issuername",
        "upper(trim(coalesce(issuertradingsymbol, ''))) AS issuertradingsymbol",
    )
    issuer_window = "OVER (PARTITION BY issuercik ORDER BY filing_date)"
    tracked_fields_sql = "struct(issuername, issuertradingsymbol)"
    version_starts = with_sql_columns(
        daily_latest,
        is_start=f"{tracked_fields_sql} IS DISTINCT FROM lag({tracked_fields_sql}) {issuer_window}",
    ).where("is_start")
    return version_starts.selectExpr(
        "issuercik",
        f"row_number() {issuer_window} AS version_no",
        "issuername",
        "issuertradingsymbol",
        "filing_date AS valid_from",
        f"lead(filing_date) {issuer_window} AS valid_to",
    )


@job
def issuer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each issuer's history of names and ticker symbols, with validity periods."""
    return build_issuer_history(RawTables(spark, data_dir).submissions)


@job
def owner_directory_upsert(
    spark: SparkSession,
    data_dir: str,
    late_quarters: Sequence[str] = ("2024q3", "2025q4"),
    location: str | None = None,
) -> DataFrame:
    """Build the directory of reporting owners, then upsert the late-arriving quarters."""
    owners = RawTables(spark, data_dir).owners
    is_late = owners.src_quarter.isin(*late_quarters)
    directory = OwnerDirectory.at(
        spark, location or new_scratch_path(spark, "owner-directory")
    )
    directory.upsert(owners.where(~is_late))
    directory.upsert(owners.where(is_late))
    return directory.read()
