"""Readers for the six raw Parquet tables that the jobs use as input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filingworks import schemas
from filingworks.sources.folders import exists
from filingworks.sources.stored import StoredTable

# Lookup tables that trades join to by filing. Transactions are not bucketed, as a very large filing would skew a bucket.
LOOKUP_TABLES = ("submissions", "reporting_owners")


@dataclass(frozen=True)
class FilingLines:
    """Raw transaction, submission and owner lines, with the metadata needed to join them.

    Lines join only within the same ``batch`` (a quarter or an archive) and are ordered within it by
    ``position``. A filing that appears in several batches is taken from the first, ordered by ``precedence``.
    If ``bucketed``, submissions and owners are co-bucketed by accession number.
    """

    transactions: DataFrame
    submissions: DataFrame
    owners: DataFrame
    batch: str = "src_quarter"
    position: str = "src_pos"
    precedence: tuple[str, ...] = ("src_quarter",)
    bucketed: bool = False

    @property
    def key(self) -> list[str]:
        """The join key shared by transactions, submissions and owners."""
        return [self.batch, "accession_number"]


def staged_table(
    spark: SparkSession, data_dir: str, name: str, n_buckets: int = 0
) -> StoredTable:
    """Return the staging table for a raw line table, keyed by source archive and line number."""
    lineage_columns = ["archive_id", "line_no"]
    schema = StructType(
        [*schemas.LINE_TABLE_SCHEMAS[name], *schemas.typed_schema(lineage_columns)]
    )
    bucket_options = (
        {"bucket_by": "accession_number", "n_buckets": n_buckets}
        if name in LOOKUP_TABLES
        else {}
    )
    return StoredTable(
        spark,
        f"{data_dir}/{name}.staged",
        schema,
        lineage_columns,
        partition_by=["src_quarter"],
        **bucket_options,
    )


@dataclass(frozen=True)
class RawTables:
    """The raw tables in ``data_dir``, read with explicit schemas.

    Each is read from the file or folder ``<name>.parquet``, or from ``<name>.staged`` if it was staged from archives.
    """

    spark: SparkSession
    data_dir: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if name in schemas.LINE_TABLE_SCHEMAS and exists(
            self.spark, f"{self.data_dir}/{name}.staged"
        ):
            return (
                staged_table(self.spark, self.data_dir, name)
                .read()
                .select(*schema.names)
            )
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")

    @property
    def transactions(self) -> DataFrame:
        """Reported non-derivative transaction lines, as unparsed strings."""
        return self._read("nonderiv_trans", schemas.TRANSACTIONS_SCHEMA)

    @property
    def submissions(self) -> DataFrame:
        """Submission lines, as unparsed strings. A filing may have several."""
        return self._read("submissions", schemas.SUBMISSIONS_SCHEMA)

    @property
    def owners(self) -> DataFrame:
        """One line per owner listed on a filing."""
        return self._read("reporting_owners", schemas.OWNERS_SCHEMA)

    @property
    def bucketed(self) -> bool:
        """Whether submissions and owners were staged as bucketed tables, so joins can avoid shuffling them."""
        staged_tables = (
            staged_table(self.spark, self.data_dir, name) for name in LOOKUP_TABLES
        )
        return all(
            exists(self.spark, table.location) and table.manifest.n_buckets
            for table in staged_tables
        )

    @property
    def lines(self) -> FilingLines:
        """Transactions, submissions and owners, configured to join within each quarter."""
        return FilingLines(
            self.transactions, self.submissions, self.owners, bucketed=self.bucketed
        )

    @property
    def prices(self) -> DataFrame:
        """Daily closing prices. Downloads overlap, so a symbol and date may have duplicates."""
        return self._read("ticker_prices", schemas.PRICES_SCHEMA)

    @property
    def archives(self) -> DataFrame:
        """Downloaded quarterly zip files."""
        return self._read("quarter_archives", schemas.ARCHIVES_SCHEMA)

    @property
    def pages(self) -> DataFrame:
        """Snapshots of the web pages that list the archives."""
        return self._read("listing_pages", schemas.PAGES_SCHEMA)
