"""Extract quarterly archive links from listing pages and determine which archives still need fetching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingworks.catalog import job
from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.functions.links import extract_first_link
from filingworks.sources.archives import ARCHIVE_SUFFIX
from filingworks.sources.tables import RawTables
from filingworks.sources.unzip import STATUS_VALID, inspect_archives


def _with_link(pages: DataFrame, after_tag: str = "td") -> DataFrame:
    links = pages.withColumn("href", extract_first_link("html", after_tag)).drop("html")
    return with_sql_columns(links, file_name="substring_index(href, '/', -1)")


def extract_latest_links(
    pages: DataFrame, site_root: str, after_tag: str = "td"
) -> DataFrame:
    """Replace ``html`` with the ``href``, ``file_name`` and ``archive_url`` of the first link in a table cell.

    Pages list the newest archive first. All three columns are null for a page without such a link.
    """
    return _with_link(pages, after_tag).withColumn(
        "archive_url", F.concat(F.lit(f"{site_root}/"), "href")
    )


def filter_archive_announcements(pages: DataFrame) -> DataFrame:
    """Keep pages whose first link is a quarterly archive, and add its ``file_name``."""
    # A plain filter would be pushed below the link extraction, evaluating it twice for every page.
    archive_name_sql = (
        f"explode(filter(array(file_name), name -> endswith(name, '{ARCHIVE_SUFFIX}')))"
    )
    return with_sql_columns(_with_link(pages), file_name=archive_name_sql)


def get_latest_archive_name(pages: DataFrame) -> str | None:
    """Return the archive name from the most recently fetched page that announces one."""
    return (
        filter_archive_announcements(pages)
        .selectExpr("max_by(file_name, struct(fetched_at, page_id))")
        .first()[0]
    )


def build_fetch_plan(pages: DataFrame, archives: DataFrame) -> DataFrame:
    """Determine the ``next_step`` for each announced or downloaded archive name.

    The step is ``fetch`` if the archive is missing, ``refetch`` if any copy is invalid, and ``skip`` otherwise.
    """
    announced = filter_archive_announcements(pages).select("file_name", "fetched_at")
    downloaded = inspect_archives(archives).select("file_name", "status")
    archive_stats = (
        announced.unionByName(downloaded, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            *aliased_columns(
                n_pages="count_if(status IS NULL)",
                first_announced="min(fetched_at)",
                n_sound=f"count_if(status = '{STATUS_VALID}')",
                n_unsound=f"count_if(status <> '{STATUS_VALID}')",
            )
        )
    )
    return with_sql_columns(
        archive_stats,
        next_step="CASE WHEN n_unsound > 0 THEN 'refetch' WHEN n_sound > 0 THEN 'skip' ELSE 'fetch' END",
    )


@job
def archive_links(
    spark: SparkSession, data_dir: str, site_root: str = "https://filings.example"
) -> DataFrame:
    """Extract the link to the latest archive from every fetched listing page."""
    links = extract_latest_links(RawTables(spark, data_dir).pages, site_root)
    return links.select("page_id", "href", "archive_url", "file_name")


@job
def archives_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare announced and downloaded archives, so that only missing or invalid ones are fetched."""
    tables = RawTables(spark, data_dir)
    return build_fetch_plan(tables.pages, tables.archives)
