"""Jobs that scan and audit archive contents without loading them."""

from pyspark.sql import DataFrame, SparkSession

from filingworks.catalog import job
from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.functions.fields import with_typed_fields
from filingworks.operators.keyed import skew_join
from filingworks.plans.archive_loads import archive_folder_from
from filingworks.plans.archive_rejects import rejects_table, short_lines
from filingworks.plans.cleaning import valued_trades
from filingworks.schemas import FOOTNOTE_MARKER, TRANSACTION_FIELDS
from filingworks.scratch import checkpoint, new_scratch_path
from filingworks.sources.archives import read_archive_folder
from filingworks.sources.members import MEMBER_FIELDS, member_lines, member_records
from filingworks.sources.tables import RawTables
from filingworks.sources.unzip import (
    MEMBERS,
    OWNER_MEMBER,
    SUBMISSION_MEMBER,
    TRANSACTION_MEMBER,
    inspect_archives,
    unpack_archives,
)

_LINE_KEY = ("archive_id", "src_quarter", "line_no")


def scan_lines(archives: DataFrame) -> DataFrame:
    """Return the numbered lines of all three members of each valid archive, split into fields."""
    return member_lines(unpack_archives(archives))


def scan_member(archives: DataFrame, member: str) -> DataFrame:
    """Read one member of each valid archive, with a string column per known field."""
    return member_records(unpack_archives(archives, [member]), member).selectExpr(
        *_LINE_KEY, *MEMBER_FIELDS[member]
    )


def validate_archives(archives: DataFrame) -> DataFrame:
    """Return each archive's status and size. For duplicates, ``copy_of`` is the lowest id with identical bytes."""
    inspected = inspect_archives(archives, with_digest=True)
    metadata = checkpoint(
        inspected.select("archive_id", "file_name", "status", "n_bytes", "digest")
    )
    originals = metadata.groupBy("digest").agg(
        *aliased_columns(original="min(archive_id)")
    )
    return skew_join(metadata, originals, ["digest"]).selectExpr(
        "archive_id",
        "file_name",
        "status",
        "n_bytes",
        "nullif(original, archive_id) AS copy_of",
    )


def summarize_column_layouts(archives: DataFrame) -> DataFrame:
    """Summarize each column per quarter and member: valid archive counts, position range, and footnote/date flags."""
    member_names = ", ".join(f"'{member}'" for member in MEMBERS)
    layouts = (
        inspect_archives(archives)
        .selectExpr(
            "src_quarter",
            f"inline(arrays_zip(array({member_names}), headers)) AS (member_name, header)",
        )
        .groupBy("src_quarter", "member_name", "header")
        .agg(*aliased_columns(n_archives="count(*)"))
    )
    # Position 0 is a null-named sentinel for the member itself, so it counts all the quarter's valid archives.
    column_positions = with_sql_columns(
        layouts, names="coalesce(split(header, char(9)), array())"
    ).selectExpr(
        "*", "posexplode(array_prepend(names, string(NULL))) AS (place, column_name)"
    )
    column_stats = column_positions.groupBy(
        "src_quarter", "member_name", "column_name"
    ).agg(
        *aliased_columns(
            n_with="sum(n_archives) FILTER (WHERE place IN (0, array_position(names, column_name)))",
            min_place="min(place)",
            max_place="max(place)",
        )
    )
    is_footnote = f"contains(column_name, '{FOOTNOTE_MARKER.upper()}')"
    summary = column_stats.selectExpr(
        "src_quarter",
        "member_name",
        "column_name",
        "n_with",
        "max(n_with) OVER (PARTITION BY src_quarter, member_name) - n_with AS n_without",
        "min_place",
        "max_place",
        f"{is_footnote} AS is_footnote",
        f"(contains(column_name, 'DATE') OR column_name = 'PERIOD_OF_REPORT') AND NOT {is_footnote} AS is_date",
    )
    return summary.where("column_name IS NOT NULL")


@job
def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every downloaded archive before loading, and detect duplicate downloads."""
    return validate_archives(
        read_archive_folder(spark, archive_folder_from(spark, data_dir))
    )


@job
def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in member headers across archives: added, missing and reordered columns."""
    return summarize_column_layouts(RawTables(spark, data_dir).archives)


@job
def zip_member_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the three members of every valid archive into numbered lines of raw text."""
    lines = scan_lines(RawTables(spark, data_dir).archives)
    return lines.select(
        "archive_id", "src_quarter", "member_name", "line_no", "line_text"
    )


@job
def tsv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every non-empty field of every full-width line with its column name, including columns that loads ignore."""
    lines = scan_lines(RawTables(spark, data_dir).archives).where("NOT is_short")
    exploded = lines.selectExpr("*", "posexplode(names) AS (index, column_name)")
    fields = with_sql_columns(
        exploded, place="index + 1", field_text="get(fields, index)"
    ).where("field_text <> ''")
    return fields.select(
        "archive_id", "member_name", "line_no", "place", "column_name", "field_text"
    )


@job
def reject_short_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines that loads skip for having fewer fields than their header, with their full text."""
    return short_lines(scan_lines(RawTables(spark, data_dir).archives)).drop(
        "file_path"
    )


@job
def ragged_line_audit(
    spark: SparkSession, data_dir: str, rejects_location: str | None = None
) -> DataFrame:
    """List the lines whose field count differs from their header's, and store the short ones as rejects."""
    ragged_lines = checkpoint(
        scan_lines(RawTables(spark, data_dir).archives).where(
            "size(fields) <> size(names)"
        )
    )
    rejects_table(
        spark, rejects_location or new_scratch_path(spark, "rejects")
    ).insert_absent(short_lines(ragged_lines))
    return ragged_lines.selectExpr(
        "archive_id",
        "member_name",
        "line_no",
        "fields[0] AS first_field",
        "size(names) AS expected_fields",
        "size(fields) AS actual_fields",
        "IF(is_short, 'short', 'long') AS fault",
    )


@job
def transactions_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction member of every zip file as typed trades with dollar values."""
    archives = read_archive_folder(spark, archive_folder_from(spark, data_dir))
    trades = valued_trades(scan_member(archives, TRANSACTION_MEMBER))
    return trades.selectExpr(*_LINE_KEY, *TRANSACTION_FIELDS, "transdollars")


@job
def submissions_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the submission member of every archive as typed filing records."""
    return with_typed_fields(
        scan_member(RawTables(spark, data_dir).archives, SUBMISSION_MEMBER)
    )


@job
def owners_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the owner member of every archive, keeping every joint filer."""
    return scan_member(RawTables(spark, data_dir).archives, OWNER_MEMBER)
