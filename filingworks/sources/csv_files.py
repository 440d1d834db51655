"""Read and write fully quoted CSV that round-trips without loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    MapType,
    StructField,
    StructType,
)

from filingworks.functions.fields import format_legacy_date
from filingworks.sources.folders import exists

# By default Spark trims values, escapes quotes with a backslash and auto-detects the line separator.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def fail_if_exists(spark: SparkSession, location: str) -> None:
    """Fail fast if ``location`` exists, rather than in :func:`write_csv` after the work is done."""
    if exists(spark, location):
        raise FileExistsError(
            f"{location} exists already; reports are never overwritten"
        )


def _csv_column_sql(field: StructField, legacy_dates: bool) -> str:
    match field.dataType:
        case DateType() if legacy_dates:
            return format_legacy_date(field.name)
        case StructType() | ArrayType() | MapType():
            return f"to_json({field.name})"
        case BinaryType():
            return f"hex({field.name})"
    return field.name


def write_csv(df: DataFrame, location: str, legacy_dates: bool = False) -> None:
    """Write a new folder of CSV files, each with an upper-case header and every field quoted.

    Sort order is preserved across the files when read by part number. ``legacy_dates`` writes
    dates in the legacy export format instead of ISO format. Nested values are written as JSON
    and binary values as hexadecimal. Fails if the folder already exists.
    """
    columns = (
        f"{_csv_column_sql(field, legacy_dates)} AS {field.name.upper()}"
        for field in df.schema
    )
    df.selectExpr(*columns).write.options(quoteAll=True, **_CSV_OPTIONS).csv(location)


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`. Null and empty strings are both read as empty strings."""
    reader = spark.read.schema(schema).options(
        multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(location).fillna("")
