"""Profile the raw fields by quarter to detect drift in the source data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from filingworks.catalog import job
from filingworks.functions.expressions import is_blank, aliased_columns, non_blank
from filingworks.functions.fields import parse_field
from filingworks.plans.cleaning import drop_footnote_columns
from filingworks.sources.tables import RawTables


def profile_fields(lines: DataFrame) -> DataFrame:
    """Compute the line, blank and unparseable counts and the maximum length for each quarter and field.

    All fields are profiled in a single aggregation, so only its small result needs unpivoting.
    """
    metrics_sql = ", ".join(
        f"""struct(
            '{column}' AS column_name,
            count(*) AS n_lines,
            count_if({is_blank(column)}) AS n_blank,
            count_if({non_blank(column)} AND ({parse_field(column)}) IS NULL) AS n_unreadable,
            max(length(coalesce({column}, ''))) AS max_length)"""
        for column in drop_footnote_columns(lines)
        .drop("src_pos", "src_quarter")
        .columns
    )
    quarterly_metrics = lines.groupBy("src_quarter").agg(
        *aliased_columns(measures=f"array({metrics_sql})")
    )
    return quarterly_metrics.selectExpr("src_quarter", "inline(measures)")


@job
def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank and unparseable values of every raw field per quarter."""
    tables = RawTables(spark, data_dir)
    tables_by_name = {
        "nonderiv_trans": tables.transactions,
        "submissions": tables.submissions,
        "reporting_owners": tables.owners,
    }
    profiles = (
        profile_fields(lines).selectExpr(f"'{name}' AS table_name", "*")
        for name, lines in tables_by_name.items()
    )
    return reduce(DataFrame.unionByName, profiles)
