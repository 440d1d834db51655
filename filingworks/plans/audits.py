"""Raw table audits: records a load would drop, and changes to filings republished in later quarters."""

from pyspark.sql import DataFrame, SparkSession

from filingworks.catalog import job
from filingworks.functions.expressions import (
    with_sql_columns,
    coalesce_to_empty,
    aliased_columns,
)
from filingworks.functions.fields import with_typed_fields
from filingworks.operators.keyed import skew_join, salted_lookup, collect_used_salts
from filingworks.plans.cleaning import valued_trades, with_reject_reason
from filingworks.plans.filings import find_missing_sides
from filingworks.schemas import FILING_KEY
from filingworks.scratch import materialize
from filingworks.sources.tables import FilingLines, RawTables

_DISPOSITIONS = (
    "blank",
    "bad_number",
    "zero",
    "orphan",
    "already_loaded",
    "discarded",
    "reported",
)

# A line is unchanged between two publications if all of these columns match.
_COMPARED_TEXT_COLUMNS = ("security_title", "trans_code", "trans_acquired_disp_cd")
_COMPARED_VALUE_COLUMNS = ("trans_date", "trans_shares", "trans_pricepershare")


def find_orphan_trades(lines: FilingLines) -> DataFrame:
    """Return one row per orphan trade and ``missing_side`` (``submission`` or ``owner``) of its filing."""
    joined = salted_lookup(
        valued_trades(lines.transactions),
        find_missing_sides(lines),
        lines.key,
        lines.position,
        "left",
    )
    orphans = joined.fillna(True, ["no_submission", "no_owner"]).where(
        "no_submission OR no_owner"
    )
    missing_sides_sql = "array_compact(array(IF(no_submission, 'submission', NULL), IF(no_owner, 'owner', NULL)))"
    return orphans.selectExpr(
        lines.position,
        f"explode({missing_sides_sql}) AS missing_side",
        *lines.key,
        "transdollars",
    )


def classify_line_dispositions(lines: FilingLines) -> DataFrame:
    """Return every raw transaction line with its amounts and its disposition (``fate``) in the report load."""
    largest_trades = (
        valued_trades(lines.transactions)
        .groupBy(
            *aliased_columns(filing_hash="xxhash64(accession_number)"), *FILING_KEY
        )
        .agg(
            collect_used_salts("src_pos"),
            *aliased_columns(
                largest_pos="min(struct(-transdollars AS negated, src_pos)).src_pos"
            ),
        )
    )
    # Avoid a semi join: Spark may push it below the aggregation, where it would process every line of a skewed filing.
    complete_filings = largest_trades.join(find_missing_sides(lines), lines.key).where(
        "NOT no_submission AND NOT no_owner"
    )
    filing_lookup = complete_filings.selectExpr(
        "* EXCEPT (filing_hash, no_submission, no_owner)",
        "min(src_quarter) OVER (PARTITION BY filing_hash, accession_number) AS loaded_in",
    )
    disposition_sql = """
        CASE WHEN reason IN ('blank_shares', 'blank_price') THEN 'blank'
             WHEN reason = 'bad_number' THEN 'bad_number'
             WHEN reason = 'zero_value' THEN 'zero'
             WHEN loaded_in IS NULL THEN 'orphan'
             WHEN loaded_in < src_quarter THEN 'already_loaded'
             WHEN src_pos <> largest_pos THEN 'discarded'
             ELSE 'reported'
        END"""
    joined = salted_lookup(
        with_reject_reason(lines.transactions),
        filing_lookup,
        FILING_KEY,
        "src_pos",
        "left",
    )
    return with_sql_columns(joined, fate=disposition_sql).drop(
        "largest_pos", "loaded_in"
    )


def reconcile_quarters(lines: FilingLines) -> DataFrame:
    """Count lines by disposition and sum the discarded and reported dollars for each quarter."""
    count_aggs = {
        f"n_{disposition}": f"count_if(fate = '{disposition}')"
        for disposition in _DISPOSITIONS
    }
    dollar_aggs = {
        f"dollars_{disposition}": f"sum(IF(fate = '{disposition}', transdollars, 0))"
        for disposition in ("discarded", "reported")
    }
    return (
        classify_line_dispositions(lines)
        .groupBy("src_quarter")
        .agg(*aliased_columns(n_lines="count(*)", **count_aggs, **dollar_aggs))
    )


def compare_publications(transactions: DataFrame) -> DataFrame:
    """Count the unchanged, added and removed lines between consecutive publications of each filing."""
    filing_window = "OVER (PARTITION BY xxhash64(accession_number), accession_number ORDER BY src_quarter)"
    publications = transactions.groupBy(*FILING_KEY).agg(
        *aliased_columns(n_lines="count(*)")
    )
    republications = materialize(
        with_sql_columns(
            publications,
            previous_quarter=f"lag(src_quarter) {filing_window}",
            n_previous=f"lag(n_lines) {filing_window}",
        ).where("previous_quarter IS NOT NULL")
    )

    affected_lines = with_typed_fields(
        skew_join(transactions, republications, ["accession_number"], "left_semi")
    )
    line_key = ("accession_number", *_COMPARED_TEXT_COLUMNS, *_COMPARED_VALUE_COLUMNS)
    line_counts = (
        with_sql_columns(affected_lines, **coalesce_to_empty(*_COMPARED_TEXT_COLUMNS))
        .groupBy(*line_key, "src_quarter")
        .count()
    )
    line_window = f"OVER (PARTITION BY {', '.join(line_key)} ORDER BY src_quarter)"
    join_key = [*FILING_KEY, "previous_quarter"]
    unchanged_counts = (
        with_sql_columns(
            line_counts,
            previous_quarter=f"lag(src_quarter) {line_window}",
            kept=f"least(count, lag(count) {line_window})",
        )
        .groupBy(*join_key)
        .agg(*aliased_columns(n_same="sum(kept)"))
    )
    return (
        republications.join(unchanged_counts, join_key, "left")
        .fillna(0, ["n_same"])
        .selectExpr(
            "accession_number",
            "src_quarter",
            "previous_quarter",
            "n_same",
            "n_lines - n_same AS n_added",
            "n_previous - n_same AS n_removed",
        )
    )


@job
def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trades with a missing submission or owner, which would fail a strict load."""
    return find_orphan_trades(RawTables(spark, data_dir).lines)


@job
def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts per quarter and report the dollars discarded by keeping one trade per filing."""
    return reconcile_quarters(RawTables(spark, data_dir).lines)


@job
def republished_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes to filings republished in a later quarter, which the report table ignores."""
    return compare_publications(RawTables(spark, data_dir).transactions)
