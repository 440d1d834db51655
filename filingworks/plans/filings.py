"""Join transaction lines to their filing's submission and owner.

A filing may have several submission lines and several owner lines; only the last of each is used.
When those tables are bucketed by accession number, only the transactions are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filingworks.catalog import job
from filingworks.functions.expressions import (
    with_sql_columns,
    coalesce_to_empty,
    aliased_columns,
    evaluate_once,
)
from filingworks.functions.fields import with_typed_fields
from filingworks.operators.keyed import (
    KEY_HASH,
    bucketed_lookup,
    first_per_key,
    bucketed_join,
    skew_join,
    salted_lookup,
    collect_used_salts,
    with_key_hash,
)
from filingworks.plans.cleaning import valued_trades
from filingworks.schemas import (
    FILING_KEY,
    ISSUER_FIELDS,
    OWNER_FIELDS,
    SUBMISSION_FIELDS,
)
from filingworks.sources.tables import FilingLines, RawTables

_HASHED_KEY = (KEY_HASH, *FILING_KEY)
_OWNER_AGGREGATES = {
    "last": "max_by(last, last.src_pos)",
    "n_owners": "count_if(cik <> '')",
}
_OWNER_CIKS = "array_join(sort_array(collect_list(struct(first_pos, cik)) FILTER (WHERE cik <> '')).cik, ',')"


def get_latest_submissions(submissions: DataFrame) -> DataFrame:
    """Return the last submission line per quarter and filing, with typed columns."""
    return with_typed_fields(
        first_per_key(submissions, FILING_KEY, ["src_pos DESC"]).drop("src_pos")
    )


def join_latest_submission(
    df: DataFrame, submissions: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Inner join ``df`` to the last submission line for the same quarter and filing."""
    lookup_fn = bucketed_lookup if bucketed else salted_lookup
    return lookup_fn(df, get_latest_submissions(submissions), FILING_KEY, "src_pos")


def join_latest_owner(
    df: DataFrame, owners: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Inner join ``df`` to the last owner line for the same quarter and filing."""
    lookup_fn = bucketed_lookup if bucketed else salted_lookup
    return lookup_fn(
        df,
        first_per_key(owners, FILING_KEY, ["src_pos DESC"]).drop("src_pos"),
        FILING_KEY,
        "src_pos",
    )


def _join_by_filing(left: DataFrame, right: DataFrame, lines: FilingLines) -> DataFrame:
    join_key = [KEY_HASH, *lines.key]
    return (
        bucketed_join(left, right, join_key)
        if lines.bucketed
        else left.join(right.hint("merge"), join_key)
    )


def _first_per_filing(
    df: DataFrame, lines: FilingLines, order_by: Sequence[str]
) -> DataFrame:
    return first_per_key(with_key_hash(df, lines.key), [KEY_HASH, *lines.key], order_by)


def _build_hashed_details(lines: FilingLines) -> DataFrame:
    """Join each filing's last submission and owner lines on the hashed key.

    Both sides are already partitioned and sorted by that key, so sort-merge joins on it need no extra shuffle.
    """
    join_key = [KEY_HASH, *lines.key]
    latest_first = [f"{lines.position} DESC"]
    submissions = _first_per_filing(lines.submissions, lines, latest_first).selectExpr(
        *join_key, *SUBMISSION_FIELDS
    )
    owners = _first_per_filing(lines.owners, lines, latest_first).selectExpr(
        *join_key, *OWNER_FIELDS
    )
    return _join_by_filing(with_typed_fields(submissions), owners, lines)


def _join_details(filings: DataFrame, lines: FilingLines) -> DataFrame:
    return _join_by_filing(filings, _build_hashed_details(lines), lines)


def build_filing_details(lines: FilingLines) -> DataFrame:
    """Return one typed row per batch and filing that has both a submission and an owner."""
    return _build_hashed_details(lines).drop(KEY_HASH)


def select_one_per_filing(
    df: DataFrame, lines: FilingLines, order_by: Sequence[str]
) -> DataFrame:
    """Select one row of ``df`` per accession number, joined to its submission and owner.

    Take the first row by ``order_by``, then position, in the earliest batch where the filing has
    rows, a submission and an owner. Rows are deduplicated first, so the joins are one-to-one.
    """
    deduplicated = _first_per_filing(df, lines, [*order_by, lines.position])
    return first_per_key(
        _join_details(deduplicated, lines).drop(KEY_HASH),
        ["accession_number"],
        lines.precedence,
    )


def join_filing_details(
    transactions: DataFrame, lines: FilingLines, usable: str = "true"
) -> DataFrame:
    """Join the typed ``transactions`` in each accession number's earliest batch to their submission and owner.

    A batch is eligible only if the filing has transactions in it, plus a submission and an owner that satisfy
    the ``usable`` predicate. This is evaluated on one row per filing, so ``transactions`` is shuffled only once.
    """
    filings = (
        with_key_hash(transactions, lines.key)
        .groupBy(KEY_HASH, *lines.key)
        .agg(
            collect_used_salts(lines.position),
            *aliased_columns(_turn=f"first(struct({', '.join(lines.precedence)}))"),
        )
    )
    earliest_filings = first_per_key(
        _join_details(filings, lines).where(usable), ["accession_number"], ["_turn"]
    )
    dated_transactions = with_sql_columns(
        transactions, trans_date=evaluate_once("trans_date")
    )
    if lines.bucketed:
        return bucketed_lookup(
            dated_transactions,
            earliest_filings.drop(KEY_HASH, "_turn", "_salts"),
            lines.key,
            lines.position,
        )
    return salted_lookup(
        dated_transactions,
        earliest_filings.drop(KEY_HASH, "_turn"),
        lines.key,
        lines.position,
    )


def find_missing_sides(lines: FilingLines) -> DataFrame:
    """Return ``no_submission`` and ``no_owner`` flags per batch and filing. Filings missing both are omitted."""
    tagged_keys = lines.submissions.selectExpr(
        *lines.key, "true AS is_submission"
    ).unionByName(lines.owners.selectExpr(*lines.key, "false AS is_submission"))
    return tagged_keys.groupBy(*lines.key).agg(
        *aliased_columns(
            no_submission="NOT bool_or(is_submission)",
            no_owner="bool_and(is_submission)",
        )
    )


def resolve_submissions(submissions: DataFrame) -> DataFrame:
    """Return each filing's last submission line, with counts of its submission lines and distinct versions."""
    version_sql = f"struct({', '.join(coalesce_to_empty(*SUBMISSION_FIELDS).values())})"
    filings = with_key_hash(submissions, FILING_KEY).groupBy(KEY_HASH, *FILING_KEY)
    resolved = filings.agg(
        *aliased_columns(
            last=f"max_by(struct(src_pos, {', '.join(SUBMISSION_FIELDS)}), src_pos)",
            n_lines="count(*)",
            n_versions=f"count(DISTINCT {version_sql})",
        )
    )
    return with_typed_fields(
        resolved.select(*FILING_KEY, "last.*", "n_lines", "n_versions")
    )


def _deduplicate_owners(owners: DataFrame) -> DataFrame:
    """Return ``first_pos`` and the ``last`` line per filing and owner ``cik``. All blank CIKs count as one owner."""
    owner_groups = with_key_hash(owners, FILING_KEY).groupBy(
        *_HASHED_KEY, *aliased_columns(cik="coalesce(rptownercik, '')")
    )
    return owner_groups.agg(
        *aliased_columns(
            first_pos="min(src_pos)",
            last=f"max_by(struct(src_pos, {', '.join(OWNER_FIELDS)}), src_pos)",
        )
    )


def resolve_owners(owners: DataFrame) -> DataFrame:
    """Return each filing's last owner line, with its distinct owner CIKs in order of first appearance."""
    resolved = (
        _deduplicate_owners(owners)
        .groupBy(*_HASHED_KEY)
        .agg(*aliased_columns(**_OWNER_AGGREGATES, owner_ciks=_OWNER_CIKS))
    )
    return resolved.select(*FILING_KEY, "last.*", "n_owners", "owner_ciks")


def resolve_owners_chunked(owners: DataFrame, owners_per_row: int) -> DataFrame:
    """Resolve owners like :func:`resolve_owners`, splitting each filing into rows of at most ``owners_per_row`` CIKs.

    Concatenating a filing's ``owner_ciks`` with commas in ``piece_start`` order gives the full list.
    No task has to hold an entire filing, so this scales to filings of any size.
    """
    if owners_per_row < 1:
        raise ValueError("a row must have room for at least one owner")
    distinct_owners = _deduplicate_owners(owners)
    range_groups = distinct_owners.groupBy(
        *FILING_KEY,
        *aliased_columns(
            range_no=f"first_pos DIV {owners_per_row:d} - int(first_pos < 0)"
        ),
    )
    chunks = range_groups.agg(
        *aliased_columns(piece_start="min(first_pos)", owner_ciks=_OWNER_CIKS)
    )
    resolved = skew_join(
        chunks.hint("merge"),
        distinct_owners.groupBy(*FILING_KEY).agg(*aliased_columns(**_OWNER_AGGREGATES)),
        FILING_KEY,
    )
    filtered = resolved.where("owner_ciks <> '' OR n_owners = 0")
    return filtered.select(
        *FILING_KEY, "last.*", "n_owners", "piece_start", "owner_ciks"
    )


@job
def last_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate submissions to the last line per filing, and report conflicting versions."""
    return resolve_submissions(RawTables(spark, data_dir).submissions)


@job
def last_owner(
    spark: SparkSession, data_dir: str, owners_per_row: int = 0
) -> DataFrame:
    """Select each filing's last-listed owner, and list the CIKs of all its joint filers.

    If ``owners_per_row`` is set, each filing's list is split across as many rows as needed.
    """
    owners = RawTables(spark, data_dir).owners
    return (
        resolve_owners_chunked(owners, owners_per_row)
        if owners_per_row
        else resolve_owners(owners)
    )


@job
def join_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trades with their submission's filing date, document type and issuer, dropping unmatched trades."""
    tables = RawTables(spark, data_dir)
    joined = join_latest_submission(
        valued_trades(tables.transactions), tables.submissions, tables.bucketed
    )
    return joined.select("src_pos", *FILING_KEY, "transdollars", *ISSUER_FIELDS)


@job
def join_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trades with their filing's last-listed owner, dropping unmatched trades."""
    tables = RawTables(spark, data_dir)
    joined = join_latest_owner(
        valued_trades(tables.transactions), tables.owners, tables.bucketed
    )
    return joined.select("src_pos", *FILING_KEY, "transdollars", *OWNER_FIELDS)
