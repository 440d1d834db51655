"""Export complete filings as nested JSON documents, including the joint owners and lines that reports omit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StructType

from filingworks import schemas
from filingworks.catalog import job
from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.functions.fields import as_number
from filingworks.operators.keyed import (
    KEY_HASH,
    first_per_key,
    skew_join,
    with_key_hash,
)
from filingworks.operators.ordered import OrderedGroups
from filingworks.plans.cleaning import IS_TRADE
from filingworks.schemas import FILING_KEY
from filingworks.scratch import materialize, new_scratch_path
from filingworks.sources.tables import FilingLines, RawTables

_LINE_SCHEMA = schemas.raw_line_schema(schemas.TRANSACTION_FIELDS)

# A null quarter or accession number never matches, so group such lines, submissions and owners into separate documents.
_UNMATCHED_KIND = "IF(src_quarter IS NULL OR accession_number IS NULL, nvl2(line, 1, nvl2(owner, 2, 3)), 0)"


def _nested_schema(schema: StructType) -> StructType:
    """Return the schema without the filing key, which is stored at the top level of the document."""
    return StructType([field for field in schema if field.name not in FILING_KEY])


def _struct_sql(schema: StructType) -> str:
    return f"struct({', '.join(_nested_schema(schema).names)})"


DOCUMENT_SCHEMA = (
    schemas.typed_schema(FILING_KEY)
    .add("part_no", LongType())
    .add("n_parts", LongType())
    .add("submission", _nested_schema(schemas.SUBMISSIONS_SCHEMA))
    .add("owners", ArrayType(_nested_schema(schemas.OWNERS_SCHEMA)))
    .add("lines", ArrayType(_nested_schema(_LINE_SCHEMA)))
)


def _split_into_parts(
    df: DataFrame, schema: StructType, struct_name: str, part_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split each filing into parts of at most ``part_size`` rows.

    Return the rows as ``struct_name`` structs with their part numbers, and the multipart filings.
    Only rows of multipart filings go through distributed row numbering.
    """
    part_counts = df.groupBy(*FILING_KEY).agg(
        *aliased_columns(n_parts=f"ceil(count(*) / {part_size:d})")
    )
    multipart_filings = materialize(part_counts.where("n_parts > 1"))
    lines = df.select(*schema.names)
    numbered = (
        OrderedGroups.of(
            skew_join(lines, multipart_filings, FILING_KEY), FILING_KEY, ["src_pos"]
        )
        .running_sum(line_no="1")
        .rows
    )
    parts = with_sql_columns(
        skew_join(lines, multipart_filings, FILING_KEY, "left_anti"),
        part_no="1L",
        n_parts="1L",
    ).unionByName(
        with_sql_columns(numbered, part_no=f"1 + (line_no - 1) DIV {part_size:d}").drop(
            "line_no"
        )
    )
    return (
        parts.selectExpr(
            *FILING_KEY, "part_no", "n_parts", f"{_struct_sql(schema)} AS {struct_name}"
        ),
        multipart_filings,
    )


def build_documents(
    lines: FilingLines, part_lines: int = 1000, part_owners: int = 0
) -> DataFrame:
    """Build ``DOCUMENT_SCHEMA`` rows for every filing that appears in any of the three tables.

    Each row is a part with up to ``part_lines`` transaction lines, the filing's last submission line and
    the last line of each owner. All blank owner CIKs count as one owner. Raw text is preserved.

    If ``part_owners`` is set, owners are also split across parts, at most that many per part, instead
    of being replicated to every part. This bounds document and task size regardless of filing size.
    """
    if part_lines < 1 or part_owners < 0:
        raise ValueError("a part must have room for at least one line and one owner")
    headers = first_per_key(lines.submissions, FILING_KEY, ["src_pos DESC"]).selectExpr(
        *FILING_KEY, f"{_struct_sql(schemas.SUBMISSIONS_SCHEMA)} AS submission"
    )
    owners = first_per_key(
        lines.owners, [*FILING_KEY, "coalesce(rptownercik, '')"], ["src_pos DESC"]
    )
    part_rows, multipart_filings = _split_into_parts(
        lines.transactions, _LINE_SCHEMA, "line", part_lines
    )
    if part_owners:
        owner_part_rows, owner_multipart_filings = _split_into_parts(
            materialize(owners), schemas.OWNERS_SCHEMA, "owner", part_owners
        )
        part_rows = part_rows.unionByName(owner_part_rows, allowMissingColumns=True)
        multipart_filings = materialize(
            multipart_filings.union(owner_multipart_filings)
            .groupBy(*FILING_KEY)
            .agg(*aliased_columns(n_parts="max(n_parts)"))
        )
    else:
        owner_structs = owners.selectExpr(
            *FILING_KEY, f"{_struct_sql(schemas.OWNERS_SCHEMA)} AS owner"
        )
        headers = headers.unionByName(owner_structs, allowMissingColumns=True)
    replicated_headers = with_sql_columns(
        skew_join(headers, multipart_filings, FILING_KEY, "left"),
        part_no="explode(sequence(1L, coalesce(n_parts, 1L)))",
    )
    # Assemble each document in a single shuffle, so the collected arrays are never reshuffled.
    contents = with_key_hash(
        part_rows.unionByName(replicated_headers, allowMissingColumns=True), FILING_KEY
    )
    documents = contents.groupBy(
        KEY_HASH, *FILING_KEY, "part_no", *aliased_columns(unmatched=_UNMATCHED_KIND)
    )
    return documents.agg(
        *aliased_columns(
            n_parts="coalesce(max(n_parts), 1L)",
            submission="first(submission, true)",
            owners="sort_array(collect_list(owner))",
            lines="sort_array(collect_list(line))",
        )
    ).select(*DOCUMENT_SCHEMA.names)


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read documents from a directory of JSON Lines files, which may be compressed."""
    return spark.read.schema(DOCUMENT_SCHEMA).json(location, mode="FAILFAST")


@job
def filing_documents(
    spark: SparkSession,
    data_dir: str,
    part_lines: int = 1000,
    json_location: str | None = None,
    part_owners: int = 0,
    compression: str = "gzip",
) -> DataFrame:
    """Export complete filings as nested JSON documents, then read them back and summarize each document.

    Field names make up most of the text, so the files are compressed unless ``compression`` is ``none``.
    """
    location = json_location or new_scratch_path(spark, "documents")
    documents = build_documents(
        RawTables(spark, data_dir).lines, part_lines, part_owners
    )
    documents.write.json(location, compression=compression)
    amounts_sql = f"transform(lines, line -> {as_number('line.trans_shares')} * {as_number('line.trans_pricepershare')})"
    return read_documents(spark, location).selectExpr(
        *FILING_KEY,
        "part_no",
        "n_parts",
        "submission.document_type",
        "submission.issuername",
        "bigint(size(owners)) AS n_owners",
        "try_element_at(owners, -1).rptownername AS last_owner_name",
        "bigint(size(lines)) AS n_lines",
        "try_element_at(lines, 1).src_pos AS first_pos",
        "try_element_at(lines, -1).src_pos AS last_pos",
        f"aggregate({amounts_sql}, 0D, (total, transdollars) -> total + IF({IS_TRADE}, transdollars, 0)) AS dollars",
    )
