"""Column names and types shared by the readers, the stored tables and the reports."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Join key for the three raw tables.
FILING_KEY = ("src_quarter", "accession_number")

# The publisher's transaction columns in file order, including the footnote columns.
RAW_TRANSACTION_FIELDS = (
    "accession_number",
    "nonderiv_trans_sk",
    "security_title",
    "security_title_fn",
    "trans_date",
    "trans_date_fn",
    "deemed_execution_date",
    "trans_form_type",
    "trans_code",
    "equity_swap_involved",
    "trans_timeliness",
    "trans_shares",
    "trans_shares_fn",
    "trans_pricepershare",
    "trans_pricepershare_fn",
    "trans_acquired_disp_cd",
    "shrs_ownd_folwng_trans",
    "valu_ownd_folwng_trans",
    "direct_indirect_ownership",
    "nature_of_ownership",
    "nature_of_ownership_fn",
)
FOOTNOTE_MARKER = "_fn"
TRANSACTION_FIELDS = tuple(
    name for name in RAW_TRANSACTION_FIELDS if FOOTNOTE_MARKER not in name
)

# Report columns that come from a filing's submission line and owner line.
ISSUER_FIELDS = (
    "filing_date",
    "no_securities_owned",
    "document_type",
    "issuercik",
    "issuername",
    "issuertradingsymbol",
)
SUBMISSION_FIELDS = ("period_of_report", *ISSUER_FIELDS)
OWNER_FIELDS = (
    "rptownercik",
    "rptownername",
    "rptowner_relationship",
    "rptowner_title",
    "rptowner_txt",
    "file_number",
)

# The 29 columns of a report, in order.
REPORT_FIELDS = (*TRANSACTION_FIELDS, "transdollars", *ISSUER_FIELDS, *OWNER_FIELDS)

# Types of the non-string columns after parsing.
_COLUMN_TYPES = {
    "src_pos": LongType(),
    "archive_id": LongType(),
    "line_no": LongType(),
    "report_pos": LongType(),
    "n_replaced": LongType(),
    "load_no": IntegerType(),
    "landed_at": TimestampType(),
    "zip_bytes": BinaryType(),
    "nonderiv_trans_sk": LongType(),
    "trans_date": DateType(),
    "deemed_execution_date": DateType(),
    "filing_date": DateType(),
    "period_of_report": DateType(),
    "trans_shares": DoubleType(),
    "trans_pricepershare": DoubleType(),
    "shrs_ownd_folwng_trans": DoubleType(),
    "valu_ownd_folwng_trans": DoubleType(),
    "transdollars": DoubleType(),
    "price_date": DateType(),
    "close_price": DoubleType(),
    "page_id": LongType(),
    "fetched_at": TimestampType(),
}


def typed_schema(names: Iterable[str]) -> StructType:
    """Return the schema of the named columns after dates and numbers have been parsed."""
    return StructType(
        [StructField(name, _COLUMN_TYPES.get(name, StringType())) for name in names]
    )


def raw_line_schema(fields: Iterable[str]) -> StructType:
    """Return the schema of a raw table: load position, quarter, then the given fields as strings."""
    string_fields = [StructField(name, StringType()) for name in fields]
    return StructType([*typed_schema(["src_pos", "src_quarter"]), *string_fields])


TRANSACTIONS_SCHEMA = raw_line_schema(RAW_TRANSACTION_FIELDS)
SUBMISSIONS_SCHEMA = raw_line_schema(
    ["accession_number", "filing_date", "period_of_report", *ISSUER_FIELDS[1:]]
)
OWNERS_SCHEMA = raw_line_schema(["accession_number", *OWNER_FIELDS])
LINE_TABLE_SCHEMAS = {
    "nonderiv_trans": TRANSACTIONS_SCHEMA,
    "submissions": SUBMISSIONS_SCHEMA,
    "reporting_owners": OWNERS_SCHEMA,
}
PRICES_SCHEMA = typed_schema(["symbol", "price_date", "close_price", "src_pos"])
ARCHIVES_SCHEMA = typed_schema(
    ["archive_id", "file_name", "src_quarter", "landed_at", "zip_bytes"]
)
PAGES_SCHEMA = typed_schema(["page_id", "url", "html", "fetched_at"])
REPORT_SCHEMA = typed_schema(REPORT_FIELDS)
