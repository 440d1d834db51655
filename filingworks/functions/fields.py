"""Parse the publisher's raw string fields into dates, numbers and arrays.

Each parser takes a column name or SQL expression and returns a SQL expression. Malformed
values become null and never fail a job, whether or not ANSI mode is enabled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, DoubleType, LongType

from filingworks.functions.expressions import with_sql_columns, is_blank, is_finite
from filingworks.schemas import typed_schema

# Spark's built-in cast would also accept NaN, inf, hexadecimal and suffixes such as 1d.
_NUMBER_PATTERN = r"^ *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"

# Accepted date formats, each mapped to the regex that selects it.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERNS = {
    "d-MMM-yyyy": rf"^\d\d?-[A-Za-z]{{3}}-{_YEAR_PATTERN}\z",
    "d-M-yyyy": rf"^\d\d?-\d\d?-{_YEAR_PATTERN}\z",
    "yyyy-MM-dd": rf"^{_YEAR_PATTERN}-\d\d-\d\d\z",
    "yyyyMMdd": rf"^{_YEAR_PATTERN}\d{{4}}\z",
}

# The publisher's most common date format (e.g. 05-JAN-2025) and its month abbreviations.
_COMMON_DATE_PATTERN = rf"^\d\d-[A-Z]{{3}}-{_YEAR_PATTERN}\z"
_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"


def as_number(text: str) -> str:
    """Parse a finite decimal as a double, allowing a sign, an exponent and surrounding spaces."""
    cast_expr = f"try_cast({text} AS DOUBLE)"
    # Fast path: nearly all values are short digit strings, which cannot overflow and need only the cheap check.
    return f"""
        CASE WHEN {text} = '' THEN NULL
             WHEN octet_length({text}) < 300 AND NOT {text} RLIKE '[^0-9.]' THEN {cast_expr}
             WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND {is_finite(cast_expr)} THEN {cast_expr}
        END"""


def as_integer(text: str) -> str:
    """Parse a string of 1 to 18 digits as a bigint."""
    return (
        rf"CASE WHEN {text} RLIKE r'^\d{{1,18}}\z' THEN try_cast({text} AS BIGINT) END"
    )


def as_date(text: str) -> str:
    """Parse a valid date formatted as ``5-JAN-2025``, ``5-1-2025``, ``2025-01-05`` or ``20250105``."""
    # Fast path: rearranging and casting the common format takes about half the time of a date parser.
    month = f"string(find_in_set(substr({text}, 4, 3), '{_MONTHS}'))"
    fast_path = f"try_cast(concat_ws('-', substr({text}, 8), {month}, substr({text}, 1, 2)) AS DATE)"
    fallback_cases = " ".join(
        f"WHEN {text} RLIKE r'{pattern}' THEN try_to_date({text}, '{fmt}')"
        for fmt, pattern in _DATE_PATTERNS.items()
    )
    return f"CASE WHEN {is_blank(text)} THEN NULL WHEN {text} RLIKE r'{_COMMON_DATE_PATTERN}' THEN {fast_path} {fallback_cases} END"


def format_legacy_date(date_expr: str) -> str:
    """Format a date as in legacy exports, with an unpadded month: 5 January 2025 becomes ``2025105``."""
    return f"date_format({date_expr}, 'yyyyMdd')"


def parse_owner_roles(relationship: str) -> str:
    """The distinct roles in a comma list such as ``Director, Officer``, as an array."""
    roles = f"split(trim(coalesce({relationship}, '')), ' *, *')"
    return f"array_remove(array_distinct({roles}), '')"


def is_amendment(document_type: str) -> str:
    """Return a null-safe SQL predicate that is true for amendment document types such as ``4/A``."""
    return f"coalesce(endswith({document_type}, '/A'), false)"


_PARSERS_BY_TYPE = {
    DateType(): as_date,
    DoubleType(): as_number,
    LongType(): as_integer,
}


def parse_field(name: str) -> str:
    """Parse a raw field into its type in the report schema. String fields are returned unchanged."""
    parser = _PARSERS_BY_TYPE.get(typed_schema([name])[name].dataType)
    return parser(name) if parser else name


def with_typed_fields(df: DataFrame) -> DataFrame:
    """Parse all date and numeric columns that are still strings, leaving other columns unchanged."""
    parse_exprs = {
        name: parse_field(name) for name, dtype in df.dtypes if dtype == "string"
    }
    return with_sql_columns(
        df, **{name: expr for name, expr in parse_exprs.items() if expr != name}
    )
