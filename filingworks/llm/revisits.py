"""Resolve "not modified" revisit records in web archives to their original payloads.

When a server returns 304, a crawler stores the response headers but no payload. The payload comes from
the latest earlier full response for the same URL, provided that the validators match. Validators
and headers are handled according to HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingworks.functions.expressions import with_sql_columns
from filingworks.operators.keyed import skew_join
from filingworks.operators.ordered import OrderedGroups
from filingworks.scratch import materialize

# Headers that a 304 response may update. None of them describes the stored payload bytes.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_URL_PATTERN = (
    r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#\s]+)([^?#\s]*)\??([^#\s]*)"
)
_DEFAULT_PORT = "^(?:(http:.*):80|(https:.*):443)$"
_TRACKING_PARAMETER = "^(utm_[a-z]+|gclid|fbclid)(=|$)"

_NOT_MODIFIED = "warc_type = 'revisit' AND coalesce(endswith(profile, '/server-not-modified'), http_status = 304)"
_HAS_COMPLETE_PAYLOAD = "payload IS NOT NULL AND truncated IS NULL AND error IS NULL"
_IS_FULL_RESPONSE = (
    f"warc_type = 'response' AND http_status = 200 AND {_HAS_COMPLETE_PAYLOAD}"
)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it lacks a scheme or host.

    Lowercases the scheme and host, and strips user info, default ports, the host's trailing dot, the fragment
    and tracking parameters. The remaining query parameters are sorted, and an empty path becomes ``/``.
    """
    scheme, host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, F.lit("://"), host)), _DEFAULT_PORT, "$1$2"
    )
    query_params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    base_url = F.concat(
        F.regexp_replace(origin, r"\.(?=(:\d+)?$)", ""),
        F.when(path == "", "/").otherwise(path),
    )
    sorted_query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", base_url, sorted_query))


def _header_value_sql(name: str) -> str:
    return f"nullif(trim(get(filter(http_headers, field -> lower(field.name) = '{name}'), 0).value), '')"


def _materialize_captures(records: DataFrame) -> DataFrame:
    """Assign unique ids to not-modified revisits and full responses, and materialize them to keep the ids stable."""
    relevant_records = records.where(f"({_NOT_MODIFIED}) OR ({_IS_FULL_RESPONSE})")
    return materialize(
        relevant_records.withColumn(
            "url", canonical_url(F.col("target_uri"))
        ).selectExpr(
            "monotonically_increasing_id() AS capture",
            "warc_type = 'response' AS is_full",
            "record_id",
            "target_uri",
            "url",
            "warc_date",
            "coalesce(http_headers, array()) AS http_headers",
            f"{_header_value_sql('etag')} AS etag",
            f"{_header_value_sql('last-modified')} AS last_modified",
            "xxhash64(http_headers, payload) AS content_hash",
            "payload",
        )
    )


def _match_latest_prior_capture(captures: DataFrame) -> DataFrame:
    """Map each revisit's ``capture`` id to the id of the latest earlier full response, ``original``.

    Only key columns are shuffled, and a hot URL is split across multiple tasks.
    """
    events = captures.dropna(subset=["url", "warc_date"]).selectExpr(
        "url",
        "warc_date",
        "is_full",
        "IF(is_full, coalesce(record_id, ''), '') AS name",
        "content_hash",
        "capture",
    )
    ordered = OrderedGroups.of(
        events, ["url"], ["warc_date", "is_full", "name", "content_hash", "capture"]
    )
    matched = ordered.fill_forward(original="IF(is_full, capture, NULL)").rows
    return matched.where("NOT is_full AND original IS NOT NULL").select(
        "capture", "original"
    )


_OUTCOME = """
    CASE WHEN url IS NULL OR warc_date IS NULL THEN 'unreadable'
         WHEN original IS NULL THEN 'no_earlier_response'
         WHEN etag IS NOT NULL AND stored.etag IS NOT NULL
             THEN IF(etag IN (stored.etag, concat('W/', stored.etag)), 'resolved', 'validator_mismatch')
         WHEN last_modified IS NOT NULL AND stored.last_modified IS NOT NULL
             THEN IF(last_modified = stored.last_modified, 'resolved', 'validator_mismatch')
         WHEN coalesce(etag, last_modified, stored.etag, stored.last_modified) IS NULL THEN 'resolved'
         ELSE 'no_common_validator' END
"""


def resolve_revisits(
    records: DataFrame, updatable_headers: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """One row per not-modified revisit among ``records``, which come from :mod:`filingworks.llm.warc`.

    It has the revisit's ``record_id``, ``target_uri``, ``canonical_url`` and ``warc_date``, and the
    ``original_record_id`` and ``original_date`` of the latest strictly earlier response with status
    200 that is not cut short. Of responses of one instant, that with the highest record id is taken.

    The ``outcome`` is ``resolved`` if the entity tags agree (a strong one only with a strong one), or
    failing tags the Last-Modified dates, or if neither record has a validator. Then ``payload`` is the
    original's, and so are ``http_headers``, but for the updatable ones that the revisit brings.
    Otherwise both are null, and the outcome is ``validator_mismatch``, ``no_common_validator``,
    ``no_earlier_response`` or, for a revisit without a URL or a date, ``unreadable``.

    Repeated revisits each get a row, and repeated responses add none. Null headers are no headers.
    A payload of any length is restored whole, and an empty table gives an empty one.
    """
    captures = _materialize_captures(records)
    stored_expr = "struct(record_id, warc_date, http_headers, etag, last_modified, payload) AS stored"
    originals = captures.where("is_full").selectExpr("capture AS wanted", stored_expr)
    revisits = (
        captures.where("NOT is_full")
        .drop("payload")
        .join(_match_latest_prior_capture(captures), "capture", "left")
    )
    # Unmatched revisits use their own id as the join key, which matches nothing and avoids null-key skew.
    joined = skew_join(
        with_sql_columns(revisits, wanted="coalesce(original, capture)"),
        originals,
        ["wanted"],
        "left",
    )

    updatable_names = [name.lower() for name in updatable_headers]
    updated_headers = F.filter(
        "http_headers", lambda field: F.lower(field["name"]).isin(updatable_names)
    )
    unchanged_headers = F.filter(
        "stored.http_headers",
        lambda old: ~F.exists(
            updated_headers, lambda new: F.lower(new["name"]) == F.lower(old["name"])
        ),
    )
    is_resolved = F.col("outcome") == "resolved"
    return with_sql_columns(joined, outcome=_OUTCOME).select(
        "record_id",
        "target_uri",
        F.col("url").alias("canonical_url"),
        "warc_date",
        "outcome",
        F.col("stored.record_id").alias("original_record_id"),
        F.col("stored.warc_date").alias("original_date"),
        F.when(is_resolved, F.concat(unchanged_headers, updated_headers)).alias(
            "http_headers"
        ),
        F.when(is_resolved, F.col("stored.payload")).alias("payload"),
    )
