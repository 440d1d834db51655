"""Filter URLs against host and path allowlists and blocklists of any size, using only built-in Spark functions.

Instead of being tested against each rule, a URL is expanded into the host suffixes and path prefixes
that a rule could match. A semi join on short hash prefixes discards most candidates. The remaining
ones are verified against the full digest, and the most specific rule is selected.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.llm.batches import sanitize_text
from filingworks.llm.joins import join_narrow
from filingworks.operators.keyed import first_per_key, skew_join
from filingworks.scratch import materialize

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RESULT_COLUMNS = ("host", "path", "rule", "verdict")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_digest(
    df: DataFrame, host_column: str, path_column: str, prefix_bytes: int
) -> DataFrame:
    """Add the SHA-256 ``digest`` of the host and path, and its leading bytes as an integer ``prefix``.

    ``#`` is a safe delimiter because it cannot occur in a host or path.
    """
    digests = with_sql_columns(
        df, digest=f"unhex(sha2(concat({host_column}, '#', {path_column}), 256))"
    )
    return with_sql_columns(
        digests,
        prefix=f"bigint(conv(hex(substring(digest, 1, {prefix_bytes:d})), 16, 10))",
    )


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small collection of ``(verdict, host, path)`` tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    cleaned = rules.select(
        "verdict", _ascii_lower(sanitize_text("host")), sanitize_text("path")
    ).toDF("verdict", "host", "path")
    cleaned = _with_digest(
        cleaned.where("host <> '' AND verdict IN ('allow', 'block')"),
        "host",
        "path",
        prefix_bytes,
    )
    return first_per_key(cleaned, ["digest"], ["verdict DESC"]).selectExpr(
        "prefix",
        "digest",
        "verdict",
        "concat(host, path) AS rule",
        "size(split(host, '[.]')) AS n_labels",
        "length(path) AS path_length",
    )


def _expand_lookup_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into (host suffix, path prefix) pairs, using only lengths that occur in the rules.

    The number of distinct lengths is bounded by the character length of the longest rule.
    """
    length_sets = rules.agg(
        *aliased_columns(
            n_labels="collect_set(n_labels)", path_length="collect_set(path_length)"
        )
    ).first()
    n_labels, path_lengths = (
        f"CAST(array({', '.join(map(str, sorted(lengths)))}) AS array<int>)"
        for lengths in length_sets
    )
    suffixes = (
        f"array_distinct(transform({n_labels}, n -> substring_index(host, '.', -n)))"
    )
    prefixes = f"array_distinct(transform({path_lengths}, n -> left(path, n)))"
    return with_sql_columns(
        with_sql_columns(urls, suffix=f"explode({suffixes})"),
        start=f"explode({prefixes})",
    )


def apply_url_rules(
    df: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the best matching ``rule``, if any, and the ``verdict``.

    ``rules`` has columns ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken
    by the longer host, then block over allow. If no rule matches, the verdict is ``default``. Rules with no
    host or an unknown verdict are ignored, and a null path is treated as empty.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased;
    the path extends from there to ``?`` or ``#``. For a null URL, or one without ``://``, both are empty. Each
    distinct (host, path) pair is evaluated once. ``prefix_bytes`` (at most 7) doesn't affect the result.
    URLs are never truncated, and empty input returns an empty DataFrame.
    """
    url = sanitize_text(url_column)
    parsed = df.select(
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.struct("*").alias("row"),
    )
    rules = materialize(_build_rule_index(rules, prefix_bytes))
    distinct_urls = parsed.select("host", "path").distinct()
    lookup_keys = _with_digest(
        _expand_lookup_expressions(distinct_urls, rules),
        "suffix",
        "start",
        prefix_bytes,
    )
    candidates = join_narrow(
        lookup_keys, rules.select("prefix"), ["prefix"], "left_semi"
    )
    matches = skew_join(candidates.select("host", "path", "digest"), rules, ["digest"])
    best_matches = first_per_key(
        matches, ["host", "path"], ["length(rule) DESC", "n_labels DESC"]
    ).select(*_RESULT_COLUMNS)
    result = skew_join(parsed, best_matches, ["host", "path"], "left").fillna(
        {"verdict": default}
    )
    passthrough_columns = [
        result["row"][name].alias(name) for name in df.drop(*_RESULT_COLUMNS).columns
    ]
    return result.select(*passthrough_columns, *_RESULT_COLUMNS)
