"""Detect and redact credentials using only built-in Spark functions, without a shuffle.

Regex patterns detect known secret formats. Any other long token is flagged if the character-level Markov
models in :mod:`filingworks.llm.markov` rate it much more likely to be random than an identifier.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingworks.llm.batches import sanitize_text, with_struct_fields
from filingworks.llm.markov import RandomnessModel, let

RANDOM_KIND = "random"


class SecretPattern(NamedTuple):
    """A detection rule: a ``regex`` match is a secret if capture ``group`` has at least ``min_length`` characters.

    The group must end where the match ends. The reported span covers the group, or the entire match
    if ``whole_match`` is set, e.g. to include the variable name along with its value.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Default patterns: values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, group=2, min_length=8),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative numbers using ``combine``.

    Uses recursive doubling, because appending one element at a time would take quadratic time.
    """

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.ifnull(F.get(totals, i - stride), F.lit(0))
            ),
        )

    def prefix_scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, prefix_scan)


def _find_secret_spans(
    text: Column,
    pattern: SecretPattern,
    rank: int,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans of secrets that satisfy ``predicate``, among the leftmost non-overlapping matches.

    Offsets are derived from the cumulative lengths of the matches and the gaps between them.
    """

    def build_span(match: Column, end: Column) -> Column:
        secret = (
            F.regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        start = end - F.length(match if pattern.whole_match else secret)
        fields = {
            "start": start,
            "rank": F.lit(rank),
            "end": end,
            "kind": F.lit(pattern.kind),
        }
        span = F.struct(*(value.alias(name) for name, value in fields.items()))
        return F.when(
            (F.length(secret) >= pattern.min_length) & predicate(secret), span
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(matches))
        ends = _running(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        has_secret = F.exists(
            matches, lambda match: build_span(match, F.lit(0)).isNotNull()
        )
        return F.when(
            has_secret, F.filter(F.zip_with(matches, ends, build_span), F.isnotnull)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern.regex), 0), locate_matches)


def _running_max_ends(spans: Column) -> Column:
    """Return the running maximum end offset of spans sorted by start."""
    return _running(spans["end"], F.greatest)


def _drop_covered_tokens(spans: Column) -> Column:
    def should_keep(span: Column, prev_max_end: Column) -> Column:
        return (span["kind"] != RANDOM_KIND) | (
            span["end"] > F.ifnull(prev_max_end, F.lit(0))
        )

    return let(
        _running_max_ends(spans),
        lambda ends: F.filter(
            spans, lambda span, i: should_keep(span, F.get(ends, i - 1))
        ),
    )


def _drop_rank(span: Column) -> Column:
    return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping or adjacent spans with ``mask``; return null if there are no spans."""

    def mask_from_first_span(utf32_text: Column) -> Column:
        def build_masked_segment(max_end: Column, i: Column) -> Column:
            next_start = F.ifnull(F.get(spans, i + 1)["start"], F.length(utf32_text))
            gap = F.substring(utf32_text, 4 * max_end + 1, 4 * (next_start - max_end))
            return F.when(
                next_start > max_end,
                F.decode(F.concat(F.encode(F.lit(mask), "UTF-32"), gap), "UTF-32"),
            )

        return F.array_join(
            F.transform(_running_max_ends(spans), build_masked_segment), ""
        )

    # UTF-32 has a fixed four bytes per code point, so slicing out a gap doesn't scan from the start of the text.
    masked_suffix = let(F.encode(text, "UTF-32"), mask_from_first_span)
    return F.when(
        F.size(spans) > 0, F.concat(F.left(text, spans[0]["start"]), masked_suffix)
    )


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets matching ``patterns``, plus random-looking tokens that those matches don't cover.

    A token is a run of ``min_token_length`` or more letters, digits and ``+/_-``. It is classified as random if
    its log-likelihood ratio is at least ``min_ratio`` in total and ``min_ratio_per_character`` on average.
    To detect keys embedded in long paths, a token is also flagged if any substring exceeds that per-character
    baseline by at least ``min_ratio`` in total. The span still covers the whole token.
    """

    model: RandomnessModel
    patterns: tuple[SecretPattern, ...] = PATTERNS
    min_token_length: int = 16
    min_ratio: float = 10.0
    min_ratio_per_character: float = 0.3

    def spans(self, text: Column) -> Column:
        """Return the secrets in a non-null text as an array of ``kind``, ``start`` and ``end`` structs."""

        def is_random(token: Column) -> Column:
            threshold = F.greatest(
                F.lit(self.min_ratio), self.min_ratio_per_character * F.length(token)
            )
            ratios = self.model.log_likelihood_ratios(
                F.btrim(token, F.lit("=")), self.min_ratio_per_character
            )
            return let(
                ratios,
                lambda ratio: (ratio["total"] >= threshold)
                | (ratio["best"] >= self.min_ratio),
            )

        token_pattern = SecretPattern(
            RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{self.min_token_length:d},}}={{0,2}}"
        )
        matches = [
            _find_secret_spans(text, pattern, rank, lambda _: F.lit(True))
            for rank, pattern in enumerate(self.patterns)
        ]
        sorted_spans = F.sort_array(
            F.concat(
                *matches,
                _find_secret_spans(text, token_pattern, len(matches), is_random),
            )
        )
        return F.transform(let(sorted_spans, _drop_covered_tokens), _drop_rank)

    def scan(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``secrets`` array with each secret's ``kind``, ``start`` and exclusive ``end`` (0-based code points).

        A span covers only the secret, unless its pattern sets ``whole_match``. Spans are sorted by start and
        then by pattern order, and spans of different kinds may overlap. Texts are scanned without truncation;
        null or empty text yields an empty array. Empty input returns an empty DataFrame.
        """
        return with_struct_fields(
            docs, F.struct(let(sanitize_text(text_column), self.spans).alias("secrets"))
        )

    def redact(
        self, docs: DataFrame, text_column: str = "text", mask: str = "[SECRET]"
    ) -> DataFrame:
        """Replace each secret, or group of overlapping or adjacent secrets, with ``mask``.

        Texts without secrets, including nulls, are left unchanged.
        """
        text = sanitize_text(text_column)
        redacted = F.coalesce(
            let(let(text, self.spans), lambda spans: _mask_spans(text, spans, mask)),
            text_column,
        )
        return with_struct_fields(docs, F.struct(redacted.alias(text_column)))
