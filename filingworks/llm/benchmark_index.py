"""Index a benchmark for approximate string matching, as tables of patterns and their exact-match pieces.

A pattern that allows ``k`` edits gets ``k + 1`` disjoint pieces, so by the pigeonhole principle any match contains
one exactly. The rarest pieces in the benchmark are chosen, so that a common phrase does not make every item that
contains it a candidate. The index stays in Spark tables. Only a Bloom filter of bounded size is collected to the
driver, which scans use to skip windows that cannot be pieces.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Literal, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.llm.batches import make_arrow_udf, sanitize_text, with_struct_fields
from filingworks.llm.ragged import (
    to_list_array,
    to_struct_array,
    from_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
)
from filingworks.llm.words import TokenizedTexts, hash_strings, mix_hashes
from filingworks.operators.keyed import first_per_key, skew_join
from filingworks.scratch import materialize

# Match kinds: a whole item, an excerpt, an item too short to be conclusive, or boilerplate shared by many items.
ITEM = "item"
QUOTE = "quote"
SHORT = "short"
SHARED = "shared"

MAX_PIECE_WIDTH = 4
SHARED_RUN_LENGTH = 8
# Approximate factor by which chance matches increase for each token removed from a piece.
_UNIT_SELECTIVITY = 8.0

# Scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}\p{Tibetan}]"
)

_WINDOW_SCHEMA = "form long, window long, start long, width long"
_PIECE_TYPE = pa.struct(
    {"piece": pa.int64(), "offset": pa.int32(), "width": pa.int32()}
)
_PATTERN_SCHEMA = pa.schema(
    {
        "form": pa.int64(),
        "kind": pa.string(),
        "pattern": pa.list_(pa.int64()),
        "budget": pa.int32(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)

_BLOOM_BITS_PER_PIECE = 128
_MAX_FILTER_BITS = 1 << 28
_BLOOM_NUM_HASHES = 4


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item.

    Texts are lowercased, stripped of punctuation and compared as token sequences. Depending on ``unit``, tokens are
    either whitespace-separated words, with unspaced scripts split into characters, or single characters throughout.
    Up to ``error_percent`` of an item's tokens, rounded down, may be inserted, deleted or substituted.
    Items of any length are searched for, but those with fewer than ``min_chars`` characters, counting one space
    between tokens, are reported as ``short``.

    If ``excerpt_length`` is set, overlapping excerpts of longer items are also matched, each with its own
    edit budget. Any verbatim quote of that many tokens is then found, wherever it starts in the item.

    A run of ``SHARED_RUN_LENGTH`` tokens that occurs in at least ``shared_by`` distinct items, such as an instruction,
    is boilerplate and does not identify an item. Its tokens do not count toward the edit budget, each item is also
    searched for with leading and trailing boilerplate removed, and an excerpt must be at least half item-specific.
    An excerpt that is entirely boilerplate is reported once, as ``shared``.
    """

    error_percent: int = 20
    unit: Literal["word", "character"] = "word"
    excerpt_length: int | None = None
    min_chars: int = 16
    shared_by: int = 10

    def __post_init__(self):
        if not 0 <= self.error_percent < 100 or self.unit not in ("word", "character"):
            raise ValueError(f"{self} needs a percentage below 100 and a known unit")
        if self.shared_by < 2 or (
            self.excerpt_length is not None and self.excerpt_length < 1
        ):
            raise ValueError(
                f"{self} needs excerpts of at least one unit, and at least two items to share a run"
            )

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for ``length`` tokens."""
        return length * self.error_percent // 100

    def units(self, texts: pa.Array) -> TokenizedTexts:
        """Normalize and tokenize each text."""
        words = TokenizedTexts.of_lists(pc.utf8_split_whitespace(texts)).plain()
        return words.with_single(_UNSPACED_SCRIPTS if self.unit == "word" else ".")

    def excerpt_starts(self, item_length: int) -> list[int]:
        """Return excerpt start offsets, spaced so that any other excerpt is within the edit budget of one of them."""
        if self.excerpt_length is None or item_length <= self.excerpt_length:
            return []
        last_start = item_length - self.excerpt_length
        return [
            *range(0, last_start, 2 * self.budget(self.excerpt_length) + 1),
            last_start,
        ]


def iter_window_hashes(
    tokens: np.ndarray, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width from 1 to ``max_width`` with the hashes of its sliding windows, indexed by start offset."""
    hashes = np.zeros(len(tokens) + 1, np.uint64)
    for width in range(1, max_width + 1):
        hashes = mix_hashes(hashes[:-1] + tokens[width - 1 :].view(np.uint64))
        yield width, hashes.view(np.int64)


def _spell(matching: MatchConfig, texts: pa.Array) -> pa.Array:
    tokens = matching.units(texts)
    fields = {
        "units": hash_strings(tokens.distinct).view(np.int64),
        "sizes": pc.utf8_length(tokens.distinct).to_numpy(),
    }
    return to_struct_array(
        **{
            name: to_list_array(values[tokens.codes], tokens.offsets)
            for name, values in fields.items()
        }
    )


def _generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, offsets = from_list_array(batch["units"])
        row_ids = offsets_to_segment_ids(offsets)
        for width, hashes in iter_window_hashes(tokens, SHARED_RUN_LENGTH):
            if width <= MAX_PIECE_WIDTH or width == SHARED_RUN_LENGTH:
                starts = np.flatnonzero(
                    np.arange(len(tokens)) + width <= offsets[row_ids + 1]
                )
                spans = {
                    "start": starts - offsets[row_ids[starts]],
                    "width": np.full(len(starts), width),
                }
                yield pa.record_batch(
                    {
                        "form": batch["form"].take(row_ids[starts]),
                        "window": hashes[starts],
                        **spans,
                    }
                )


def select_rarest_pieces(
    item_counts: np.ndarray, n_pieces: int
) -> list[tuple[int, int]]:
    """Return ``(start, width)`` of ``n_pieces`` disjoint pieces that minimize expected hits, by dynamic programming.

    ``item_counts[width - 1, start]`` is the number of items that contain that window of the pattern.
    """
    length = item_counts.shape[1]
    min_costs, cost_tables = np.zeros(length + 1), []
    for _ in range(n_pieces):
        costs = np.full((MAX_PIECE_WIDTH, length + 1), np.inf)
        for width in range(1, min(MAX_PIECE_WIDTH, length) + 1):
            expected_hits = item_counts[
                width - 1, : length + 1 - width
            ] * _UNIT_SELECTIVITY ** (MAX_PIECE_WIDTH - width)
            costs[width - 1, width:] = min_costs[:-width] + expected_hits
        min_costs = np.minimum.accumulate(costs.min(axis=0))
        cost_tables.append(costs)
    pieces, stop = [], length
    for costs in reversed(cost_tables):
        width_index, end = np.unravel_index(
            costs[:, : stop + 1].argmin(), (MAX_PIECE_WIDTH, stop + 1)
        )
        pieces.append((stop := int(end - width_index - 1), int(width_index + 1)))
    return pieces


def _select_pieces(
    pattern: np.ndarray, item_counts: np.ndarray, n_pieces: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(hash, offset, width)`` per piece. Long patterns are split into sections to keep the runtime linear."""
    hashes_by_width = dict(iter_window_hashes(pattern, MAX_PIECE_WIDTH))
    for section in batched(range(n_pieces), 16):
        section_start, section_stop = (
            len(pattern) * index // n_pieces for index in (section[0], section[-1] + 1)
        )
        for start, width in select_rarest_pieces(
            item_counts[:, section_start:section_stop], len(section)
        ):
            yield hashes_by_width[width][
                section_start + start
            ], section_start + start, width


def _build_item_patterns(matching: MatchConfig, item: dict) -> Iterator[dict]:
    tokens = np.array(item["units"], np.int64)
    length = len(item["units"])
    item_counts = np.ones((MAX_PIECE_WIDTH, length))
    is_specific = np.ones(length, bool)
    for start, width, count in (window.values() for window in item["common"] or ()):
        if width == SHARED_RUN_LENGTH:
            is_specific[start : start + width] = False
        else:
            item_counts[width - 1, start] = count
    cum_specific = sizes_to_offsets(is_specific)
    cum_chars = sizes_to_offsets(np.add(item["sizes"], 1))
    specific_indices = np.flatnonzero(is_specific)

    kind_by_span = {}
    for start in matching.excerpt_starts(length):
        stop = start + matching.excerpt_length
        if not 0 < 2 * (cum_specific[stop] - cum_specific[start]) < stop - start:
            kind_by_span[start, stop] = (
                QUOTE if cum_specific[stop] > cum_specific[start] else SHARED
            )
    if (
        len(specific_indices)
        and cum_chars[specific_indices[-1] + 1] - cum_chars[specific_indices[0]]
        > matching.min_chars
    ):
        kind_by_span[specific_indices[0], specific_indices[-1] + 1] = ITEM
    kind_by_span[0, length] = ITEM if cum_chars[-1] > matching.min_chars else SHORT

    for (start, stop), kind in kind_by_span.items():
        budget = matching.budget(
            stop - start if kind == SHARED else cum_specific[stop] - cum_specific[start]
        )
        # Select pieces around the item-specific (non-boilerplate) tokens, if the span has any.
        anchors = (
            specific_indices[(specific_indices >= start) & (specific_indices < stop)]
            if cum_specific[stop] > cum_specific[start]
            else [start, stop]
        )
        search_start, search_stop = max(start, anchors[0] - MAX_PIECE_WIDTH + 1), min(
            stop, anchors[-1] + MAX_PIECE_WIDTH
        )
        pieces = _select_pieces(
            tokens[search_start:search_stop],
            item_counts[:, search_start:search_stop],
            budget + 1,
        )
        rebased_pieces = [
            (piece_hash, search_start - start + offset, width)
            for piece_hash, offset, width in pieces
        ]
        yield {
            "form": item["form"],
            "kind": kind,
            "pattern": tokens[start:stop],
            "budget": budget,
            "pieces": rebased_pieces,
        }


def _build_pattern_batches(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items = (
        item
        for batch in batches
        for row in range(len(batch))
        for item in batch[row : row + 1].to_pylist()
    )
    for chunk in batched(
        (pattern for item in items for pattern in _build_item_patterns(matching, item)),
        4096,
    ):
        yield pa.RecordBatch.from_pylist(list(chunk), _PATTERN_SCHEMA)


@dataclass(frozen=True)
class PieceBloomFilter:
    """A Bloom filter of piece hashes, at most 32 MiB. It has no false negatives; saturation only adds false positives.

    For each 64-bit word of ``bits``, ``scales`` holds the exponent of a power of two that bounds the ``reach``
    of all pieces whose first probe falls in that word.
    """

    widths: frozenset[int]
    bits: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, pieces: DataFrame) -> Self:
        """Build the filter in Spark, collecting only its 64-bit words to the driver."""
        n_pieces, widths = pieces.selectExpr("count(*)", "collect_set(width)").first()
        n_bits = min(_BLOOM_BITS_PER_PIECE << n_pieces.bit_length(), _MAX_FILTER_BITS)
        probes_df = with_sql_columns(
            pieces, probe=f"explode(sequence(0, {_BLOOM_NUM_HASHES - 1}))"
        )
        bit_positions_df = with_sql_columns(
            probes_df,
            place=f"((piece >> 32) + probe * (piece & 4294967295)) & {n_bits - 1}",
        )
        word_aggs = aliased_columns(
            bits="bit_or(1L << int(place & 63))",
            scale="tinyint(length(bin(max(IF(probe = 0, reach, 0)))))",
        )
        words_df = bit_positions_df.groupBy(
            *aliased_columns(number="int(place >> 6)")
        ).agg(*word_aggs)
        word_indices, *values = (
            column.to_numpy() for column in words_df.toArrow().columns
        )
        bits = np.zeros(n_bits // 64, np.int64)
        scales = np.zeros(n_bits // 64, np.int8)
        bits[word_indices], scales[word_indices] = values
        return cls(frozenset(widths), bits, scales)

    def passing(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` that may be pieces, and the scale of each."""
        indices = np.arange(len(hashes))
        bit_mask = 64 * len(self.bits) - 1
        for probe in range(_BLOOM_NUM_HASHES):
            bit_positions = ((hashes >> 32) + probe * (hashes & 0xFFFFFFFF)) & bit_mask
            hits = np.flatnonzero(
                (self.bits[bit_positions >> 6] >> (bit_positions & 63)) & 1
            )
            indices, hashes = indices[hits], hashes[hits]
        return indices, self.scales[((hashes >> 32) & bit_mask) >> 6].astype(np.int64)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Maps each ``item_id`` to its ``form`` (a hash of its tokens) and holds the ``patterns`` of each distinct form."""

    matching: MatchConfig
    items: DataFrame
    patterns: DataFrame

    @classmethod
    def of(cls, benchmark_df: DataFrame, matching: MatchConfig) -> Self:
        """Index a benchmark's ``item_id`` and ``text`` columns. Texts without letters or digits produce no patterns."""
        tokenize_udf = make_arrow_udf(
            partial(_spell, matching), "units array<long>, sizes array<int>"
        )
        tokenized_df = with_struct_fields(
            benchmark_df.select(F.col("item_id").cast("long"), "text"),
            tokenize_udf(sanitize_text("text")),
        )
        items_df = materialize(
            with_sql_columns(
                tokenized_df.where("size(units) > 0"), form="xxhash64(units)"
            ).drop("text")
        )
        forms_df = first_per_key(items_df, ["form"], ["item_id"]).drop("item_id")

        windows_df = materialize(
            forms_df.drop("sizes").mapInArrow(_generate_windows, _WINDOW_SCHEMA)
        )
        window_counts_df = windows_df.groupBy("window").agg(
            *aliased_columns(n_items="count(DISTINCT form)")
        )
        common_windows_df = skew_join(
            windows_df,
            window_counts_df.where(f"n_items >= {matching.shared_by:d}"),
            ["window"],
        )
        common_by_form_df = common_windows_df.groupBy("form").agg(
            *aliased_columns(common="collect_list((start, width, n_items))")
        )
        enriched_df = forms_df.join(common_by_form_df, "form", "left")
        patterns_df = enriched_df.mapInArrow(
            partial(_build_pattern_batches, matching),
            from_arrow_schema(_PATTERN_SCHEMA),
        )
        keyed_df = with_sql_columns(
            patterns_df,
            pattern_id=f"xxhash64(pattern, budget, IF(kind = '{SHARED}', NULL, form))",
        )
        deduplicated_df = first_per_key(
            keyed_df, ["pattern_id"], ["form", "kind", "pieces"]
        )
        return cls(
            matching,
            items_df.select("item_id", "form").distinct(),
            materialize(deduplicated_df),
        )

    @property
    def pieces(self) -> DataFrame:
        """One row per ``piece``, with its ``pattern_id``, ``offset``, ``width`` and ``reach`` (maximum match length)."""
        return self.patterns.selectExpr(
            "pattern_id", "size(pattern) + budget AS reach", "inline(pieces)"
        )
