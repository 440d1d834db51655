"""Detect benchmark contamination in documents using approximate string matching.

An item with an edit budget of ``k`` is split into ``k + 1`` pieces. Any occurrence leaves at least one
piece intact, so an exact search for the pieces has no false negatives. The context around each hit is
then verified with the bit-parallel edit distance of Myers (1999).

Documents are scanned once, regardless of benchmark size. The scan emits only the spans around windows
that pass a Bloom filter of the pieces. These are joined to the pieces table, and then to the patterns.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.llm.batches import CHUNK_BYTES, limit_batch_bytes, sanitize_text
from filingworks.llm.benchmark_index import (
    ITEM,
    MAX_PIECE_WIDTH,
    QUOTE,
    BenchmarkIndex,
    MatchConfig,
    PieceBloomFilter,
    iter_window_hashes,
)
from filingworks.llm.ragged import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    portions,
    concat_ranges,
    run_offsets,
)
from filingworks.llm.words import hash_strings
from filingworks.operators.keyed import first_per_key, skew_join, repartition_by_key
from filingworks.scratch import materialize, materialize_with_metrics

# Finds every 16-word quote; no excerpt matches on fewer than 13 words, the usual contamination threshold.
DEFAULT_MATCH_CONFIG = MatchConfig(excerpt_length=16)

BROADCAST_MATCHES = 500_000

_SPAN_SCHEMA = "text_key array<long>, start long, units array<long>, hits array<struct<piece: long, place: long>>"
_MATCHES_TYPE = (
    "array<struct<item_id: long, distance: int, length: int, end: int, kind: string>>"
)


def least_edit_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and the first best match's end.

    Two bit vectors, with one bit per pattern symbol, hold the positive and negative vertical deltas of the
    current column of the distance matrix, so each column takes only a few integer operations.
    """
    symbol_masks = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        if distance < best[0]:
            best = distance, end
            if not distance:
                break
    return best


def _extract_candidate_spans(
    matching: MatchConfig, pieces: PieceBloomFilter, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Extract the units around each text's hits. Nearby hits share a span of at most three times their context radius."""
    words = matching.units(docs["text"])
    units = hash_strings(words.distinct).view(np.int64)[words.codes]
    hit_arrays = [np.empty((3, 0), np.int64)]
    for width, hashes in iter_window_hashes(units, MAX_PIECE_WIDTH):
        if width in pieces.widths:
            positions, scales = pieces.passing(hashes)
            hit_arrays.append([positions, scales, hashes[positions]])
    hits = np.concatenate(hit_arrays, axis=1)
    positions, scales, hashes = hits[:, np.lexsort(hits[:2])]
    doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
    runs = run_offsets(
        scales, doc_indices, (positions - words.offsets[doc_indices]) >> scales
    )
    doc_indices = doc_indices[runs[:-1]]
    radius = 1 << scales[runs[:-1]]
    starts = np.maximum(positions[runs[:-1]] - radius, words.offsets[doc_indices])
    sizes = (
        np.minimum(positions[runs[1:] - 1] + radius, words.offsets[doc_indices + 1])
        - starts
    )
    return pa.record_batch(
        {
            "text_key": docs["text_key"].take(doc_indices),
            "start": starts - words.offsets[doc_indices],
            "units": to_list_array(
                units[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
            ),
            "hits": to_list_array(
                to_struct_array(
                    piece=hashes, place=positions - np.repeat(starts, np.diff(runs))
                ),
                runs,
            ),
        }
    )


def _iter_candidate_spans(
    matching: MatchConfig, pieces: PieceBloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in portions(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            yield _extract_candidate_spans(matching, pieces, batch[row_slice])
    pa.default_memory_pool().release_unused()


def _verify_candidates(patterns: pa.Array, surroundings: pa.Array) -> pa.Array:
    pairs = zip(
        *(
            (row.values.to_numpy().tolist() for row in column)
            for column in (patterns, surroundings)
        )
    )
    return pa.array(
        starmap(least_edit_distance, pairs),
        pa.struct({"distance": pa.int32(), "end": pa.int32()}),
    )


def _text_key(text: Column) -> Column:
    return F.array(F.xxhash64(text), F.xxhash64(F.lit(1), text)).alias("text_key")


def _candidates(docs: DataFrame, index: BenchmarkIndex, text: Column) -> DataFrame:
    """Return one row per span and pattern sharing a piece, with the ``surroundings`` that must contain any match."""
    scan_batches = partial(
        _iter_candidate_spans, index.matching, PieceBloomFilter.of(index.pieces)
    )
    scanned_df = docs.select(_text_key(text), text.alias("text")).mapInArrow(
        scan_batches, _SPAN_SCHEMA
    )
    spans_df = materialize(
        with_sql_columns(scanned_df, stretch_id="monotonically_increasing_id()")
    )
    hits_df = skew_join(
        spans_df.selectExpr("stretch_id", "inline(hits)"), index.pieces, ["piece"]
    )
    start_bounds = aliased_columns(
        low="min(place - offset)", high="max(place - offset)"
    )
    aligned_df = hits_df.groupBy("stretch_id", "pattern_id").agg(*start_bounds)
    with_patterns_df = skew_join(
        aligned_df, index.patterns.drop("pieces"), ["pattern_id"]
    )
    joined_df = repartition_by_key(spans_df.drop("hits"), ["stretch_id"]).join(
        with_patterns_df.hint("merge"), "stretch_id"
    )
    return with_sql_columns(
        with_sql_columns(joined_df, first="greatest(low - budget, 0)"),
        start="start + first",
        surroundings="slice(units, int(first + 1), int(high + size(pattern) + budget - first))",
    )


def _find_matches_by_text(
    docs: DataFrame, index: BenchmarkIndex, text: Column
) -> DataFrame:
    best_match = F.arrow_udf(_verify_candidates, "distance int, end int")(
        "pattern", "surroundings"
    )
    verified_df = (
        _candidates(docs, index, text)
        .select("*", F.inline(F.array(best_match)))
        .where("distance <= budget")
    )
    matches_df = with_sql_columns(
        verified_df, length="size(pattern)", end="int(start + end)"
    )
    order_by = [
        f"kind IN ('{ITEM}', '{QUOTE}') DESC",
        "length DESC",
        "distance",
        "end",
        "kind",
    ]
    item_matches_df = skew_join(
        first_per_key(matches_df, ["text_key", "form"], order_by), index.items, ["form"]
    )
    matches_expr = (
        "sort_array(collect_list(struct(item_id, distance, length, end, kind)))"
    )
    return item_matches_df.groupBy("text_key").agg(
        *aliased_columns(matches=matches_expr)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add ``matches``, the ``benchmark`` items (``item_id``, ``text``) found in each text, and a ``contaminated`` flag.

    Each match has the ``item_id``, its minimum edit ``distance``, the ``length`` of the matched pattern, the
    exclusive ``end`` offset in units of the first such occurrence, and its ``kind``. If only excerpts of an item
    are found, these fields describe the closest one. Only the kinds ``item`` and ``quote`` set ``contaminated``;
    ``short`` and ``shared`` are left for the caller to handle (see :class:`MatchConfig`).

    Texts are searched in full regardless of length. Null or empty documents and items match nothing. Duplicate
    items are reported once, and an item with a null id is reported with a null ``item_id``. An empty benchmark
    flags nothing, and empty ``docs`` returns no rows. Up to ``BROADCAST_MATCHES`` matches are broadcast-joined
    back to the documents; above that, a skew join on the text hash splits up heavily duplicated texts.
    """
    limit_batch_bytes(docs.sparkSession)
    text = sanitize_text(text_column)
    matches_by_text_df = _find_matches_by_text(
        docs, BenchmarkIndex.of(benchmark, matching), text
    )
    matches_df, metrics = materialize_with_metrics(
        matches_by_text_df, n="coalesce(sum(size(matches)), 0)"
    )
    keyed_docs_df = docs.select(_text_key(text), F.struct("*").alias("row"))
    if metrics["n"] <= BROADCAST_MATCHES:
        joined_df = keyed_docs_df.join(F.broadcast(matches_df), "text_key", "left")
    else:
        joined_df = skew_join(keyed_docs_df, matches_df, ["text_key"], "left")
    matches = F.coalesce("matches", F.array().cast(_MATCHES_TYPE))
    contaminated = F.arrays_overlap(matches["kind"], F.lit([ITEM, QUOTE]))
    flagged_row = (
        F.col("row")
        .withField("matches", matches)
        .withField("contaminated", contaminated)
    )
    return joined_df.select(flagged_row.alias("row")).select("row.*")
