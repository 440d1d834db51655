"""A multi-index Hamming join (Norouzi, Punjani and Fleet, 2012) on signatures of b-bit symbols.

A signature is split into chunks. By the pigeonhole principle, two signatures that differ in at most
``radius`` symbols have a chunk in which at most ``chunk_errors`` differ. Each chunk is indexed once
for every combination of symbols that may differ, with those symbols masked out, so every such pair is
guaranteed to share a bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.llm.batches import rebatch_by_key
from filingworks.llm.ragged import (
    to_list_array,
    offsets_to_segment_ids,
    portions,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from filingworks.operators.keyed import skew_join, repartition_by_key

PairFilter = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]

_CELL_KEY = ["bucket", "low_tile", "high_tile"]
_RUN_KEY = [*_CELL_KEY, "tile", "home"]
_PAIRS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class SignatureLayout:
    """Bit layout of a signature: ``n_chunks`` integers, each packing ``chunk_symbols`` symbols of ``symbol_bits`` bits."""

    symbol_bits: int = 10
    chunk_symbols: int = 6
    n_chunks: int = 16
    chunk_errors: int = 1

    def __post_init__(self):
        if (
            not 0 < self.symbol_bits * self.chunk_symbols < 64
            or not 0 <= self.chunk_errors < self.chunk_symbols
        ):
            raise ValueError("a chunk must fit in 63 bits and keep at least one symbol")

    @property
    def n_symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.n_chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum distance at which two signatures are guaranteed to share a bucket. Beyond it, most still do."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    @property
    def masks(self) -> list[int]:
        """Bitmasks of the chunk bits that must match, one per combination of symbols allowed to differ."""
        symbol_masks = [
            (1 << self.symbol_bits) - 1 << position * self.symbol_bits
            for position in range(self.chunk_symbols)
        ]
        return [
            sum(subset)
            for subset in combinations(
                symbol_masks, self.chunk_symbols - self.chunk_errors
            )
        ]

    @property
    def probe_mask(self) -> int:
        """Bitmask for the low bits of a bucket, which hold its probe: the index of its (chunk, mask) pair."""
        return (1 << (self.n_chunks * len(self.masks)).bit_length()) - 1

    def pack(self, symbols: np.ndarray) -> np.ndarray:
        """Bit-pack rows of symbols into rows of chunks."""
        chunks = symbols.astype(np.int64).reshape(-1, self.n_chunks, self.chunk_symbols)
        return (chunks << np.arange(self.chunk_symbols) * self.symbol_bits).sum(axis=2)

    def distances(self, xor_chunks: np.ndarray) -> np.ndarray:
        """Count the non-zero symbols in each row of XORed chunks by carrying any set low bit into the symbol's top bit."""
        ones = sum(
            1 << position * self.symbol_bits for position in range(self.chunk_symbols)
        )
        top_bits = ones << self.symbol_bits - 1
        return np.bitwise_count(
            ((xor_chunks & top_bits - ones) + (top_bits - ones) | xor_chunks) & top_bits
        ).sum(axis=1)

    def first_probes(self, xor_chunks: np.ndarray) -> np.ndarray:
        """Return, for each row of XORed chunks, the lowest probe on which the two signatures match."""
        is_match = xor_chunks[:, :, None] & np.array(self.masks) == 0
        return is_match.reshape(
            len(xor_chunks), self.n_chunks * len(self.masks)
        ).argmax(axis=1)


def find_shared_buckets(signatures_df: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Map rows of unique ``id`` and ``signature`` to each ``bucket`` they share with another row, with its ``bucket_size``."""
    n_masks = len(layout.masks)
    masks_sql = ", ".join(f"{mask}L" for mask in layout.masks)
    masked_chunk = (
        f"signature[int(probe DIV {n_masks})] & array({masks_sql})[probe % {n_masks}]"
    )
    postings_df = (
        repartition_by_key(signatures_df.select("id", "signature"), ["id"])
        .selectExpr(
            "*", f"explode(sequence(0, {layout.n_chunks * n_masks - 1})) AS probe"
        )
        .selectExpr(
            "id", f"xxhash64({masked_chunk}) & ~{layout.probe_mask}L | probe AS bucket"
        )
    )
    sizes_df = (
        postings_df.groupBy("bucket")
        .agg(*aliased_columns(bucket_size="count(*)"))
        .where("bucket_size > 1")
    )
    # As in ``skew_join``, a derived join key lets Spark split a skewed bucket, but this one adds no bytes to the postings.
    sizes_df = sizes_df.selectExpr("bucket ^ 1 AS flipped", "bucket_size")
    return postings_df.join(sizes_df, F.expr("bucket = flipped ^ 1")).drop("flipped")


def _assign_cells(postings: DataFrame, members: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition the members of each multi-group bucket into tiles, and replicate them to cells (pairs of tiles).

    In a bucket larger than one tile, the largest group gets dedicated tiles that are not paired
    with each other. The cost of a bucket dominated by one group is thus roughly linear in its size.
    """
    grouped_df = skew_join(
        postings.select("bucket", "id"), members.select("id", "group"), ["id"]
    )
    bucket_stats_df = (
        grouped_df.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(*aliased_columns(total="sum(count)", largest="max(struct(count, group))"))
        .where("largest.count < total")
        .selectExpr("*", f"IF(total > {tile_size:d}, largest.count, 0) AS apart")
        .selectExpr(
            "bucket",
            "IF(apart > 0, largest.group, NULL) AS main_group",
            f"int(ceil(apart / {tile_size:d})) AS n_main",
            f"int(ceil((total - apart) / {tile_size:d})) AS n_mixed",
        )
    )
    tiled_df = skew_join(grouped_df, bucket_stats_df, ["bucket"]).selectExpr(
        "bucket",
        "id",
        "IF(group <=> main_group, n_mixed + pmod(hash(id), n_main), pmod(hash(id), n_mixed)) AS tile",
        "explode(sequence(0, n_mixed - 1 + IF(group <=> main_group, 0, n_main))) AS other_tile",
    )
    cells_df = with_sql_columns(
        tiled_df,
        low_tile="least(tile, other_tile)",
        high_tile="greatest(tile, other_tile)",
    )
    return repartition_by_key(
        skew_join(cells_df.drop("other_tile"), members, ["id"]), _CELL_KEY
    ).sortWithinPartitions(*_RUN_KEY, "id")


def _iter_row_run_pairs(
    cells: pa.RecordBatch, runs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches pairing each row with each of the ``runs`` in its cell's other tile, or its own if there is only one."""
    bucket, low, high, tile = (cells[name].to_numpy() for name in (*_CELL_KEY, "tile"))
    offsets = run_offsets(bucket, low, high)
    cell_ids = offsets_to_segment_ids(offsets)
    rows = np.arange(len(cells))
    tile_boundaries = (offsets[:-1] + segment_sums(tile == low, offsets))[cell_ids]
    first_runs = runs.searchsorted(
        np.where(tile == high, offsets[cell_ids], tile_boundaries)
    )
    counts = (
        runs.searchsorted(
            np.where(tile == high, tile_boundaries, offsets[cell_ids + 1])
        )
        - first_runs
    )
    for row_slice in portions(counts, _PAIRS_PER_CHUNK):
        yield np.repeat(rows[row_slice], counts[row_slice]), concat_ranges(
            first_runs[row_slice], counts[row_slice]
        )


def _xor_signatures(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    signatures = batch["signature"].flatten().to_numpy().reshape(len(batch), -1)
    return signatures[left] ^ signatures[right]


@dataclass(frozen=True)
class MatchCriteria:
    """Two rows match if their signatures differ in at most ``max_distance`` symbols and they pass the ``admissible`` filter."""

    layout: SignatureLayout
    max_distance: int
    admissible: PairFilter | None = None

    def holds(
        self, batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the pairs of row indices that match."""
        is_match = (
            self.admissible(batch, left, right)
            if self.admissible
            else np.ones(len(left), bool)
        )
        is_match[is_match] = (
            self.layout.distances(
                _xor_signatures(batch, left[is_match], right[is_match])
            )
            <= self.max_distance
        )
        return is_match


def _find_first_matches(
    closeness: MatchCriteria, cells: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches pairing each row with its first match in each ``home``. In a dense cluster, the search exits early."""
    groups = cells["group"].to_numpy()
    probes = cells["bucket"].to_numpy() & closeness.layout.probe_mask
    runs = run_offsets(*(cells[name].to_numpy() for name in _RUN_KEY))
    is_singleton = (np.diff(runs) == 1)[offsets_to_segment_ids(runs)]
    for rows, run_ids in _iter_row_run_pairs(cells, runs):
        candidates = runs[run_ids]
        stops = runs[run_ids + 1]
        while len(rows):
            is_match = groups[rows] != groups[candidates]
            is_match[is_match] = closeness.holds(
                cells, rows[is_match], candidates[is_match]
            )
            left, right = rows[is_match], candidates[is_match]
            # A pair may share many buckets. Emit it only from the first, unless it represents other pairs in its runs.
            is_duplicate = is_singleton[left] & is_singleton[right]
            first_probes = closeness.layout.first_probes(
                _xor_signatures(cells, left[is_duplicate], right[is_duplicate])
            )
            is_duplicate[is_duplicate] = first_probes != probes[left[is_duplicate]]
            yield left[~is_duplicate], right[~is_duplicate]
            is_pending = ~is_match & (candidates + 1 < stops)
            rows = rows[is_pending]
            candidates = candidates[is_pending] + 1
            stops = stops[is_pending]


def _compare_cells(
    closeness: MatchCriteria, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells in rebatch_by_key(batches, _CELL_KEY):
        ids = cells["id"].to_numpy()
        homes, home_codes = np.unique(cells["home"].to_numpy(), return_inverse=True)
        match_keys = [
            left * len(homes) + home_codes[right]
            for left, right in _find_first_matches(closeness, cells)
        ]
        if not match_keys:
            continue
        rows, partner_codes = np.divmod(
            np.unique(np.concatenate(match_keys)), len(homes)
        )
        order = np.lexsort((partner_codes, home_codes[rows]))
        home = homes[home_codes[rows[order]]]
        partner_home = homes[partner_codes[order]]
        runs = run_offsets(home, partner_home)
        key_columns = {"home": home[runs[:-1]], "partner_home": partner_home[runs[:-1]]}
        yield pa.record_batch(
            key_columns | {"ids": to_list_array(ids[rows[order]], runs)}
        )


def hamming_join(
    postings: DataFrame,
    members: DataFrame,
    closeness: MatchCriteria,
    tile_size: int = 2048,
) -> DataFrame:
    """Find all matching pairs from different groups that share a bucket, aggregated by their ``home`` values.

    ``postings`` comes from :func:`find_shared_buckets`. ``members`` has a unique ``id``, the ``signature``,
    a ``group`` whose internal pairs are excluded, a ``home`` to aggregate by, and any columns ``closeness``
    reads. Both inputs are read more than once and should be materialized.

    Each output row lists the ``ids`` in a ``home`` that have a match in ``partner_home``. If every member
    is its own ``home``, each pair appears once in each direction. Otherwise, pairs within a dense cluster
    are neither enumerated nor exhaustively compared, and an id may be listed more than once. No task
    holds more than about two tiles of a bucket.
    """
    cells_df = _assign_cells(postings, members, tile_size)
    return cells_df.mapInArrow(
        partial(_compare_cells, closeness),
        "home long, partner_home long, ids array<long>",
    )
