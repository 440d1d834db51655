"""Word shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from filingworks.llm.hamming import SignatureLayout
from filingworks.llm.ragged import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    portions,
)
from filingworks.llm.words import TokenizedTexts, hash_strings, mix_hashes

SHINGLE_SET_TYPE = "n_shingles long, digest binary, shingles array<long>"
SKETCH_TYPE = "n_shingles long, digest binary, signature array<long>"

# Sized so that a chunk of hashes stays in the CPU cache while all permutations are applied.
_SHINGLES_PER_CHUNK = 1 << 15


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, as flat values and offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes, is_shingle = words.windows(width, hash_strings(words.distinct))
    is_shingle[words.offsets[:-1][words.counts > 0]] = True
    hashes = hashes[is_shingle]
    offsets = sizes_to_offsets(is_shingle)[words.offsets]
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[:-1][words.counts > 0]] = True
    return hashes[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]


def _size_and_digest(hashes: np.ndarray, offsets: np.ndarray) -> dict:
    digests = map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1]))
    return {"n_shingles": np.diff(offsets), "digest": pa.array(digests, pa.binary())}


def full_sets(width: int, texts: pa.Array) -> pa.Array:
    """Return each text's shingle set along with its size and 128-bit digest."""
    hashes, offsets = compute_shingle_sets(texts, width)
    return to_struct_array(
        **_size_and_digest(hashes, offsets),
        shingles=to_list_array(hashes.view(np.int64), offsets)
    )


def sketches(width: int, layout: SignatureLayout, texts: pa.Array) -> pa.Array:
    """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
    hashes, offsets = compute_shingle_sets(texts, width)
    sizes = np.diff(offsets)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    permutations = np.random.PCG64(0).random_raw(layout.n_symbols) | np.uint64(1)
    min_hashes = np.zeros((len(texts), layout.n_symbols), np.uint64)
    for rows in (
        non_empty_rows[batch]
        for batch in portions(sizes[non_empty_rows], _SHINGLES_PER_CHUNK)
    ):
        batch_hashes, starts = (
            hashes[offsets[rows[0]] : offsets[rows[-1] + 1]],
            offsets[rows] - offsets[rows[0]],
        )
        min_hashes[rows] = np.column_stack(
            [
                np.minimum.reduceat(batch_hashes * multiplier, starts)
                for multiplier in permutations
            ]
        )
    chunks = layout.pack(mix_hashes(min_hashes) >> np.uint64(64 - layout.symbol_bits))
    signatures = to_list_array(
        chunks.ravel(), np.arange(len(texts) + 1) * layout.n_chunks
    )
    return to_struct_array(**_size_and_digest(hashes, offsets), signature=signatures)


def _binomial_tail_probability(
    max_errors: int, n_symbols: int, similarity: float
) -> float:
    return sum(
        comb(n_symbols, n_errors)
        * (1 - similarity) ** n_errors
        * similarity ** (n_symbols - n_errors)
        for n_errors in range(max_errors + 1, n_symbols + 1)
    )


def compute_distance_limit(
    layout: SignatureLayout, similarity: float, max_miss_rate: float = 1e-6
) -> int:
    """Return the smallest signature distance that sets of this similarity exceed with probability below ``max_miss_rate``.

    The result is never less than ``layout.radius``.
    """
    distances = range(layout.radius, layout.n_symbols + 1)
    return next(
        limit
        for limit in distances
        if _binomial_tail_probability(limit, layout.n_symbols, similarity)
        < max_miss_rate
    )


def miss_probability(layout: SignatureLayout, similarity: float) -> float:
    """Return an upper bound on the probability that two sets of this similarity share no bucket or exceed the distance limit."""
    no_bucket_prob = (
        _binomial_tail_probability(
            layout.chunk_errors, layout.chunk_symbols, similarity
        )
        ** layout.n_chunks
    )
    return no_bucket_prob + _binomial_tail_probability(
        compute_distance_limit(layout, similarity), layout.n_symbols, similarity
    )
