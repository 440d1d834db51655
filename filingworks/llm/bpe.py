"""Byte-level BPE encoding and decoding from a token rank file, producing the same ids as tiktoken.

Texts are split into pieces by :mod:`filingworks.llm.pretokenizer`. Each batch's pieces are deduplicated,
and only those missing from the task's cache are merged, in one vectorized call. No shuffle is needed.
"""

import base64
import heapq
import os
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingworks.llm.batches import (
    CHUNK_BYTES,
    make_arrow_udf,
    limit_batch_bytes,
    sanitize_text,
    with_struct_fields,
)
from filingworks.llm.pretokenizer import (
    Pretokenizer,
    pretokenizer,
    find_safe_split_offsets,
)
from filingworks.llm.ragged import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    from_binary_array,
    sizes_to_offsets,
    concat_ranges,
)

_OPTIONAL_FIELD_TYPES = {"token_offsets": "array<int>", "decoded": "binary"}
_NO_RANK = np.iinfo(np.int32).max
# Vectorized merging takes one pass per merge, so longer pieces use a heap instead, one block at a time.
_LONG_PIECE_BYTES = 128
_HEAP_BLOCK_BYTES = 2048
_CACHED_PIECE_BYTES = 2 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by rank (which is also the token id), and a merge table from token pairs to ranks."""

    tokens: pa.Array
    byte_ranks: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Self:
        """Load a file with one base64 token and its rank per line; ``directory`` defaults to ``$TOKENIZER_DIR``."""
        fields = (
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes().split()
        )
        return cls.of(
            dict(
                zip(
                    map(base64.b64decode, fields[::2]),
                    map(int, fields[1::2]),
                    strict=True,
                )
            )
        )

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Self:
        """Build a vocabulary from ``ranks``, which must include all 256 single-byte tokens."""
        tokens = [None] * (max(ranks.values()) + 1)
        merges = {}
        for token, rank in ranks.items():
            tokens[rank] = token
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    merges[
                        ranks[token[:split]] * len(tokens) + ranks[token[split:]]
                    ] = rank
        return cls(
            tokens=pa.array(tokens, pa.large_binary()),
            byte_ranks=np.array([ranks[bytes([byte])] for byte in range(256)]),
            pairs=pd.Index(list(merges), dtype=np.int64),
            pair_ranks=np.array([*merges.values(), _NO_RANK]),
        )

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. The lowest-ranked pair merges first; ties go to the leftmost."""
        exact_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        long_rows = pc.binary_length(pieces).to_numpy() > _LONG_PIECE_BYTES
        exact_rows, short_rows, long_rows = map(
            np.flatnonzero,
            (exact_ids >= 0, (exact_ids < 0) & ~long_rows, (exact_ids < 0) & long_rows),
        )
        ids = [
            to_list_array(exact_ids[exact_rows], np.arange(len(exact_rows) + 1)),
            self._merge_together(pieces.take(short_rows)),
            pa.array(
                map(self._merge_in_blocks, pieces.take(long_rows).to_pylist()),
                pa.list_(pa.int32()),
            ),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([exact_rows, short_rows, long_rows]))
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[self.pairs.get_indexer(left * len(self.tokens) + right)]

    def _merge_together(self, pieces: pa.Array) -> pa.Array:
        """Merge all pieces in vectorized passes. Each pass applies every piece's best merge and emits finished pieces."""
        data, offsets = from_binary_array(pieces)
        ids = self.byte_ranks[data]
        sizes = np.diff(offsets)
        active_rows = np.arange(len(pieces))
        ranks = self._ranks(ids, np.roll(ids, -1))
        final_ids = np.zeros(len(data), np.int32)
        final_sizes = sizes.copy()
        while len(active_rows):
            bounds = sizes_to_offsets(sizes)
            ranks[bounds[1:] - 1] = _NO_RANK
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), bounds[:-1])
            done = best >> 32 == _NO_RANK
            keep_mask = np.repeat(~done, sizes)
            final_ids[concat_ranges(offsets[active_rows[done]], sizes[done])] = ids[
                ~keep_mask
            ]
            final_sizes[active_rows[done]] = sizes[done]

            merge_positions = best[~done] & 0xFFFFFFFF
            ids[merge_positions], keep_mask[merge_positions + 1] = (
                ranks[merge_positions],
                False,
            )
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            sizes = sizes[~done] - 1
            active_rows = active_rows[~done]
            merge_positions += sizes_to_offsets(sizes)[:-1] - bounds[:-1][~done]
            for left in (merge_positions - 1, merge_positions):
                ranks[left] = self._ranks(ids[left], ids.take(left + 1, mode="wrap"))
        return to_list_array(
            final_ids[concat_ranges(offsets[:-1], final_sizes)],
            sizes_to_offsets(final_sizes),
        )

    def _merge_in_blocks(self, piece: bytes) -> np.ndarray:
        """Merge a piece of any length block by block, using little more memory than its output ids.

        A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is. Each block is
        therefore merged with the last few preceding tokens, backtracking further until the boundary pair is valid.
        """
        ids, start = array("i"), 0
        for stop in range(
            _HEAP_BLOCK_BYTES, len(piece) + _HEAP_BLOCK_BYTES, _HEAP_BLOCK_BYTES
        ):
            for n_backtrack in (4 << attempt for attempt in count()):
                start -= len(self._spelled(ids[-n_backtrack:]))
                del ids[-n_backtrack:]
                block = self._merge_by_heap(piece[start:stop])
                if (
                    not ids
                    or self._merge_by_heap(
                        self._spelled(boundary_pair := [ids[-1], block[0]])
                    )
                    == boundary_pair
                ):
                    break
            ids.extend(block)
            start = stop
        return np.frombuffer(ids, np.int32)

    def _spelled(self, ids: Sequence[int]) -> bytes:
        return b"".join(self.tokens[token].as_py() for token in ids)

    @cached_property
    def _rank_by_pair(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, len(self.tokens)): rank
            for pair, rank in zip(self.pairs, self.pair_ranks.tolist())
        }

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Merge a piece using a linked list of tokens and a min-heap of candidate merges, skipping stale entries."""
        ids = [None, *self.byte_ranks[np.frombuffer(piece, np.uint8)].tolist(), None]
        get_rank = self._rank_by_pair.get
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted(
            (rank, left)
            for left, rank in enumerate(map(get_rank, pairwise(ids)))
            if rank is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank((ids[left], ids[right := next_pos[left]])) == rank:
                ids[left], ids[right], next_pos[left], prev_pos[next_pos[right]] = (
                    rank,
                    None,
                    next_pos[right],
                    left,
                )
                for pos in (prev_pos[left], left):
                    if (rank := get_rank((ids[pos], ids[next_pos[pos]]))) is not None:
                        heapq.heappush(heap, (rank, pos))
        return [token for token in ids if token is not None]


class _Encoder:
    """Per-task batch encoder that caches the token ids of pieces occurring more than once in a batch."""

    def __init__(
        self, vocabulary: Vocabulary, splitter: Pretokenizer, extras: Sequence[str]
    ):
        self.vocabulary = vocabulary
        self.splitter = splitter
        self.extras = extras
        self.known_pieces = pa.array([], pa.large_binary())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = from_binary_array(texts)
        split_offsets = (
            find_safe_split_offsets(data, CHUNK_BYTES)
            if len(data) > CHUNK_BYTES
            else (0, len(data))
        )
        ids = np.concatenate(
            [
                self._ids_of(data[a:b], text_offsets.clip(a, b) - a)
                for a, b in pairwise(split_offsets)
            ]
        )
        token_starts = sizes_to_offsets(
            pc.binary_length(self.vocabulary.tokens).take(ids).to_numpy()
        )
        bounds = np.searchsorted(token_starts, text_offsets)
        fields = {"n_tokens": np.diff(bounds), "token_ids": _pack_ids(ids, bounds)}
        if "token_offsets" in self.extras:
            relative_offsets = token_starts[:-1] - np.repeat(
                text_offsets[:-1], np.diff(bounds)
            )
            fields["token_offsets"] = to_list_array(
                relative_offsets.astype(np.int32), bounds
            )
        if "decoded" in self.extras:
            fields["decoded"] = _decode(self.vocabulary.tokens, fields["token_ids"])
        return to_struct_array(**fields)

    def _ids_of(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        encoded = to_binary_array(
            data, self.splitter.piece_offsets(data, text_offsets)
        ).dictionary_encode()
        distinct_pieces = encoded.dictionary
        codes = encoded.indices.to_numpy()
        rows = (
            pc.index_in(distinct_pieces, self.known_pieces)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = np.flatnonzero(rows < 0)
        rows[cache_misses] = len(self.known_pieces) + np.arange(len(cache_misses))
        ids = pa.concat_arrays(
            [self.known_ids, self.vocabulary.merge(distinct_pieces.take(cache_misses))]
        )
        to_cache = cache_misses[np.bincount(codes)[cache_misses] > 1]
        free_bytes = _CACHED_PIECE_BYTES - self.known_pieces.total_values_length
        to_cache = to_cache[
            pc.binary_length(distinct_pieces).to_numpy()[to_cache].cumsum()
            <= free_bytes
        ]
        self.known_pieces = pa.concat_arrays(
            [self.known_pieces, distinct_pieces.take(to_cache)]
        )
        self.known_ids = pa.concat_arrays([self.known_ids, ids.take(rows[to_cache])])
        return ids.take(rows[codes]).flatten().to_numpy()


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets).cast(
        pa.binary()
    )


def _unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = from_binary_array(packed)
    if (offsets % 4).any():
        raise ValueError("packed token ids must have four bytes each")
    return np.frombuffer(data.tobytes(), "<u4"), offsets // 4


def _decode(tokens: pa.Array, packed: pa.Array) -> pa.Array:
    ids, offsets = _unpack_ids(packed)
    token_bytes = tokens.take(pa.array(ids, mask=ids >= len(tokens))).fill_null(
        "�".encode()
    )
    data, token_offsets = from_binary_array(token_bytes)
    return to_binary_array(data, token_offsets[offsets]).cast(pa.binary())


def _to_id_lists(packed: pa.Array) -> pa.Array:
    ids, offsets = _unpack_ids(packed)
    return to_list_array(ids.astype(np.int32), offsets)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    extras: Sequence[str] = ("token_offsets",),
) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and any requested ``extras`` (``token_offsets``, ``decoded``).

    Ids are packed as little-endian unsigned 32-bit integers, the format that trainers memory-map;
    :func:`to_id_array` converts them to an array column. ``token_offsets`` holds each token's starting
    byte offset in the UTF-8 text. ``decoded`` equals the output of :func:`decode` but avoids a second
    pass. Strings that look like special tokens are encoded as ordinary text. Null or empty text yields
    no tokens, and long text is never truncated. Empty input returns an empty DataFrame.
    """
    limit_batch_bytes(docs.sparkSession)
    encoder = _Encoder(vocabulary, pretokenizer(), extras)
    extra_fields = (
        f"{name} {data_type}"
        for name, data_type in _OPTIONAL_FIELD_TYPES.items()
        if name in extras
    )
    result_type = ", ".join(["n_tokens long", "token_ids binary", *extra_fields])
    return with_struct_fields(
        docs, make_arrow_udf(encoder.encode, result_type)(sanitize_text(text_column))
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode packed ids into a binary ``decoded`` column. Null decodes to empty bytes, and unknown ids to U+FFFD."""
    limit_batch_bytes(encoded_df.sparkSession)
    decode_udf = make_arrow_udf(partial(_decode, vocabulary.tokens), "binary")
    return encoded_df.withColumn(
        "decoded", decode_udf(F.coalesce(ids_column, F.lit(b"")))
    )


def to_id_array(ids_column: str = "token_ids") -> Column:
    """Unpack token ids into an integer array. Null becomes an empty array."""
    return make_arrow_udf(_to_id_lists, "array<int>")(
        F.coalesce(ids_column, F.lit(b""))
    )


def decode_range(first: Column, stop: Column, text_column: str = "text") -> Column:
    """Return the bytes of the zero-based token range ``[first, stop)``, sliced from the text by ``token_offsets``."""
    data = sanitize_text(text_column).cast("binary")
    begin, end = (
        F.coalesce(F.get("token_offsets", token_index), F.length(data))
        for token_index in (first, stop)
    )
    return F.substring(data, begin + 1, end - begin)
