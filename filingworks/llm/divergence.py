"""Vocabulary divergence between each source and its peers, and the most distinctive terms of each source.

A group is a (language, source) pair. It assigns each term in its language's vocabulary a smoothed share ``p`` in
parts per billion. Its chi-square distance to a peer with shares ``q`` is ``sum((p - q)^2 / q)``, in integer arithmetic.

Most terms are absent from most groups, where they take the group's baseline share. Each distance is therefore
initialized as if the two groups had no terms in common, then corrected for the shared terms. These are found
as in Gustavson's sparse matrix product (1978): a group looks up its terms in an inverted index and adds
into a dense accumulator with one entry per peer. Pairs of postings are never materialized as rows.

The product is partitioned into tiles, each covering two blocks of sources and one shard of the terms, so that
task size stays bounded for large sources, common terms and languages with very many sources.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.llm.batches import CHUNK_BYTES, sanitize_text
from filingworks.llm.ragged import (
    to_binary_array,
    from_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    portions,
    concat_ranges,
)
from filingworks.llm.words import TokenizedTexts
from filingworks.operators.keyed import skew_join, top_k_per_key
from filingworks.scratch import materialize

SCALE = 1_000_000_000

_GROUP_KEY = ["lang", "source"]
_TILE_KEY = ["lang", "low_block", "high_block", "shard"]
_COUNTS_PER_FLUSH = 1_000_000

# Byte lookup table: lowercases ASCII letters, preserves non-ASCII bytes, and maps all other ASCII to a space.
_TERM_BYTE_MAP = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 32
        for byte in range(256)
    ],
    "u1",
)


def _count_batch_terms(docs: pa.RecordBatch) -> pa.Table:
    data, offsets = from_binary_array(docs["text"])
    terms = TokenizedTexts.of(
        to_binary_array(_TERM_BYTE_MAP[data], offsets).view(pa.large_string())
    )
    lang, source = (
        docs[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in _GROUP_KEY
    )
    _, first_rows, group_ids = np.unique(
        lang << 32 | source, return_index=True, return_inverse=True
    )
    doc_term_keys, counts = np.unique(
        offsets_to_segment_ids(terms.offsets) << 32 | terms.codes, return_counts=True
    )
    group_term_keys, posting_ids = np.unique(
        group_ids[doc_term_keys >> 32] << 32 | doc_term_keys & 0xFFFFFFFF,
        return_inverse=True,
    )
    return pa.table(
        {
            **{
                name: docs[name].take(first_rows[group_term_keys >> 32])
                for name in _GROUP_KEY
            },
            "term": terms.distinct.take(group_term_keys & 0xFFFFFFFF).cast(pa.string()),
            "count": np.bincount(posting_ids, counts).astype(np.int64),
            "n_docs": np.bincount(posting_ids),
        }
    )


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        postings = pa.concat_tables(tables).group_by(
            [*_GROUP_KEY, "term"], use_threads=False
        )
        totals = postings.aggregate([("count", "sum"), ("n_docs", "sum")])
        return totals.rename_columns(tables[0].column_names).to_batches()

    buffer = []
    for batch in batches:
        for row_slice in portions(
            pc.binary_length(batch["text"]).to_numpy(), 2 * CHUNK_BYTES
        ):
            buffer.append(_count_batch_terms(batch[row_slice]))
            if sum(map(len, buffer)) >= _COUNTS_PER_FLUSH:
                yield from merge_counts(buffer)
                buffer = []
    if buffer:
        yield from merge_counts(buffer)
    pa.default_memory_pool().release_unused()


def compute_term_counts(docs: DataFrame) -> DataFrame:
    """Return the term frequency ``count`` and document frequency ``n_docs`` per ``lang``, ``source`` and ``term``.

    A term is a run of ASCII letters and non-ASCII characters. Only A to Z are lowercased.
    """
    sanitized_df = docs.select(
        *(sanitize_text(name).alias(name) for name in (*_GROUP_KEY, "text"))
    )
    partial_df = sanitized_df.mapInArrow(
        _count_partition_terms,
        "lang string, source string, term string, count long, n_docs long",
    )
    return partial_df.groupBy(*_GROUP_KEY, "term").agg(
        *aliased_columns(count="sum(count)", n_docs="sum(n_docs)")
    )


def _smoothed_share(count: str, total: str) -> str:
    """Build the SQL for a share with add-one smoothing. The result is at least 1 and exact for counts of any size."""
    return f"1 + CAST({count} + 1 AS DECIMAL(20)) * {SCALE} DIV greatest({total} + n_terms, 1)"


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


@dataclass(frozen=True)
class _Block:
    """A tile's postings for one block of groups, sorted by group. Groups are indexed from 0 within the block."""

    numbers: np.ndarray
    baselines: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, groups: pa.Table, postings: pa.Table) -> Self:
        """Slice out the postings of consecutive ``groups``. Both tables must be sorted by ``group_no``."""
        group_nos = groups["group_no"].to_numpy()
        offsets = np.searchsorted(
            postings["group_no"].to_numpy(), [*group_nos, group_nos[-1] + 1]
        )
        block_postings = postings[offsets[0] : offsets[-1]]
        baselines = groups["baseline"].to_numpy()
        return cls(
            group_nos,
            baselines,
            offsets - offsets[0],
            block_postings["term"].to_numpy(),
            block_postings["share"].to_numpy(),
        )

    def rows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each group's baseline, terms and shares."""
        for baseline, start, stop in zip(
            self.baselines, self.offsets, self.offsets[1:]
        ):
            yield baseline, self.terms[start:stop], self.shares[start:stop]


def _compute_disjoint_distances(
    groups: _Block, peers: _Block, n_terms: int
) -> np.ndarray:
    """Compute distances over ``n_terms`` terms, assuming disjoint vocabularies. Each distinct share is evaluated once."""
    both_absent = _chi_square_term(groups.baselines[:, None], peers.baselines)
    distances = (
        n_terms - np.diff(groups.offsets)[:, None] - np.diff(peers.offsets)
    ) * both_absent
    for row, (_, _, shares) in enumerate(groups.rows()):
        values, counts = np.unique(shares, return_counts=True)
        distances[row] += counts @ _chi_square_term(values[:, None], peers.baselines)
    for column, (_, _, shares) in enumerate(peers.rows()):
        values, counts = np.unique(shares, return_counts=True)
        distances[:, column] += (
            _chi_square_term(groups.baselines[:, None], values) @ counts
        )
    return distances


def _accumulate_distances(
    groups: _Block, peers: _Block, n_terms: int, n_codes: int
) -> Iterator[np.ndarray]:
    """Yield each group's accumulated distances to the peers."""
    term_order = np.argsort(peers.terms, kind="stable")
    posting_peers = offsets_to_segment_ids(peers.offsets)[term_order]
    posting_shares = peers.shares[term_order]
    n_postings = np.bincount(peers.terms, minlength=n_codes)
    starts = sizes_to_offsets(n_postings)
    for accumulator, (baseline, terms, shares) in zip(
        _compute_disjoint_distances(groups, peers, n_terms), groups.rows()
    ):
        matches = concat_ranges(starts[terms], n_postings[terms])
        p = np.repeat(shares, n_postings[terms])
        q = posting_shares[matches]
        peer = posting_peers[matches]
        disjoint_part = (
            _chi_square_term(p, peers.baselines[peer])
            + _chi_square_term(baseline, q)
            - _chi_square_term(baseline, peers.baselines)[peer]
        )
        np.add.at(accumulator, peer, _chi_square_term(p, q) - disjoint_part)
        yield accumulator


def _compute_tile_distances(
    tile: tuple, groups: pa.Table, postings: pa.Table
) -> pa.Table:
    """Compute one term shard's contribution to the distances between two blocks, in both directions."""
    _, low_block, high_block, shard = (value.as_py() for value in tile)
    codes = postings["term"].combine_chunks().dictionary_encode()
    encoded = (
        postings.select(["group_no", "share"])
        .append_column("term", codes.indices)
        .sort_by("group_no")
    )
    groups = groups.sort_by("group_no")
    low, high = (
        _Block.of(groups.filter(pc.equal(groups["block"], block)), encoded)
        for block in (low_block, high_block)
    )
    # Shard 0 counts every term as absent on both sides; each shard then corrects for the terms in its own postings.
    n_terms = 0 if shard else groups["n_terms"][0].as_py()
    rows = [
        {
            "group_no": int(group_no),
            "first_peer": int(peers.numbers[0]),
            "distances": accumulator,
        }
        for block, peers in (
            [(low, low)] if low_block == high_block else [(low, high), (high, low)]
        )
        for group_no, accumulator in zip(
            block.numbers,
            _accumulate_distances(block, peers, n_terms, len(codes.dictionary)),
        )
    ]
    return pa.Table.from_pylist(rows).append_column(
        "lang", pa.repeat(tile[0], len(rows))
    )


@dataclass(frozen=True)
class TilingConfig:
    """Maximum ``sources`` per block and approximate maximum ``postings`` per tile. Neither affects the distances."""

    sources: int = 256
    postings: int = 250_000


@dataclass(frozen=True)
class SourceProfiles:
    """Term distributions: ``groups`` lists each (language, source), and ``postings`` the ``share`` of its retained terms."""

    groups: DataFrame
    postings: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, min_docs: int = 3) -> Self:
        """Count terms in ``text`` by ``lang`` and ``source``, keeping those in at least ``min_docs`` documents of a language.

        Other columns are ignored, and nulls in these three are treated as empty strings. Texts are never
        truncated, and duplicate rows count as separate documents. A group without terms still gets
        distances. Empty input produces no groups and empty reports.
        """
        term_window = "OVER (PARTITION BY xxhash64(lang, term), lang, term)"
        counts_df = with_sql_columns(
            compute_term_counts(docs),
            lang_count=f"sum(count) {term_window}",
            n_docs=f"sum(n_docs) {term_window}",
        )
        counts_df = with_sql_columns(
            counts_df, is_first=f"source = min(source) {term_window}"
        )
        frequent_df = materialize(
            counts_df.where(f"n_docs >= {min_docs:d}").drop("n_docs")
        )

        group_keys_df = docs.select(
            *(sanitize_text(name).alias(name) for name in _GROUP_KEY)
        )
        size_aggs = aliased_columns(
            total="coalesce(sum(count), 0)",
            n_postings="count(count)",
            n_first="count_if(is_first)",
        )
        totals_df = (
            frequent_df.unionByName(group_keys_df, allowMissingColumns=True)
            .groupBy(*_GROUP_KEY)
            .agg(*size_aggs)
        )
        numbered_df = with_sql_columns(
            totals_df,
            group_no="bigint(row_number() OVER (PARTITION BY lang ORDER BY n_postings, source)) - 1",
            n_terms="sum(n_first) OVER (PARTITION BY lang)",
            lang_total="sum(total) OVER (PARTITION BY lang)",
        )
        groups_df = materialize(
            with_sql_columns(numbered_df, baseline=_smoothed_share("0", "total")).drop(
                "n_first"
            )
        )
        share_cols = aliased_columns(
            share=_smoothed_share("count", "total"),
            lang_share=_smoothed_share("lang_count", "lang_total"),
        )
        return cls(
            groups_df,
            skew_join(frequent_df, groups_df, _GROUP_KEY).select(
                *_GROUP_KEY, "group_no", "term", "count", *share_cols
            ),
        )

    def distances(self, tiling: TilingConfig = TilingConfig()) -> DataFrame:
        """Return each group's ``distance`` to every ``peer`` source in its language, with a ``rank``, farthest first.

        Ties are broken by peer name. If a language has no retained terms, all its distances are 0.
        """
        block_expr = f"group_no DIV {tiling.sources:d}"
        blocks_df = self.groups.groupBy("lang", *aliased_columns(block=block_expr)).agg(
            *aliased_columns(size="sum(n_postings)")
        )
        sizes_df = materialize(
            blocks_df.groupBy("lang").agg(
                *aliased_columns(sizes="sort_array(collect_list((block, size))).size")
            )
        )

        def assign_tiles(df: DataFrame, shard_expr: str, *columns: str) -> DataFrame:
            exploded_df = skew_join(df, sizes_df, ["lang"]).selectExpr(
                "*", f"{block_expr} AS block", "posexplode(sizes) AS (other, n)"
            )
            paired_df = with_sql_columns(
                exploded_df,
                low_block="least(block, other)",
                high_block="greatest(block, other)",
                n_shards=f"1 + (n + IF(block = other, 0, sizes[int(block)])) DIV {tiling.postings:d}",
            )
            return (
                with_sql_columns(paired_df, shard=shard_expr)
                .select(*_TILE_KEY, *columns)
                .toDF(*_TILE_KEY, *columns)
            )

        groups_df = assign_tiles(
            self.groups,
            "explode(sequence(0, n_shards - 1))",
            "block",
            "group_no",
            "baseline",
            "n_terms",
        )
        postings_df = assign_tiles(
            self.postings, "pmod(xxhash64(term), n_shards)", "group_no", "term", "share"
        )
        accumulators_df = (
            groups_df.groupBy(*_TILE_KEY)
            .cogroup(postings_df.groupBy(*_TILE_KEY))
            .applyInArrow(
                _compute_tile_distances,
                "group_no long, first_peer long, distances array<long>, lang string",
            )
        )
        pairs_df = (
            accumulators_df.selectExpr("*", "posexplode(distances) AS (place, part)")
            .groupBy("lang", "group_no", *aliased_columns(peer_no="first_peer + place"))
            .agg(*aliased_columns(distance="sum(part)"))
            .where("group_no <> peer_no")
            .join(
                self.groups.select("lang", "group_no", "source"), ["lang", "group_no"]
            )
            .join(
                self.groups.selectExpr("lang", "group_no AS peer_no", "source AS peer"),
                ["lang", "peer_no"],
            )
        )
        rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY distance DESC, peer) AS rank"
        return pairs_df.selectExpr(*_GROUP_KEY, "peer", "distance", rank_expr)

    def telling_terms(self, k: int = 200) -> DataFrame:
        """Return each group's ``k`` most overrepresented terms relative to its language, with ``excess`` and ``rank``.

        Ties are broken by the byte order of the term.
        """
        overrepresented_df = self.postings.where("share > lang_share")
        scored_df = with_sql_columns(
            overrepresented_df,
            excess="(share - lang_share) * (share - lang_share) DIV lang_share",
        )
        return top_k_per_key(
            scored_df.drop("group_no"), _GROUP_KEY, ["excess DESC", "term"], k, "rank"
        )
