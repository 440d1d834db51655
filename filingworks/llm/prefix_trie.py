"""Build a trie of conversation prefixes to measure how much text prefix caching or tree batching would save.

Each prefix gets a 128-bit digest, and each distinct digest is a node. Conversations are partitioned
into shards of bounded size, and a shard holds the nodes on its conversations' paths. Within a shard, a
minimal perfect hash maps each node to a slot, counts are scatter-added into flat arrays, and subtree
totals are accumulated bottom-up through the parent slots. Summing over shards gives the full trie.

Sharding is by conversation rather than by subtree, so a common prefix is replicated across shards
instead of causing skew. Values that count once per node are counted only in its home shard, the shard
of its smallest conversation ID. Very long conversations are split into depth bands, sharded separately.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256
from itertools import batched, groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.llm.batches import make_arrow_udf, sanitize_text
from filingworks.llm.joins import join_narrow
from filingworks.llm.perfect_hash import NOT_FOUND, PerfectHash
from filingworks.llm.ragged import run_offsets
from filingworks.llm.words import TokenizedTexts
from filingworks.operators.ordered import OrderedGroups
from filingworks.scratch import materialize

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_PARENT_COLUMNS = ["parent_high", "parent_low"]
_TOTAL_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE_COLUMNS = [*_DIGEST_COLUMNS, "conv_id", "depth", "n_words"]
_IDS_PER_CHUNK = 4096


@dataclass(frozen=True)
class ShardingConfig:
    """Target number of ``prefixes`` per shard and depth levels per ``band``. Neither affects the result."""

    prefixes: int = 250_000
    band: int = 1024


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(TokenizedTexts.of(texts).counts)


def _build_turn_rows(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return one narrow row per turn, plus a header row per conversation that sorts first and holds its length.

    Text is retained only where it is needed as a tiebreaker, so the rest is never shuffled.
    """
    conv_id = F.col("conv_id").cast("long")
    rows = turns.select(
        conv_id,
        "turn",
        sanitize_text("role"),
        sanitize_text("text"),
        F.xxhash64(conv_id, "turn"),
    )
    rows = rows.toDF("conv_id", "turn", "role", "text", "place").where(
        "conv_id IS NOT NULL"
    )
    duplicate_keys = materialize(
        rows.groupBy("place")
        .agg(*aliased_columns(n_tied="count(*)"))
        .where("n_tied > 1")
    )
    messages = join_narrow(rows, duplicate_keys, ["place"], "left").select(
        "conv_id",
        "turn",
        make_arrow_udf(_count_words, "long")("text").alias("n_words"),
        *aliased_columns(
            tie="IF(n_tied > 1, struct(role, text), NULL)",
            message="unhex(sha2(concat(octet_length(role), ':', role, text), 256))",
        ),
    )
    turn_counts = rows.selectExpr("conv_id", "1L AS n_turns")
    if conv_ids is not None:
        turn_counts = turn_counts.union(
            conv_ids.select(conv_id, F.lit(0)).where("conv_id IS NOT NULL")
        )
    headers = turn_counts.groupBy("conv_id").agg(
        *aliased_columns(n_turns="sum(n_turns)")
    )
    steps = messages.unionByName(headers, allowMissingColumns=True).fillna(
        0, ["n_words", "n_turns"]
    )
    position = "struct(message IS NOT NULL AS is_turn, turn, tie, monotonically_increasing_id() AS copy)"
    return materialize(
        steps.selectExpr("* EXCEPT (turn, tie)", f"{position} AS position")
    )


def _prefixes(steps: DataFrame, seed: int) -> DataFrame:
    """Compute the prefix digest and parent digest for each conversation and ``depth``, starting at 0.

    A digest is the XOR of one hash per (depth, message) pair, so it can be computed in blocks.
    """
    with_depth = OrderedGroups.of(steps, ["conv_id"], ["position"]).running_sum(
        depth="int(position.is_turn)", length="n_turns"
    )
    turn_hashes = {
        name: f"IF(depth = 0, 0, xxhash64('{name}', {seed:d}, depth, message))"
        for name in _DIGEST_COLUMNS
    }
    parent_exprs = (
        f"{name} ^ {turn_hashes[name]} AS {parent}"
        for name, parent in zip(_DIGEST_COLUMNS, _PARENT_COLUMNS)
    )
    with_digests = replace(with_depth, order=["depth"]).running_xor(**turn_hashes).rows
    return with_digests.selectExpr(
        *_NODE_COLUMNS, *parent_exprs, "depth = length AS is_last"
    )


def _deduplicate_nodes(prefixes: DataFrame) -> DataFrame:
    """Return one row per digest, with its smallest conversation ID and the ``shards`` that need it.

    To detect hash collisions, prefixes with the same digest must have the same depth and parent.
    By induction, they are then the same prefix.
    """
    checksum = f"xxhash64(depth, {', '.join(_PARENT_COLUMNS)})"
    collision_error = (
        "raise_error('different prefixes have the same digest; use another seed')"
    )
    return prefixes.groupBy(*_DIGEST_COLUMNS).agg(
        *aliased_columns(
            **{
                name: f"min({name})"
                for name in ("depth", "band", "n_words", *_PARENT_COLUMNS)
            }
        ),
        *aliased_columns(
            conv_id=f"IF(min({checksum}) = max({checksum}), min(conv_id), {collision_error})",
            is_leaf="bool_and(is_last)",
            home="min_by(shard, conv_id)",
            shards="array_union(collect_set(shard), collect_set(next_shard) FILTER (WHERE next_shard <> shard))",
        ),
    )


def _find_band_exit_nodes(
    prefixes: DataFrame, nodes: DataFrame, band: int
) -> DataFrame:
    """Return each conversation's last node in each band, with the subtree totals carried up from its deeper bands."""
    prefix_deltas = prefixes.where("band > 0").selectExpr(
        "conv_id", "band", "0L AS n_leaves", "n_words AS saved_tokens"
    )
    node_deltas = nodes.where("band > 0").selectExpr(
        "conv_id", "band", "bigint(is_leaf)", "-n_words"
    )
    carry_columns = ["n_leaves", "saved_tokens"]
    band_totals = (
        prefix_deltas.union(node_deltas)
        .groupBy("conv_id", "band")
        .agg(*(F.sum(name).alias(name) for name in carry_columns))
    )
    suffix_sums = {
        name: f"sum({name}) OVER (PARTITION BY conv_id ORDER BY band DESC)"
        for name in carry_columns
    }
    carries = with_sql_columns(
        with_sql_columns(band_totals, **suffix_sums), band="band - 1"
    )
    boundary_nodes = prefixes.where(f"(depth + 1) % {band:d} = 0").join(
        carries, ["conv_id", "band"]
    )
    ends = prefixes.where("is_last").unionByName(
        boundary_nodes, allowMissingColumns=True
    )
    return ends.select("shard", *_DIGEST_COLUMNS, *carry_columns).fillna(0)


def _to_digest_array(table: pa.Table, columns: list[str]) -> np.ndarray:
    return np.column_stack([table[column].to_numpy() for column in columns]).view(
        np.uint64
    )


def _tally(nodes: pa.Table, ends: pa.Table, band: int) -> pa.Table:
    """Compute the partial totals for the nodes of one shard."""
    index = PerfectHash.of(digests := _to_digest_array(nodes, _DIGEST_COLUMNS))
    nodes = nodes.take(np.argsort(index.slots(digests)))
    parent_slots = index.slots(_to_digest_array(nodes, _PARENT_COLUMNS))
    end_slots = index.slots(_to_digest_array(ends, _DIGEST_COLUMNS))
    depth = nodes["depth"].to_numpy()
    in_home_shard = nodes["at_home"].to_numpy()
    parent_slots[depth == 0] = NOT_FOUND

    # Skip edges that cross a band boundary: totals from deeper bands are already carried in `ends`.
    child_slots = np.flatnonzero((parent_slots != NOT_FOUND) & (depth % band != 0))
    child_slots = child_slots[np.argsort(-(depth[child_slots] % band))]
    levels = np.split(child_slots, run_offsets(depth[child_slots] % band)[1:-1])

    def scatter_add(slots: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        np.add.at(totals := np.zeros(len(nodes), np.int64), slots, counts)
        return totals

    def accumulate_subtrees(totals: np.ndarray) -> np.ndarray:
        for level in levels:
            np.add.at(totals, parent_slots[level], totals[level])
        return totals

    n_convs = accumulate_subtrees(scatter_add(end_slots, 1))
    n_leaves = scatter_add(end_slots, ends["n_leaves"].to_numpy()) + (
        in_home_shard & nodes["is_leaf"].to_numpy()
    )
    saved_tokens = (
        scatter_add(end_slots, ends["saved_tokens"].to_numpy())
        + (n_convs - in_home_shard) * nodes["n_words"].to_numpy()
    )
    return pa.table(
        {
            **{name: nodes[name] for name in _NODE_COLUMNS},
            "parent_conv_id": pa.array(
                nodes["conv_id"].to_numpy()[parent_slots],
                mask=parent_slots == NOT_FOUND,
            ),
            "n_convs": n_convs,
            "n_children": scatter_add(parent_slots[in_home_shard & (depth > 0)], 1),
            "n_leaves": accumulate_subtrees(n_leaves),
            "saved_tokens": accumulate_subtrees(saved_tokens),
        }
    )


def _hash_node_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the SHA-256 of each node's sorted, comma-joined chunks, streaming them to bound memory use."""

    def iter_node_hashes() -> Iterator[tuple[int, int, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for digest, chunks in groupby(rows, lambda row: row[:2]):
            hasher = sha256(next(chunks)[2].encode())
            for *_, text in chunks:
                hasher.update(b"," + text.encode())
            yield *digest, hasher.hexdigest()

    for output_rows in batched(iter_node_hashes(), 10_000):
        yield pa.record_batch(
            list(map(list, zip(*output_rows))), [*_DIGEST_COLUMNS, "ends_sha256"]
        )


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie: its ``nodes``, and ``ends``, which maps each ``conv_id`` to the digest of its final node.

    A node is a distinct sequence of the first ``depth`` messages, shared by ``n_convs`` conversations.
    Each row has the node's digest, its smallest conversation ID (``conv_id``), that of its parent
    (``parent_conv_id``), ``n_children``, and the word count of its last message (``n_words``). Two columns
    aggregate over the node and its descendants: ``n_leaves`` counts leaf nodes, and ``saved_tokens`` counts
    the words that prefix sharing avoids reprocessing.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def of(
        cls,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        sharding: ShardingConfig = ShardingConfig(),
        seed: int = 0,
    ) -> Self:
        """Build the trie from ``turns``, reading only ``conv_id``, ``turn``, ``role`` and ``text``.

        Messages are ordered by ``turn`` (any orderable type, nulls first), then by role and text.
        A null role or text is treated as empty, duplicate rows count as separate messages, and rows with a
        null ``conv_id`` are ignored. Texts are compared in full. ``conv_ids`` may list additional conversations;
        those without turns belong only to the root. With no conversations there are no nodes, not even a root.
        """
        prefixes = materialize(_prefixes(_build_turn_rows(turns, conv_ids), seed))
        n_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_shards = max(4 * n_partitions, prefixes.count() // sharding.prefixes)
        band = sharding.band

        def build_shard_expr(depth_expr: str) -> str:
            return f"pmod(xxhash64(conv_id, ({depth_expr}) DIV {band:d}), {n_shards:d})"

        sharded = with_sql_columns(
            prefixes,
            band=f"depth DIV {band:d}",
            shard=build_shard_expr("depth"),
            next_shard=build_shard_expr("depth + 1"),
        )
        distinct_nodes = materialize(_deduplicate_nodes(sharded))
        replicated_nodes = with_sql_columns(distinct_nodes, shard="explode(shards)")
        partial_totals = (
            replicated_nodes.selectExpr(
                "shard",
                *_NODE_COLUMNS,
                *_PARENT_COLUMNS,
                "is_leaf",
                "shard = home AS at_home",
            )
            .groupBy("shard")
            .cogroup(
                _find_band_exit_nodes(sharded, distinct_nodes, band).groupBy("shard")
            )
            .applyInArrow(
                lambda nodes, ends: _tally(nodes, ends, band),
                ", ".join(
                    f"{name} long"
                    for name in (*_NODE_COLUMNS, "parent_conv_id", *_TOTAL_COLUMNS)
                ),
            )
        )
        aggregations = aliased_columns(
            parent_conv_id="max(parent_conv_id)",
            **{name: f"sum({name})" for name in _TOTAL_COLUMNS},
        )
        return cls(
            partial_totals.groupBy(*_NODE_COLUMNS).agg(*aggregations),
            prefixes.where("is_last").select("conv_id", *_DIGEST_COLUMNS),
        )

    def report(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined IDs of conversations ending there.

        IDs are sorted and serialized in chunks, so for a heavily duplicated conversation only the
        hashing runs in a single task.
        """
        ids_expr = (
            "array_join(CAST(sort_array(collect_list(conv_id)) AS ARRAY<STRING>), ',')"
        )
        chunks = self.ends.groupBy(
            *_DIGEST_COLUMNS, *aliased_columns(piece=f"conv_id DIV {_IDS_PER_CHUNK}")
        ).agg(*aliased_columns(ids=ids_expr))
        sorted_chunks = (
            chunks.repartition(*_DIGEST_COLUMNS)
            .sortWithinPartitions(*_DIGEST_COLUMNS, "piece")
            .drop("piece")
        )
        node_hashes = sorted_chunks.mapInArrow(
            _hash_node_chunks, "digest_high long, digest_low long, ends_sha256 string"
        )
        return self.nodes.join(node_hashes, _DIGEST_COLUMNS, "left").selectExpr(
            "conv_id",
            "depth",
            "parent_conv_id",
            *_TOTAL_COLUMNS,
            "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
        )
