"""Tests for the conversation prefix trie against a tuple-based reference. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from filingworks.llm import prefix_trie
from filingworks.llm.perfect_hash import NOT_FOUND, PerfectHash
from filingworks.llm.prefix_trie import PrefixTrie, ShardingConfig
from tests.llm.texts import EDGE_CASE_TEXTS

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"


def build_reference_trie(rows, extra_conv_ids=()):
    conversations = {conv_id: [] for conv_id in extra_conv_ids}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is not None, turn, role or "", text or "")
        )
    conversations.pop(None, None)
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple(turn[2:] for turn in sorted(turns))
        terminal_ids[path].append(str(conv_id))
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    child_counts = {
        path: sum(bool(other) and other[:-1] == path for other in ids_by_prefix)
        for path in ids_by_prefix
    }
    word_counts = {
        path: len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for path in ids_by_prefix
    }
    nodes = []
    for path, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(path)] == path]
        n_leaves = sum(not child_counts[other] for other in subtree)
        saved_tokens = sum(
            (len(ids_by_prefix[other]) - 1) * word_counts[other] for other in subtree
        )
        parent_id = ids_by_prefix[path[:-1]][0] if path else None
        digest = sha256(",".join(terminal_ids[path]).encode()).hexdigest()
        nodes.append(
            (
                ids[0],
                len(path),
                parent_id,
                len(ids),
                child_counts[path],
                n_leaves,
                saved_tokens,
                digest,
            )
        )
    return sorted(nodes)


def report(spark, rows, **options):
    return sorted(
        PrefixTrie.of(spark.createDataFrame(rows, TURNS_SCHEMA), **options)
        .report()
        .collect()
    )


@given(
    st.sets(
        st.tuples(*[st.integers(0, 3) | st.integers(0, 2**64 - 1)] * 2), max_size=300
    ),
    st.integers(0, 300),
)
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(digests, n_known):
    known_keys, unknown_keys = np.split(
        np.array(list(digests), np.uint64).reshape(-1, 2), [n_known]
    )
    table = PerfectHash.of(known_keys)
    assert sorted(table.slots(known_keys)) == list(range(len(known_keys)))
    assert (table.slots(unknown_keys) == NOT_FOUND).all()


def test_perfect_hash_is_compact_and_rejects_duplicate_keys():
    digests = np.random.default_rng(0).integers(0, 2**64, (100_000, 2), np.uint64)
    assert PerfectHash.of(digests).bits.nbytes * 8 < 3.5 * len(digests)
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(digests[[0, 1, 0]])


def test_small_trie_matches_hand_computed_nodes(spark):
    shared_turns = [(conv_id, 0, "user", "one two three") for conv_id in (2, 9, 10)]
    rows = [
        *shared_turns,
        (9, 1, "assistant", "yes sir"),
        (10, 5, "assistant", "yes sir"),
    ]
    rows.append((4, 0, "system", "one two three"))
    empty_digest = sha256(b"").hexdigest()
    assert report(spark, rows) == [
        (2, 0, None, 4, 2, 2, 8, empty_digest),
        (2, 1, 2, 3, 1, 1, 8, sha256(b"2").hexdigest()),
        (4, 1, 2, 1, 0, 1, 0, sha256(b"4").hexdigest()),
        (9, 2, 2, 2, 0, 1, 2, sha256(b"9,10").hexdigest()),
    ]


@pytest.mark.parametrize(
    "sharding",
    [ShardingConfig(prefixes=5, band=1), ShardingConfig(prefixes=20, band=3)],
)
def test_sharded_trie_matches_reference(spark, cluster_plans, monkeypatch, sharding):
    monkeypatch.setattr("filingworks.llm.joins.BROADCAST_CELLS", 0)
    rng = random.Random(1)
    rows = [
        (
            conv_id * 1500,
            *map(rng.choice, [(None, turn, turn, turn // 2), "aaab", ("x y", "z")]),
        )
        for conv_id in range(-30, 90)
        for turn in range(rng.randint(1, 8))
    ]
    rows += [
        (conv_id, turn, "a", "x y" if turn < conv_id else "z")
        for conv_id in (40, 77, 99)
        for turn in range(90)
    ]
    assert report(spark, rows, sharding=sharding) == build_reference_trie(rows)


def test_handles_edge_cases_empty_conversations_and_conflicting_columns(spark):
    rows = [
        (conv_id, turn, None, text)
        for conv_id in (1, 2)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (5, None, "", ""),
        (5, None, "", ""),
        (None, 0, "user", "lost"),
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "'x' AS depth", "'x' AS place", "'x' AS n_words"
    )
    trie = PrefixTrie.of(
        turns, spark.createDataFrame([(0,), (0,), (1,), (None,)], "conv_id int")
    )
    assert sorted(trie.report().collect()) == build_reference_trie(rows, [0])
    assert sorted(row.conv_id for row in trie.ends.collect()) == list(range(6))


def test_empty_input_produces_no_nodes(spark):
    assert report(spark, []) == []


def test_shard_size_is_bounded_with_skewed_prefix_and_long_conversation(
    spark, monkeypatch
):
    original_tally = prefix_trie._tally

    def tally_with_size_limit(nodes, ends, band):
        if len(nodes) + len(ends) > 2000:
            raise MemoryError
        return original_tally(nodes, ends, band)

    monkeypatch.setattr(prefix_trie, "_tally", tally_with_size_limit)
    skewed_turns = spark.range(20_000).selectExpr(
        "id DIV 2 AS conv_id", "id % 2 AS turn", "'' AS role", "id % 2 * id AS text"
    )
    long_conversation = spark.range(10_000).selectExpr("-1", "id", "''", "0")
    nodes = PrefixTrie.of(
        skewed_turns.union(long_conversation),
        sharding=ShardingConfig(prefixes=500, band=50),
    ).nodes
    first_turn_nodes = nodes.where("depth = 1").select(
        "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    assert first_turn_nodes.collect() == [(-1, 10_001, 10_001, 10_001, 10_000)]


def test_raises_on_prefix_hash_collision(spark):
    zero_columns = (
        f"0L AS {name}"
        for name in "digest_high digest_low parent_high band n_words shard next_shard".split()
    )
    prefixes = spark.range(2).selectExpr(
        "id AS conv_id",
        "id AS parent_low",
        "1 AS depth",
        "true AS is_last",
        *zero_columns,
    )
    with pytest.raises(SparkRuntimeException, match="another seed"):
        prefix_trie._deduplicate_nodes(prefixes).collect()
