import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from filingworks.llm.hamming import (
    MatchCriteria,
    SignatureLayout,
    hamming_join,
    find_shared_buckets,
)
from filingworks.llm.minhash import miss_probability, sketches
from filingworks.llm.near_duplicates import (
    NearDuplicateDetector,
    _compute_intersection_sizes,
)
from filingworks.llm.queries import near_duplicate_groups
from tests.compare import assert_matches_spec, records, read_table_records
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_prose,
    generate_words,
)


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_near_duplicates(texts):
    shingle_sets, component_ids = list(map(shingles, texts)), list(range(len(texts)))
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in enumerate(shingle_sets):
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if component_ids[a] != component_ids[b] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 75 * len(shingle_sets[a] | shingle_sets[b]):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if old_id == max_id else old_id for old_id in component_ids
            ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(doc_shingles),
            "component_id": component_id,
            "kept": component_id == doc_id,
        }
        for doc_id, (doc_shingles, component_id) in enumerate(
            zip(shingle_sets, component_ids)
        )
    ]


@pytest.mark.parametrize(
    "layout",
    [SignatureLayout(), SignatureLayout(1, 12, 3, 2), SignatureLayout(4, 3, 5, 0)],
    ids=str,
)
def test_hamming_join_finds_every_pair_within_the_radius_once(spark, layout):
    rng = np.random.default_rng(0)
    symbols = np.repeat(
        rng.integers(1 << layout.symbol_bits, size=(4, layout.n_symbols)), 30, axis=0
    )
    symbols ^= rng.random(symbols.shape) < 0.55 * layout.radius / layout.n_symbols
    # Worst case: every chunk except the first exceeds the per-chunk error limit by one.
    worst_case_mask = (
        np.arange(layout.n_symbols) % layout.chunk_symbols <= layout.chunk_errors
    )
    symbols[1] = symbols[0] ^ (worst_case_mask & (np.arange(layout.n_symbols) > 0))
    table = pa.table(
        {"id": range(len(symbols)), "signature": list(layout.pack(symbols))}
    )
    members = spark.createDataFrame(table).selectExpr(
        "*", "IF(id % 30 > 14, -1, id) AS group", "id AS home"
    )

    rows = records(
        hamming_join(
            find_shared_buckets(members, layout),
            members,
            MatchCriteria(layout, layout.radius),
            tile_size=4,
        )
    )
    actual = sorted(
        (a, row["partner_home"])
        for row in rows
        for a in row["ids"]
        if a < row["partner_home"]
    )
    pairs_within_radius = [
        (a, b)
        for a, b in combinations(range(len(symbols)), 2)
        if (symbols[a] != symbols[b]).sum() <= layout.radius
    ]
    assert (
        actual == [(a, b) for a, b in pairs_within_radius if min(a % 30, b % 30) <= 14]
        and (0, 1) in actual
    )
    assert actual == sorted(
        (row["partner_home"], b)
        for row in rows
        for b in row["ids"]
        if b > row["partner_home"]
    )


@pytest.mark.parametrize("n_words", [8, 404])
def test_signature_distance_is_binomial_for_short_and_long_texts(n_words):
    layout = SignatureLayout()
    prefix_length = 4 + (n_words - 4) * 3 // 4
    texts = [
        " ".join(generate_words(seed, n_words)[:n])
        for seed in range(1500)
        for n in (n_words, prefix_length)
    ]
    signatures = np.array(
        sketches(5, layout, pa.array(texts)).field("signature").to_pylist()
    )
    distances = layout.distances(signatures[::2] ^ signatures[1::2])
    assert distances.mean() == pytest.approx(96 * 0.25, abs=0.4)
    assert distances.var() == pytest.approx(96 * 0.25 * 0.75, rel=0.12)
    assert miss_probability(layout, 0.75) < 6e-6


def test_groups_match_brute_force_with_skewed_buckets_split_across_tiles(
    spark, cluster_plans
):
    base = generate_prose("base", 150)
    boilerplate = generate_prose("boilerplate", 80)
    chain_words = generate_words("chain", 400)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        apply_random_edits(EDGE_CASE_TEXTS[-1], 0, 500),
        *(apply_random_edits(base, seed, seed % 9) for seed in range(300)),
        *(
            apply_random_edits(generate_prose("absent", 150), seed, 3)
            for seed in range(120)
        ),
        *(
            f"{boilerplate} {generate_prose(seed, 5 + seed % 40)}"
            for seed in range(150)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(" ".join(generate_words("at", 8)[:n]) for n in (7, 8)),
        *(" ".join(generate_words("below", 104)[:n]) for n in (78, 104)),
        *["Two  Words", "two\nwords", "TWO words more", "É a", "é a"],
        *[generate_prose("copy", 40)] * 300,
    ]
    random.Random(0).shuffle(texts)
    docs = documents(spark, texts, id="clash", digest="clash", kept="clash")
    assert collect_sorted_by_id(
        NearDuplicateDetector(tile_size=16, home_shingles=3000).groups(docs)
    ) == brute_force_near_duplicates(texts)


def test_hamming_join_returns_all_matching_ids_per_partner_home(spark):
    layout = SignatureLayout()
    rng = np.random.default_rng(0)
    symbols = rng.integers(1024, size=(200, layout.n_symbols)) * (
        rng.random((200, layout.n_symbols)) < 0.23
    )
    table = pa.table({"id": range(200), "signature": list(layout.pack(symbols))})
    members = spark.createDataFrame(table).selectExpr(
        "*", "id DIV 3 AS group", "IF(id < 30, id, id % 7) AS home"
    )
    rows = records(
        hamming_join(
            find_shared_buckets(members, layout),
            members,
            MatchCriteria(layout, layout.radius),
            32,
        )
    )
    pairs_within_radius = np.argwhere(
        (symbols[:, None] != symbols).sum(axis=2) <= layout.radius
    )
    expected = {
        (a, b if b < 30 else b % 7)
        for a, b in pairs_within_radius.tolist()
        if a // 3 != b // 3
    }
    assert {
        (a, row["partner_home"]) for row in rows for a in row["ids"]
    } == expected and 500 < len(expected) < 2000


def test_intersection_sizes_are_exact_across_shingle_batches(monkeypatch):
    monkeypatch.setattr("filingworks.llm.near_duplicates._FLAGS_AT_ONCE", 100)
    shingle_sets = [
        random.Random(size).sample(range(300), size)
        for size in (1, 5, 90, 200, 300, 40)
    ]
    expected = [
        [len({*left} & {*right}) for right in shingle_sets[2:]]
        for left in shingle_sets[:2]
    ]
    assert (
        _compute_intersection_sizes(
            pa.array(shingle_sets), slice(2), slice(2, None)
        ).tolist()
        == expected
    )
    assert _compute_intersection_sizes(
        pa.array([[1], [2]]), slice(1), slice(1, None)
    ).tolist() == [[0]]


def test_finds_rare_matches_among_templated_pages_just_below_threshold(spark):
    rng = random.Random(0)
    template = generate_words("template", 400)
    texts = [
        " ".join(
            f"slot{rng.randrange(8)}" if i % 20 == 10 else word
            for i, word in enumerate(template)
        )
        for _ in range(400)
    ]
    expected = brute_force_near_duplicates(texts)
    assert 5 < sum(not row["kept"] for row in expected) < 100
    assert (
        collect_sorted_by_id(
            NearDuplicateDetector(tile_size=100, home_documents=64).groups(
                documents(spark, texts)
            )
        )
        == expected
    )


def test_deduplicate_handles_duplicate_and_null_ids_and_preserves_columns(
    spark, monkeypatch
):
    monkeypatch.setattr("filingworks.llm.joins.BROADCAST_CELLS", 0)
    text_a = generate_prose(1, 60)
    text_b = generate_prose(2, 60)
    rows = [
        (-5, text_a),
        (-5, text_a),
        (2, text_a),
        (2, "short"),
        (3, text_b),
        (4, text_b + " more"),
        (None, text_a),
        (6, "short"),
    ]
    docs = documents(
        spark,
        [text for _, text in rows],
        [doc_id for doc_id, _ in rows],
        id="a",
        row="b",
    )
    deduplicated = collect_sorted_by_id(NearDuplicateDetector().deduplicate(docs))
    assert [row["doc_id"] for row in deduplicated] == [-5, -5, 3, 6, None]
    assert deduplicated[0] == {"doc_id": -5, "text": text_a, "id": "a", "row": "b"}


def test_empty_table(spark):
    assert records(NearDuplicateDetector().groups(documents(spark, []))) == []


def test_report_matches_brute_force_and_sql_spec(spark, sample_dir):
    texts = [doc["text"] for doc in read_table_records(sample_dir, "documents")]
    report = near_duplicate_groups(spark, sample_dir)
    assert collect_sorted_by_id(report) == brute_force_near_duplicates(texts)
    assert_matches_spec(report, sample_dir, "near_duplicate_groups")
