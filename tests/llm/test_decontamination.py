import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filingworks.llm import decontamination
from filingworks.llm.benchmark_index import BenchmarkIndex, select_rarest_pieces
from filingworks.llm.decontamination import (
    DEFAULT_MATCH_CONFIG,
    MatchConfig,
    find_contamination,
    least_edit_distance,
)
from filingworks.llm.queries import contamination_report
from tests.compare import get_final_plan, records, read_table_records
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_prose,
    generate_words,
)


def reference_substring_edit_distance(pattern, text):
    """Return the minimum edit distance to any substring and its earliest end offset, using dynamic programming."""
    column = list(range(len(pattern) + 1))
    best = (column[-1], 0)
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (pattern_symbol != symbol),
                    previous[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def plain_words(text):
    spaced = re.sub(r"[\u4e00-\u9fff]", r" \g<0> ", (text or "").lower())
    return [
        word
        for word in ("".join(filter(str.isalnum, word)) for word in spaced.split())
        if word
    ]


def make_benchmark_df(spark, texts, ids=None):
    return documents(spark, texts, ids, matches="clash").withColumnRenamed(
        "doc_id", "item_id"
    )


def matches(docs, benchmark, fields=4, **options):
    rows = collect_sorted_by_id(find_contamination(docs, benchmark, **options))
    assert all(
        row["contaminated"]
        == any(match["kind"] in ("item", "quote") for match in row["matches"])
        for row in rows
    )
    return [
        [tuple(match.values())[:fields] for match in row["matches"]] for row in rows
    ]


@pytest.fixture(params=["small benchmark", "as if huge"])
def any_size(request, monkeypatch):
    """Run with defaults, then simulate a huge benchmark by saturating the filter and disabling broadcasts."""
    if request.param == "as if huge":
        request.getfixturevalue("cluster_plans")
        monkeypatch.setattr("filingworks.llm.benchmark_index._MAX_FILTER_BITS", 64)
        monkeypatch.setattr(decontamination, "BROADCAST_MATCHES", 0)


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert least_edit_distance(pattern, text) == reference_substring_edit_distance(
        pattern, text
    )


def test_matches_equal_brute_force(spark, any_size):
    rng = random.Random(0)
    items = [
        *(generate_prose(seed, 5 + 4 * seed) for seed in range(7)),
        "ab ab ab ab ab cd ab ab ab ab",
    ]
    texts = [
        " ".join(
            generate_prose(-seed, seed % 4).split()
            + [
                apply_random_edits(item, seed, seed % 6 % len(item.split()))
                for item in rng.choices(items, k=2)
            ]
        )
        for seed in range(150)
    ]
    expected = [
        [
            (item_id, distance, len(item), end)
            for item_id, item in enumerate(map(plain_words, items))
            for distance, end in [
                reference_substring_edit_distance(item, plain_words(text))
            ]
            if distance <= len(item) // 5
        ]
        for text in texts
    ]
    docs = documents(
        spark, texts, matches="clash", contaminated="clash", digest="clash", row="clash"
    )
    assert matches(docs, make_benchmark_df(spark, items)) == expected
    assert 30 < sum(map(bool, expected)) < 150


def test_edit_threshold_is_exact_and_ignores_case_and_punctuation(spark):
    item = generate_words("item", 20)
    edited_texts = [
        " ".join("zzz" if i in edit_positions else word for i, word in enumerate(item))
        for edit_positions in ({1, 5, 9, 13}, {1, 2, 5, 9, 13})
    ]
    reformatted_text = "intro\n" + "!!  | ".join(item).upper()
    actual = matches(
        documents(spark, [*edited_texts, reformatted_text]),
        make_benchmark_df(spark, [" ".join(item)]),
    )
    assert actual == [[(0, 4, 20, 20)], [], [(0, 0, 20, 21)]]


@pytest.mark.parametrize("n_words, is_found", [(12, False), (16, True), (25, True)])
def test_quote_detection_depends_on_length_not_offset(spark, n_words, is_found):
    item = generate_words("item", 60)
    quotes = [
        f"before it {' '.join(item[start : start + n_words])} after it"
        for start in range(61 - n_words)
    ]
    docs = documents(spark, quotes)
    benchmark = make_benchmark_df(spark, [" ".join(item)])
    actual = matches(docs, benchmark, matching=DEFAULT_MATCH_CONFIG)
    assert [[length for _, _, length, _ in doc_matches] for doc_matches in actual] == [
        [16] if is_found else []
    ] * len(quotes)
    assert not any(matches(docs, benchmark))


def test_edited_quotes_match_brute_force_and_full_items_outrank_excerpts(
    spark, any_size
):
    rng = random.Random(1)
    items = [generate_words(seed, 30) for seed in range(4)]
    quotes = (
        rng.choice(items)[rng.randrange(10) : rng.randrange(20, 31)] for _ in range(120)
    )
    texts = [
        apply_random_edits(" ".join(quote), seed, seed % 7)
        for seed, quote in enumerate(quotes)
    ]

    def find_best_match(item_id, item, text):
        patterns = [item, item[:16], item[7:23], item[14:]]
        candidates = sorted(
            (-len(pattern), *reference_substring_edit_distance(pattern, text.split()))
            for pattern in patterns
        )
        return [
            (item_id, distance, -neg_length, end)
            for neg_length, distance, end in candidates
            if distance <= -neg_length // 5
        ][:1]

    expected = [
        [match for entry in enumerate(items) for match in find_best_match(*entry, text)]
        for text in texts
    ]
    benchmark = make_benchmark_df(spark, list(map(" ".join, items)))
    assert (
        matches(documents(spark, texts), benchmark, matching=DEFAULT_MATCH_CONFIG)
        == expected
    )
    assert {doc_matches[0][2] if doc_matches else None for doc_matches in expected} == {
        None,
        16,
        30,
    }


def test_short_items_cjk_and_unicode_whitespace_match_brute_force(spark):
    # The questions are synthetic.
    chinese = (
        "下列哪一个城市位于长江的入海口附近并且是全国最大的港口之一？请选择正确的答案"
    )
    items = [
        chinese,
        "pneumonoultramicroscopic antidisestablishmentarian floccinaucinihil",
        generate_prose("item", 30),
        "Yes.",
    ]
    texts = [
        chinese,
        f"序言abc{chinese.replace('港口', '码头')}完",
        f"so {items[1]}!",
        "yes we can",
        "nothing here",
    ]
    texts += [
        f"see{space}{items[2].replace(' ', space)}"
        for space in "\u00a0\u2009\u3000\u2028"
    ]
    expected = [
        [
            (item_id, distance, len(item), end, "short" if item == ["yes"] else "item")
            for item_id, item in enumerate(map(plain_words, items))
            for distance, end in [
                reference_substring_edit_distance(item, plain_words(text))
            ]
            if distance <= len(item) // 5
        ]
        for text in texts
    ]
    assert (
        matches(documents(spark, texts), make_benchmark_df(spark, items), fields=5)
        == expected
    )
    assert [doc_matches[0][:2] for doc_matches in expected if doc_matches] == [
        (0, 0),
        (0, 2),
        (1, 0),
        (3, 0),
        *[(2, 0)] * 4,
    ]


def test_shared_instruction_alone_is_not_contamination(spark):
    instruction = generate_prose("instruction", 19)
    questions = [
        " ".join(f"q{item_id}w{i}" for i in range(2 + item_id % 30))
        for item_id in range(500)
    ]
    texts = [
        f"only {instruction} here",
        f"{instruction} {questions[0]}",
        f"asked {apply_random_edits(questions[18], 0, 3)} then",
    ]
    benchmark = make_benchmark_df(
        spark, [f"{instruction} {question}" for question in questions]
    )
    instruction_only, full_item, question_only = matches(
        documents(spark, texts), benchmark, fields=5, matching=DEFAULT_MATCH_CONFIG
    )
    assert [match[1:] for match in instruction_only] == [(0, 16, 17, "shared")]
    assert [match for match in full_item if match[-1] != "shared"] == [
        (0, 0, 21, 21, "item")
    ]
    distance, end = reference_substring_edit_distance(
        questions[18].split(), texts[2].split()
    )
    assert question_only == [(18, distance, 20, end, "item")]


def test_select_rarest_pieces_avoids_frequent_ngrams():
    n_items = np.ones((4, 16))
    assert sorted(select_rarest_pieces(n_items, 4)) == [(0, 4), (4, 4), (8, 4), (12, 4)]
    for width in range(1, 5):
        n_items[width - 1, : 6 - width] = 10_000
    covered_positions = [
        i
        for start, width in select_rarest_pieces(n_items, 4)
        for i in range(start, start + width)
    ]
    assert sorted(covered_positions) == list(range(2, 16))


def test_common_item_prefix_generates_no_candidates(spark):
    prefix = "which of the following is"
    items = [
        f"{prefix} {' '.join(f'q{item_id}w{i}' for i in range(11))}"
        for item_id in range(10_000)
    ]
    docs = documents(
        spark,
        [
            items[7],
            *(
                f"{generate_prose(seed, 50)} {prefix} {generate_prose(-seed, 50)}"
                for seed in range(100)
            ),
        ],
    )
    index = BenchmarkIndex.of(make_benchmark_df(spark, items), DEFAULT_MATCH_CONFIG)
    assert decontamination._candidates(docs, index, docs.text).count() == 1


def test_character_matching_handles_scripts_without_spaces(spark):
    docs = documents(spark, ["前言。天地玄黄宇宙X荒日月盈昃", "天地人"])
    actual = matches(
        docs,
        make_benchmark_df(spark, ["天地玄黄，宇宙洪荒，日月盈昃"]),
        matching=MatchConfig(10, "character"),
    )
    assert actual == [[(0, 1, 12, 14)], []]


@pytest.mark.parametrize("matching", [MatchConfig(), DEFAULT_MATCH_CONFIG])
def test_handles_edge_cases_in_documents_and_benchmark(spark, matching):
    suffix = " ".join(EDGE_CASE_TEXTS[-1].split()[-3000:])
    benchmark = make_benchmark_df(
        spark,
        [None, "", "x", suffix, suffix, "one two three four"],
        [1, 2, 3, 4, 4, None],
    )
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *["One two three four."] * 2], [*range(8), None, None]
    )
    actual = matches(docs, benchmark, matching=matching)
    assert actual == [
        *[[]] * 3,
        [(3, 0, 1, 1)],
        *[[]] * 3,
        [(4, 0, 3000, 60_000)],
        *[[(None, 0, 4, 4)]] * 2,
    ]


def test_empty_tables(spark):
    assert matches(
        documents(spark, ["some words to look at"]), make_benchmark_df(spark, [])
    ) == [[]]
    assert (
        records(
            find_contamination(
                documents(spark, []),
                make_benchmark_df(spark, ["some words to look at"]),
            )
        )
        == []
    )


def test_report_flags_contaminated_documents_without_shuffle(spark, sample_dir):
    report = contamination_report(spark, sample_dir)
    items = {
        item["item_id"]: " ".join(plain_words(item["text"]))
        for item in read_table_records(sample_dir, "benchmark")
    }
    texts = [
        " ".join(plain_words(doc["text"]))
        for doc in read_table_records(sample_dir, "documents")
    ]
    expected = [
        [item_id for item_id, item in items.items() if item in text] for text in texts
    ]
    assert [
        row["item_ids"] for row in collect_sorted_by_id(report)
    ] == expected and any(expected)
    assert "hashpartitioning" not in get_final_plan(report)
