import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from filingworks.llm.corpus import Corpus
from filingworks.llm.quality_rules import DecisionList, Threshold
from filingworks.llm.queries import quality_rule_results
from filingworks.llm.samples import SampleLimits, is_held_out, build_labelled_sample
from filingworks.llm.text_statistics import (
    COUNT_COLUMNS,
    RATIO_COLUMNS,
    with_statistics,
)
from tests.compare import get_final_plan, records, read_table_records
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_labels_df,
    generate_prose,
    generate_words,
)


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    ngram_counts = Counter(
        ngrams := [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    )
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return [
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A ", "é#", "\n", "\n", "\r", "\x0b", "\u00a0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *["a b c d e"] * 9,
        *("".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(600)),
    ]
    rows = collect_sorted_by_id(
        with_statistics(documents(spark, texts, n_words="clash"))
    )
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == list(
        map(counts, texts)
    )
    assert {rows[0][name] for name in RATIO_COLUMNS} == {0}


def test_base_rule_boundary_values(spark):
    def make_text_with_repeat(n_words):
        return " ".join([*"abcde", *map(str, range(n_words - 10)), *"abcde"])

    texts = [
        None,
        "",
        " ".join("123456789"),
        " ".join("0123456789"),
        make_text_with_repeat(49),
        make_text_with_repeat(50),
    ]
    rows = collect_sorted_by_id(
        DecisionList().apply(documents(spark, texts, kept="clash", rule_no="clash"))
    )
    assert [(row["base_failed"], row["kept"]) for row in rows] == [
        (failed, not failed) for failed in (True, True, True, False, True, False)
    ]


def test_learns_compact_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    statistics = {name: rng.random(8000) for name in ("x", "y", "z", "irrelevant")}
    true_labels = (statistics["x"] > 0.8) | (
        (statistics["y"] <= 0.3) & (statistics["z"] > 0.6)
    )
    noisy_labels = true_labels ^ (rng.random(8000) < 0.03)
    model = DecisionList.learn(
        {name: values[:4000] for name, values in statistics.items()},
        noisy_labels[:4000],
        min_covered=10,
    )
    held_out_df = spark.createDataFrame(
        pa.table({**statistics, "truth": true_labels})[4000:]
    )
    assert (
        held_out_df.where(f"truth = ({model.sql} IS NOT NULL)").count() >= 0.99 * 4000
    )
    assert len(model.rules) <= 3 and sum(map(len, model.rules)) <= 7


def test_reports_first_matching_rule(spark):
    model = DecisionList(
        (
            (Threshold("n_words", True, 30.0),),
            (Threshold("n_words", True, 20.0), Threshold("n_words", False, 40.0)),
        )
    )
    rows = collect_sorted_by_id(
        model.apply(documents(spark, [generate_prose(n, n) for n in (20, 21, 30, 31)]))
    )
    assert [(row["rule_no"], row["kept"]) for row in rows] == [
        (None, True),
        (2, False),
        (2, False),
        (1, False),
    ]


def test_learned_rule_results_match_brute_force(spark, sample_dir):
    corpus = Corpus(spark, sample_dir)
    model = DecisionList.fit(corpus.documents, corpus.training_labels)
    rows = records(model.apply(corpus.documents))
    for row in rows:
        matches = [
            all((row[name] > threshold) == above for name, above, threshold in rule)
            for rule in model.rules
        ]
        n_words, *_, n_repeat_words = counts(row["text"])
        assert row["rule_no"] == (matches.index(True) + 1 if any(matches) else None)
        assert row["kept"] == (
            n_words >= 10 and 5 * n_repeat_words <= n_words and not any(matches)
        )
    assert any(row["rule_no"] and not row["base_failed"] for row in rows)


def test_fit_handles_null_duplicate_and_unmatched_labels(spark):
    texts = [
        *(" | ".join(generate_words(seed, 40)) for seed in range(20)),
        *(generate_prose(seed, 79) for seed in range(60)),
        *EDGE_CASE_TEXTS,
    ]
    labels_df = make_labels_df(spark, quality=[0] * 20 + [1] * 60 + [None] * 7 + [1, 0])
    model = DecisionList.fit(
        documents(spark, texts, quality="clash"), labels_df.union(labels_df)
    )
    rows = collect_sorted_by_id(
        model.apply(
            documents(
                spark, [" | ".join(generate_words(99, 40)), generate_prose(99, 79)]
            )
        )
    )
    assert [row["kept"] for row in rows] == [False, True]


def test_learns_no_rules_without_both_classes(spark):
    assert (
        DecisionList.fit(documents(spark, []), make_labels_df(spark, quality=[]))
        == DecisionList()
    )
    assert all(
        DecisionList.learn({"x": np.arange(9.0)}, np.full(9, label)) == DecisionList()
        for label in (True, False)
    )
    assert records(DecisionList().apply(documents(spark, []))) == []


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs_df = documents(spark, [f"{i:010}" for i in range(900)])
    labels_df = make_labels_df(spark, quality=[1] * 900)

    def sample_texts(df, limits):
        return {
            row["text"]
            for row in records(
                build_labelled_sample(
                    df, labels_df, ["quality"], limits, "doc_id", "text"
                )
            )
        }

    by_count = sample_texts(docs_df, SampleLimits(50, 10**6))
    by_bytes = sample_texts(docs_df.repartition(7), SampleLimits(50, 205))
    assert (len(by_count), len(by_bytes)) == (50, 20) and by_bytes < by_count


def test_report_has_exact_counts_and_keeps_good_held_out_documents(spark, large_dir):
    report_df = quality_rule_results(spark, large_dir).withColumn(
        "held_out", is_held_out()
    )
    rows = collect_sorted_by_id(report_df)
    for row, doc in zip(rows[:1500], read_table_records(large_dir, "documents")):
        assert [row[name] for name in COUNT_COLUMNS] == counts(doc["text"])
    labelled_rows = [
        (label["quality"], rows[label["doc_id"]])
        for label in read_table_records(large_dir, "labels")
    ]
    for quality in (0, 1):
        class_rows = [
            row
            for label, row in labelled_rows
            if label == quality and row["held_out"] and not row["base_failed"]
        ]
        assert np.mean([row["kept"] == quality for row in class_rows]) >= (
            0.995 if quality else 0.95
        )
    plan = get_final_plan(report_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
