import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filingworks.llm.corpus import Corpus
from filingworks.llm.logistic import fit_logistic, sigmoid
from filingworks.llm.queries import toxicity_scores
from filingworks.llm.samples import is_held_out
from filingworks.llm.toxicity import PASSAGE_WORDS, ChainTrainer, _hash_word_terms
from tests.compare import records, read_table_records
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_labels_df,
    generate_words,
)

# Toxic terms in this file are synthetic: words that start with one of two invented stems.
RUDE, MENACING = "grolk", "zrath"


def example(seed):
    rng = random.Random(seed)
    words = generate_words(seed, 30 + seed % 200)
    is_rude = rng.random() < 0.15
    is_menacing = rng.random() < 0.1
    for stem in [RUDE] * 3 * is_rude + [MENACING] * 3 * is_menacing:
        words.insert(rng.randrange(len(words)), stem + rng.choice(words))
    return " ".join(words), int(is_rude), int(is_menacing), int(is_rude or is_menacing)


@pytest.fixture(scope="module")
def chain(spark):
    texts, rude, menacing, toxic = zip(
        *map(example, range(600)),
        *((text, 0, 0, 0) for text in EDGE_CASE_TEXTS),
        ("a", None, 1, 1),
    )
    labels_df = make_labels_df(spark, rude=rude, menacing=menacing, toxic=toxic)
    return ChainTrainer().fit(
        documents(spark, texts, labels="clash"),
        labels_df.union(labels_df),
        ["rude", "menacing", "toxic"],
    )


def test_logistic_regression_converges_to_regularised_optimum():
    rng = np.random.default_rng(0)
    features = rng.poisson(0.3, (500, 6)).astype(float)
    labels = (rng.random(500) < sigmoid(features @ [3, -2, 0, 0, 0, 1] - 1)).astype(int)
    weights, bias = fit_logistic(
        [(np.flatnonzero(col), col[col > 0]) for col in features.T],
        labels,
        l1=[8] * 6,
        l2=0.5,
    )
    gradients = (labels - sigmoid(features @ weights + bias)) @ features - 0.5 * weights
    assert weights[0] > weights[5] > weights[1] == 0
    assert (
        gradients[weights != 0] == pytest.approx(8, abs=0.1)
        and (gradients[weights == 0] <= 8).all()
    )


def test_predicts_each_category_accurately_on_unseen_texts(spark, chain):
    examples = list(map(example, range(1000, 1400)))
    rows = collect_sorted_by_id(
        chain.apply(documents(spark, [text for text, *_ in examples]))
    )
    is_correct = [
        [row["rude"], row["menacing"], row["toxic"]] == labels
        for row, (_, *labels) in zip(rows, examples)
    ]
    assert np.mean(is_correct) >= 0.99


def test_scores_match_reference_chain_max_over_passages(spark, chain):
    term_to_index = {term: i for i, term in enumerate(chain.vocabulary)}
    get_term_indices = cache(
        lambda word: [
            term_to_index[term]
            for term in _hash_word_terms(pa.array([word]))[0]
            if term in term_to_index
        ]
    )

    def score_passage(passage):
        term_counts = Counter(
            term for word in passage for term in get_term_indices(word)
        )
        context = [math.log(400 / (len(passage) + 100))]
        for weights, context_weights, bias in chain.links.values():
            term_score = sum(
                weights[term] * math.log2(1 + count)
                for term, count in term_counts.items()
            )
            context.append(
                1
                / (
                    1
                    + math.exp(
                        -term_score - math.sumprod(context, context_weights) - bias
                    )
                )
            )
        return context[1:]

    texts = [
        " ".join(example(seed + 100 * part)[0] for part in range(seed % 12))
        for seed in range(2000, 2024)
    ]
    for row in collect_sorted_by_id(chain.apply(documents(spark, texts))):
        words = row["text"].split()
        last_start = max(len(words) - PASSAGE_WORDS, 0)
        scores = [
            score_passage(words[start : start + PASSAGE_WORDS])
            for start in (*range(0, last_start, PASSAGE_WORDS // 2), last_start)
        ]
        assert [row[f"{category}_score"] for category in chain.links] == pytest.approx(
            np.max(scores, axis=0)
        )


def test_single_label_training_separates_two_toxic_vocabularies(spark):
    texts, rude, menacing, toxic = zip(
        *(
            sample
            for sample in map(example, range(700))
            if not (sample[1] and sample[2])
        )
    )
    docs_df = documents(spark, texts)
    rows = collect_sorted_by_id(
        ChainTrainer()
        .fit_from_one_label(
            docs_df, make_labels_df(spark, toxic=toxic[:500]), n_kinds=2
        )
        .apply(docs_df)
    )
    predictions = np.array([[row["kind_1"], row["kind_2"]] for row in rows[500:]])
    assert (
        max(
            np.mean(predictions == np.transpose(true_labels)[500:])
            for true_labels in ([rude, menacing], [menacing, rude])
        )
        >= 0.99
    )


def test_detects_toxicity_in_padded_text(spark, large_dir):
    corpus = Corpus(spark, large_dir)
    chain = ChainTrainer().fit_from_one_label(corpus.documents, corpus.training_labels)
    toxic_labels_df = (
        spark.read.parquet(f"{large_dir}/labels.parquet")
        .where("toxic = 1 AND quality = 1")
        .where(is_held_out())
    )
    padded_df = corpus.documents.join(toxic_labels_df, "doc_id", "semi").withColumn(
        "text", F.expr("text || repeat(' a', 20000)")
    )
    assert chain.apply(padded_df).selectExpr("avg(int(toxic))").first()[0] >= 0.95


def test_later_models_use_earlier_probabilities_as_features(chain):
    assert [len(link.context_weights) for link in chain.links.values()] == [1, 2, 3]
    assert (chain.links["toxic"].context_weights[1:] > 0).all()


def test_overfitted_predictions_get_low_weight_in_next_model(spark):
    random_labels = [random.Random(seed).randrange(2) for seed in range(300)]
    docs_df = documents(
        spark, [" ".join(generate_words(f"noise {seed}", 40)) for seed in range(300)]
    )
    chain = ChainTrainer().fit(
        docs_df,
        make_labels_df(spark, first=random_labels, second=random_labels),
        ["first", "second"],
    )
    assert (
        np.mean(
            [
                row["first"] == label
                for row, label in zip(
                    collect_sorted_by_id(chain.apply(docs_df)), random_labels
                )
            ]
        )
        > 0.95
    )
    assert abs(chain.links["second"].context_weights[1]) < 1


def test_flags_toxic_suffix_of_long_text_but_not_edge_cases(spark, chain):
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{EDGE_CASE_TEXTS[-1]} {RUDE.upper()}!! {RUDE}s, {RUDE}ing"] * 2,
    ]
    rows = collect_sorted_by_id(
        chain.apply(documents(spark, texts, toxic="clash", toxic_score="clash"))
    )
    assert [row["toxic"] for row in rows] == [False] * len(EDGE_CASE_TEXTS) + [
        True,
        True,
    ]
    assert rows[0]["toxic_score"] == rows[1]["toxic_score"]


def test_empty_tables(spark, chain):
    assert records(chain.apply(documents(spark, []))) == []
    untrained = ChainTrainer().fit_from_one_label(
        documents(spark, []), make_labels_df(spark, toxic=[])
    )
    assert untrained.apply(documents(spark, ["anything"])).first().toxic_score == 0.5


def test_report_is_accurate_on_held_out_documents(spark, large_dir):
    rows = collect_sorted_by_id(toxicity_scores(spark, large_dir))
    labelled_rows = [
        rows[label["doc_id"]] | {"label": label}
        for label in read_table_records(large_dir, "labels")
    ]

    def get_flagged_rate(**labels):
        return np.mean(
            [
                row["toxic"]
                for row in labelled_rows
                if row["held_out"] and labels.items() <= row["label"].items()
            ]
        )

    # Some low-quality documents are labelled toxic even though no toxic terms remain in their text.
    assert (
        get_flagged_rate(toxic=1, quality=1) >= 0.98
        and get_flagged_rate(toxic=1) >= 0.92
    )
    assert get_flagged_rate(toxic=0) <= 0.01
