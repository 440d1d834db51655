import base64
import random
import string
import zlib
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest

from filingworks.llm.corpus import Corpus
from filingworks.llm.lexicon import Lexicon, hash_to_buckets
from filingworks.llm.quality_classifier import (
    GatedAttentionNetwork,
    QualityClassifier,
    extract_passage_features,
)
from filingworks.llm.queries import quality_scores
from tests.compare import records, read_table_records
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_labels_df,
    generate_prose,
    generate_words,
)


def make_text_with_junk(seed, n_passages, junk_index):
    """Generate a text of 20-word passages, corrupting the passage at ``junk_index`` unless it is None."""
    return " ".join(
        word + "$$" * (i // 20 == junk_index)
        for i, word in enumerate(generate_words(seed, 20 * n_passages))
    )


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        make_text_with_junk(
            seed, 2 + seed % 11, seed % (2 + seed % 11) if seed % 3 == 0 else None
        )
        for seed in range(300)
    ]
    labels_df = make_labels_df(
        spark, quality=[*(int(seed % 3 > 0) for seed in range(300)), 0, 0, None]
    )
    docs_df = documents(spark, [*texts, *EDGE_CASE_TEXTS], features="clash")
    return QualityClassifier.fit(
        docs_df, labels_df.union(labels_df), passage_words=20, steps=600
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttentionNetwork(
        *(
            rng.normal(size=weights.shape)
            for weights in GatedAttentionNetwork.untrained(3, rng, 4, 2)
        )
    )
    features = rng.normal(size=(9, 3))
    bag_offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(
            abs(1 - labels - network.forward(features, bag_offsets).scores)
        ).mean()

    for weights, gradients in zip(
        network, network.gradient(features, bag_offsets, labels)
    ):
        for index in np.ndindex(weights.shape):
            previous_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - previous_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_passages_cover_every_word_once(classifier):
    features, bag_offsets = extract_passage_features(
        pa.array(["", "a " * 64, "a " * 65, "a " * 1000]), 64, classifier.lexicon
    )
    word_counts = np.expm1(features[:, 0]).round()
    assert np.diff(bag_offsets).tolist() == [1, 1, 2, 16] and word_counts.max() == 64
    assert np.add.reduceat(word_counts, bag_offsets[:-1]).tolist() == [0, 64, 65, 1000]


def test_attention_locates_junk_passage_in_unseen_documents(spark, classifier):
    junk_indices = [0, 7, 39, None, None]
    rows = collect_sorted_by_id(
        classifier.apply(
            documents(
                spark,
                [
                    make_text_with_junk(f"new {n}", 40, index)
                    for n, index in enumerate(junk_indices)
                ],
            )
        )
    )
    assert [row["predicted"] for row in rows] == [0, 0, 0, 1, 1]
    assert [np.argmax(row["attention"]) for row in rows[:3]] == junk_indices[:3]


def test_scores_match_reference_gated_attention(spark, classifier):
    texts = [make_text_with_junk(seed, 1 + seed, seed % 3 or None) for seed in range(8)]
    network = classifier.network
    for text, row in zip(
        texts,
        collect_sorted_by_id(classifier.apply(documents(spark, texts))),
        strict=True,
    ):
        encodings, weights = [], []
        for passage in batched(text.split(), 20):
            (features,), _ = extract_passage_features(
                pa.array([" ".join(passage)]), 20, classifier.lexicon
            )
            scaled = (features - classifier.centre) / classifier.scale
            encodings.append(np.tanh(scaled @ network.encoder + network.encoder_bias))
            gated = np.tanh(encodings[-1] @ network.content) / (
                1 + np.exp(-encodings[-1] @ network.gate)
            )
            weights.append(np.exp(gated @ network.attention))
        logit = (
            np.average(encodings, 0, weights) @ network.scorer + network.scorer_bias[0]
        )
        assert row["score"] == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-8)
        assert row["attention"] == pytest.approx(
            np.divide(weights, sum(weights)), abs=1e-6
        )


def test_lexicon_counts_document_frequency_and_supports_leave_one_out(spark):
    rows = [("Tea, tea and cake", 1), ("tea", 1), ("spam and tea", 0), ("", 0)]
    lexicon, leave_one_out = (
        Lexicon.of(spark.createDataFrame(subset, "text string, label int"))
        for subset in (rows, rows[1:])
    )
    buckets = hash_to_buckets(pa.array(["TEA!", "and", "cake", "spam", "unheard"]))
    assert lexicon.counts[buckets].tolist() == [[1, 2], [1, 1], [0, 1], [1, 0], [0, 0]]
    assert lexicon.embedding(buckets)[[0, 3, 4]] == pytest.approx(
        np.array([[1, 0.5 / 13], [0, -0.5 / 11], [0, 0]])
    )
    assert lexicon.embedding(buckets[:3], own_label=1) == pytest.approx(
        leave_one_out.embedding(buckets[:3])
    )


def test_rejects_word_like_noise_without_labelled_examples(spark, classifier):
    rng = random.Random(0)
    noise = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(n))
        for n in (40, 300, 3000)
    ]
    texts = [
        *noise,
        base64.encodebytes(rng.randbytes(3000)).decode(),
        generate_prose("fresh", 300),
    ]
    assert [
        row["predicted"]
        for row in collect_sorted_by_id(classifier.apply(documents(spark, texts)))
    ] == [0, 0, 0, 0, 1]


def test_learns_quality_from_vocabulary_alone(spark):
    texts = [generate_prose(seed, 60)[:: 1 if seed % 2 else -1] for seed in range(200)]
    docs_df = documents(spark, texts)
    classifier = QualityClassifier.fit(
        docs_df, make_labels_df(spark, quality=[0, 1] * 50), steps=300
    )
    assert [
        row["predicted"]
        for row in collect_sorted_by_id(classifier.apply(docs_df))[100:]
    ] == [0, 1] * 50


def test_edge_case_scores_depend_only_on_text(spark, classifier):
    rows = collect_sorted_by_id(
        classifier.apply(
            documents(spark, EDGE_CASE_TEXTS * 2, score="clash", attention="clash")
        )
    )
    scores = [row["score"] for row in rows]
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :] and scores[
        :3
    ] == [0, 0, 0]
    assert all(
        0 <= row["score"] <= 1 and sum(row["attention"]) == pytest.approx(1, abs=1e-4)
        for row in rows
    )


def test_empty_tables(spark, classifier):
    assert records(classifier.apply(documents(spark, []))) == []
    untrained = QualityClassifier.fit(
        documents(spark, []), make_labels_df(spark, quality=[])
    )
    assert tuple(
        untrained.apply(documents(spark, ["anything"]))
        .select("score", "predicted")
        .first()
    ) == (0.5, 1)


def test_report_is_accurate_on_held_out_documents(spark, large_dir):
    rows = collect_sorted_by_id(quality_scores(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert not any(
        rows[label["doc_id"]]["held_out"]
        for label in records(Corpus(spark, large_dir).training_labels)
    )
    labelled_rows = [
        (label["quality"], rows[label["doc_id"]])
        for label in read_table_records(large_dir, "labels")
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == quality
                    for label, row in labelled_rows
                    if label == quality and row["held_out"]
                ]
            )
            >= 0.97
        )
