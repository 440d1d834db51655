"""Document quality classifier using gated attention over passages (Ilse, Tomczak and Welling, 2018).

Labels apply to whole documents, not passages, so this uses multiple instance learning with each document
as a bag of passages. A small network encodes each passage, gated attention weights the encodings, and
their weighted mean is scored. The attention weights show which passages contribute most to a score.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingworks.llm.batches import make_arrow_udf, sanitize_text, with_struct_fields
from filingworks.llm.lexicon import N_BUCKETS, N_DIMENSIONS, Lexicon, hash_to_buckets
from filingworks.llm.logistic import sigmoid
from filingworks.llm.ragged import (
    to_list_array,
    to_struct_array,
    from_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from filingworks.llm.samples import SampleLimits, build_labelled_sample
from filingworks.llm.text_statistics import compute_word_metrics
from filingworks.llm.words import TokenizedTexts

_N_SHAPE_FEATURES = 10
N_FEATURES = _N_SHAPE_FEATURES + N_DIMENSIONS
_DOCUMENTS_PER_SYNTHETIC_NEGATIVE = 4
# A shorter run of unknown words, such as a name, does not indicate noise.
_MIN_SYNTHETIC_NEGATIVE_WORDS = 10


def extract_passage_features(
    texts: pa.Array, passage_words: int, lexicon: Lexicon, own_label: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Each text is split evenly into the fewest passages of at most ``passage_words`` words; a text with no
    words yields one empty passage. The features are the passage's shape statistics and mean word embedding.
    """
    words = TokenizedTexts.of(texts)
    n_passages = np.maximum(-(-words.counts // passage_words), 1)
    bag_offsets = sizes_to_offsets(n_passages)
    text_ids = offsets_to_segment_ids(bag_offsets)
    starts = (
        words.offsets[text_ids]
        + (np.arange(len(text_ids)) - bag_offsets[text_ids])
        * words.counts[text_ids]
        // n_passages[text_ids]
    )
    passages = TokenizedTexts(
        words.distinct, words.codes, np.append(starts, len(words.codes))
    )

    metric_sums = [
        segment_sums(values, passages.offsets)
        for values in compute_word_metrics(words).values()
    ]
    passage_ids = offsets_to_segment_ids(passages.offsets)
    embedding = lexicon.embedding(hash_to_buckets(words.distinct), own_label)
    embedding_sums = [
        np.bincount(passage_ids, dimension[words.codes], len(text_ids))
        for dimension in embedding.T
    ]
    sizes = np.maximum(passages.counts, 1)
    shape_features = np.log1p(
        [
            passages.counts,
            *(total / sizes for total in (*metric_sums, passages.n_distinct())),
        ]
    )
    return (
        np.column_stack(
            [*shape_features, *(total / sizes for total in embedding_sums)]
        ).astype(np.float32),
        bag_offsets,
    )


def _extract_feature_lists(
    passage_words: int, lexicon: Lexicon, label: int, texts: pa.Array
) -> pa.Array:
    features, bag_offsets = extract_passage_features(
        texts, passage_words, lexicon, label
    )
    return to_list_array(features.ravel(), bag_offsets * N_FEATURES)


def _add_synthetic_negatives(
    features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Append negative examples made of random words, since labelled data rarely covers such noise.

    Each is a single passage with shape features copied from a positive example. Half have those features
    perturbed, so the model learns to reject random words regardless of shape.
    """
    rng = np.random.default_rng(0)
    in_positive_bag = labels[offsets_to_segment_ids(bag_offsets)] == 1
    templates = features[
        in_positive_bag & (np.expm1(features[:, 0]) >= _MIN_SYNTHETIC_NEGATIVE_WORDS)
    ]
    negatives = rng.permutation(templates)[
        : len(labels) // _DOCUMENTS_PER_SYNTHETIC_NEGATIVE
    ]
    random_buckets = rng.integers(
        N_BUCKETS, size=(_MIN_SYNTHETIC_NEGATIVE_WORDS, len(negatives))
    )
    negatives[:, _N_SHAPE_FEATURES:] = np.mean(
        [lexicon.embedding(buckets) for buckets in random_buckets], axis=0
    )
    perturbed = negatives[::2, 1:_N_SHAPE_FEATURES]
    perturbed *= rng.uniform(0.5, 2, perturbed.shape)
    negative_offsets = bag_offsets[-1] + 1 + np.arange(len(negatives))
    return (
        np.vstack([features, negatives]),
        np.append(bag_offsets, negative_offsets),
        np.pad(labels, (0, len(negatives))),
    )


class _Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttentionNetwork(NamedTuple):
    """The weights of the passage encoder, the gated attention and the scorer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    scorer: np.ndarray
    scorer_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_features: int,
        rng: np.random.Generator,
        n_hidden: int = 24,
        n_gates: int = 12,
    ) -> Self:
        """Initialise a network with random weights and a zeroed scorer, so every bag scores 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        attention_weights = (
            init_weights(n_hidden, n_gates),
            init_weights(n_hidden, n_gates),
            init_weights(n_gates),
        )
        return cls(
            init_weights(n_features, n_hidden),
            np.zeros(n_hidden),
            *attention_weights,
            np.zeros(n_hidden),
            np.zeros(1),
        )

    def forward(self, features: np.ndarray, bag_offsets: np.ndarray) -> _Activations:
        """Run the forward pass over bags of feature rows. Every bag must be non-empty."""
        starts = bag_offsets[:-1]
        bag_ids = offsets_to_segment_ids(bag_offsets)
        encoded = np.tanh(features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return _Activations(
            encoded,
            content,
            gate,
            attention,
            pooled,
            sigmoid(pooled @ self.scorer + self.scorer_bias),
        )

    def gradient(
        self, features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Compute the gradient of the mean log loss over the bags."""
        encoded, content, gate, attention, pooled, scores = self.forward(
            features, bag_offsets
        )
        bag_ids = offsets_to_segment_ids(bag_offsets)
        errors = (scores - labels) / len(labels)
        weighted_errors = attention * errors[bag_ids]
        grad_logits = weighted_errors * ((encoded - pooled[bag_ids]) @ self.scorer)
        grad_product = np.outer(grad_logits, self.attention)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(weighted_errors, self.scorer)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return type(self)(
            encoder=features.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=grad_logits @ (content * gate),
            scorer=errors @ pooled,
            scorer_bias=errors.sum(keepdims=True),
        )

    @classmethod
    def trained(
        cls,
        features: np.ndarray,
        bag_offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        batch_size: int = 64,
    ) -> Self:
        """Train a network on log loss using Adam with weight decay, linear learning rate decay and a fixed seed."""
        rng = np.random.default_rng(0)
        network = cls.untrained(features.shape[1], rng)
        bag_sizes = np.diff(bag_offsets)
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )
        for step in range(1, steps + 1) if len(labels) else ():
            batch_ids = rng.integers(len(labels), size=batch_size)
            batch_features = features[
                concat_ranges(bag_offsets[batch_ids], bag_sizes[batch_ids])
            ].astype(np.float64)
            grads = network.gradient(
                batch_features,
                sizes_to_offsets(bag_sizes[batch_ids]),
                labels[batch_ids],
            )
            for weights, grad, first_moment, second_moment in zip(
                network, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
                weights -= 0.01 * (1 - step / (steps + 1)) * (update + 0.05 * weights)
        return network


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted network, with its lexicon and feature standardisation parameters."""

    network: GatedAttentionNetwork
    lexicon: Lexicon
    centre: np.ndarray
    scale: np.ndarray
    passage_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        sample_size: SampleLimits = SampleLimits(),
        passage_words: int = 64,
        steps: int = 2000,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> Self:
        """Train on the full texts of a sample capped at ``sample_size``. Without labels, every score is 0.5."""
        sample = build_labelled_sample(
            docs, labels, [label_column], sample_size, id_column, text_column
        )
        lexicon = Lexicon.of(sample := sample.selectExpr("text", "labels[0] AS label"))

        def extract_features(label: int) -> DataFrame:
            features_udf = make_arrow_udf(
                partial(_extract_feature_lists, passage_words, lexicon, label),
                "array<float>",
            )
            return sample.where(f"label = {label}").select(
                F.xxhash64("text"), "label", features_udf("text")
            )

        table = (
            extract_features(0)
            .union(extract_features(1))
            .toDF("draw", "label", "features")
            .toArrow()
            .sort_by("draw")
        )
        values, offsets = from_list_array(table["features"].combine_chunks())
        examples = (
            values.reshape(-1, N_FEATURES),
            offsets // N_FEATURES,
            table["label"].to_numpy(),
        )
        features, bag_offsets, bag_labels = _add_synthetic_negatives(*examples, lexicon)
        centre = np.zeros(N_FEATURES, np.float32)
        scale = np.ones(N_FEATURES, np.float32)
        if len(features):
            centre = features.mean(axis=0)
            scale = np.maximum(features.std(axis=0), 0.1)
        network = GatedAttentionNetwork.trained(
            (features - centre) / scale, bag_offsets, bag_labels, steps
        )
        return cls(network, lexicon, centre, scale, passage_words)

    def apply(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and per-passage ``attention`` weights.

        The score depends only on the text, which is never truncated. Null texts and texts with no words
        score 0. Languages missing from the positive training examples are scored as noise.
        An empty input returns an empty DataFrame.
        """
        result_type = "score double, predicted int, attention array<float>"
        return with_struct_fields(
            docs,
            make_arrow_udf(partial(_score, self), result_type)(
                sanitize_text(text_column)
            ),
        )


def _score(classifier: QualityClassifier, texts: pa.Array) -> pa.Array:
    features, bag_offsets = extract_passage_features(
        texts, classifier.passage_words, classifier.lexicon
    )
    activations = classifier.network.forward(
        (features - classifier.centre) / classifier.scale, bag_offsets
    )
    # Floating-point error in a matrix product varies by batch, so round to give identical texts identical scores.
    scores = np.where(features[bag_offsets[:-1], 0] > 0, activations.scores.round(9), 0)
    attention = to_list_array(activations.attention.astype(np.float32), bag_offsets)
    return to_struct_array(
        score=scores, predicted=(scores >= 0.5).astype(np.int32), attention=attention
    )
