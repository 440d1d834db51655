"""Multi-label toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a linear model whose features are a text's terms and the probabilities of the preceding
categories. Training uses out-of-fold probabilities: the document is excluded from both fitting and feature
selection, which prevents leakage from making later models rely too heavily on earlier predictions.
Weights are non-negative and a text's score is the maximum over its passages, so benign words cannot offset abuse.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.llm.batches import (
    make_arrow_udf,
    iter_chunks,
    sanitize_text,
    with_struct_fields,
)
from filingworks.llm.logistic import fit_logistic, sigmoid
from filingworks.llm.ragged import (
    to_list_array,
    to_struct_array,
    from_binary_array,
    from_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from filingworks.llm.samples import SampleLimits, build_labelled_sample
from filingworks.llm.words import TokenizedTexts, hash_strings, mix_hashes
from filingworks.operators.keyed import repartition_by_key, top_k_per_key

# Word prefixes and suffixes of these byte lengths are also terms, so inflections and compounds share features.
_AFFIX_BYTES = range(4, 9)

# The stride is half the passage length, so terms less than one stride apart always share a passage.
PASSAGE_WORDS = 400


def _hash_word_terms(distinct_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each word and its affixes, as flat values and offsets."""
    data, offsets = from_binary_array(distinct_words)
    data = np.append(data, np.uint8(0))
    lengths = np.diff(offsets)
    hash_columns = [hash_strings(distinct_words)]
    min_lengths = [0]
    for seed, start, direction in ((1, offsets[:-1], 1), (2, offsets[1:] - 1, -1)):
        affix_hash = mix_hashes(np.full(len(distinct_words), seed, np.uint64))
        for size in range(1, _AFFIX_BYTES.stop):
            affix_hash = mix_hashes(
                affix_hash + data.take(start + direction * (size - 1), mode="clip")
            )
            if size in _AFFIX_BYTES:
                hash_columns.append(affix_hash)
                min_lengths.append(size)
    is_valid = lengths[:, None] >= np.array(min_lengths)
    return np.column_stack(hash_columns)[is_valid].view(np.int64), sizes_to_offsets(
        is_valid.sum(axis=1)
    )


class _TermCounts(NamedTuple):
    """A sparse document-term count matrix in coordinate (COO) format, sorted by text index."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, terms: np.ndarray, offsets: np.ndarray) -> Self:
        """Count terms per text, given each distinct word's term indices as flat values and offsets."""
        sizes = np.diff(offsets)[words.codes]
        keys = np.repeat(offsets_to_segment_ids(words.offsets) << 32, sizes)
        keys |= terms[concat_ranges(offsets[words.codes], sizes)]
        keys.sort()
        runs = run_offsets(keys)
        return cls(keys[runs[:-1]] >> 32, keys[runs[:-1]] & 0xFFFFFFFF, np.diff(runs))


def _lookup_term_indices(
    distinct_words: pa.Array, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``vocabulary`` indices of each word's terms as flat values and offsets, skipping unknown terms."""
    terms, offsets = _hash_word_terms(distinct_words)
    indices = vocabulary.get_indexer(terms)
    return indices[indices >= 0], sizes_to_offsets(indices >= 0)[offsets]


class CategoryModel(NamedTuple):
    """Logistic model for one category. Its context features are brevity and the preceding categories' probabilities."""

    term_weights: np.ndarray
    context_weights: np.ndarray
    bias: float

    def predict(self, term_counts: _TermCounts, context: np.ndarray) -> np.ndarray:
        """Return the probability of the category for each text."""
        term_scores = np.bincount(
            term_counts.texts,
            self.term_weights[term_counts.terms] * np.log2(1 + term_counts.counts),
            len(context),
        )
        return sigmoid(
            term_scores + (context * self.context_weights).sum(axis=1) + self.bias
        )


def _brevity_feature(n_words: np.ndarray) -> np.ndarray:
    """Return a length feature, near 0 for a typical text, that lets a model discount terms common in long texts."""
    return np.log(400 / (n_words[:, None] + 100))


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per term for consecutive texts with the same fold and labels."""
    for batch in filter(len, batches):
        label_matrix = from_list_array(batch["labels"])[0].reshape(len(batch), -1)
        runs = run_offsets(batch["fold"].to_numpy(), *label_matrix.T)
        for start, stop in zip(runs, runs[1:]):
            for texts in iter_chunks(batch["text"][start:stop]):
                words = TokenizedTexts.of(texts).plain()
                terms, offsets = _hash_word_terms(words.distinct)
                term_indices, distinct_terms = pd.factorize(terms)
                n_docs = np.bincount(
                    _TermCounts.of(words, term_indices, offsets).terms,
                    minlength=len(distinct_terms),
                )
                stratum = batch.select(["fold", "labels"]).take(
                    np.full(len(distinct_terms), start)
                )
                yield stratum.append_column(
                    "term", pa.array(distinct_terms)
                ).append_column("n_docs", pa.array(n_docs))


def _select_chi_square_terms(
    sample: DataFrame, n_categories: int, n_folds: int, n_terms: int
) -> pd.DataFrame:
    """Select the top positively associated terms by chi-square for each ``category`` and held-out fold ``left_out``.

    Rows where ``left_out`` equals ``n_folds`` are computed on the full sample.
    """
    indicators = {
        "all": "1",
        **{f"hit{category}": f"labels[{category}]" for category in range(n_categories)},
    }
    count_aggs = aliased_columns(
        **{
            f"{name}_{fold}": f"coalesce(sum(IF(fold = {fold}, 0, n_docs * {indicator})), 0)"
            for name, indicator in indicators.items()
            for fold in range(n_folds + 1)
        }
    )
    totals = with_sql_columns(sample, n_docs="1").agg(*count_aggs).first()
    partial_counts = sample.sortWithinPartitions("fold", "labels").mapInArrow(
        _document_frequencies, "fold int, labels array<int>, term long, n_docs long"
    )
    score_exprs = []
    for category, fold in np.ndindex(n_categories, n_folds + 1):
        positives_col = f"hit{category}_{fold}"
        docs_col = f"all_{fold}"
        residual = f"({positives_col} - {docs_col} * {totals[positives_col] / max(totals[docs_col], 1)!r}D)"
        strength = f"IF({positives_col} < 2, 0, {residual} / sqrt({docs_col} * ({totals[docs_col]} - {docs_col}) + 1))"
        score_exprs.append(
            f"struct({category} AS category, {fold} AS left_out, {strength} AS strength)"
        )
    # Shuffle before aggregating: the counts are already summed per batch, and their rows are narrower than the aggregates.
    terms = (
        repartition_by_key(partial_counts, ["term"]).groupBy("term").agg(*count_aggs)
    )
    scored = terms.selectExpr("term", f"inline(array({', '.join(score_exprs)}))").where(
        "strength > 0"
    )
    top_terms = top_k_per_key(
        scored, ["category", "left_out"], ["strength DESC", "term"], n_terms, "place"
    )
    return top_terms.toArrow().sort_by("place").to_pandas()


def _extract_term_counts(vocabulary: pd.Index, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts).plain()
    term_counts = _TermCounts.of(
        words, *_lookup_term_indices(words.distinct, vocabulary)
    )
    offsets = sizes_to_offsets(np.bincount(term_counts.texts, minlength=len(texts)))
    terms, counts = (
        to_list_array(values.astype(np.int32), offsets)
        for values in (term_counts.terms, term_counts.counts)
    )
    return to_struct_array(n_words=words.counts, terms=terms, counts=counts)


def _split_passages(words: TokenizedTexts) -> tuple[TokenizedTexts, np.ndarray]:
    """Split texts into overlapping passages, and return them with per-text passage offsets.

    The last passage of each text is shifted back to keep it full length.
    """
    stride = PASSAGE_WORDS // 2
    max_starts = np.maximum(words.counts - PASSAGE_WORDS, 0)
    offsets = sizes_to_offsets(1 - (-max_starts // stride))
    text_ids = offsets_to_segment_ids(offsets)
    starts = words.offsets[text_ids] + np.minimum(
        (np.arange(len(text_ids)) - offsets[text_ids]) * stride, max_starts[text_ids]
    )
    sizes = np.minimum(words.counts, PASSAGE_WORDS)[text_ids]
    return (
        TokenizedTexts(
            words.distinct,
            words.codes[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes),
        ),
        offsets,
    )


def _score(
    vocabulary: pd.Index, links: Mapping[str, CategoryModel], texts: pa.Array
) -> pa.Array:
    passages, offsets = _split_passages(TokenizedTexts.of(texts).plain())
    term_counts = _TermCounts.of(
        passages, *_lookup_term_indices(passages.distinct, vocabulary)
    )
    context = _brevity_feature(passages.counts)
    for model in links.values():
        context = np.column_stack([context, model.predict(term_counts, context)])
    max_scores = np.maximum.reduceat(context, offsets[:-1])
    return to_struct_array(
        **{f"{category}_score": max_scores[:, i] for i, category in enumerate(links, 1)}
    )


def _cluster_toxic_texts(
    term_counts: _TermCounts, is_toxic: np.ndarray, n_terms: int, n_kinds: int
) -> np.ndarray:
    """Assign each toxic text to its strongest NMF component, and return a 0/1 matrix of clusters by texts.

    The non-negative matrix factorization (NMF) uses the multiplicative updates of Lee and Seung (2001).
    """
    matrix = np.zeros((is_toxic.sum(), n_terms))
    toxic_mask = is_toxic[term_counts.texts]
    matrix[
        sizes_to_offsets(is_toxic)[term_counts.texts[toxic_mask]],
        term_counts.terms[toxic_mask],
    ] = np.log2(1 + term_counts.counts[toxic_mask])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True) + 1e-9
    rng = np.random.default_rng(0)
    weights = rng.random((len(matrix), n_kinds))
    components = rng.random((n_kinds, n_terms))
    for _ in range(100):
        components *= weights.T @ matrix / (weights.T @ weights @ components + 1e-9)
        weights *= (
            matrix @ components.T / (weights @ (components @ components.T) + 1e-9)
        )
    strengths = weights * np.linalg.norm(components, axis=1)
    assignments = np.zeros((n_kinds, len(is_toxic)), int)
    assignments[strengths.argmax(axis=1), np.flatnonzero(is_toxic)] = strengths.any(
        axis=1
    )
    return assignments


@dataclass(frozen=True)
class _TrainingSet:
    """An in-memory training sample.

    Holds the selected terms (``telling``), the term counts (``found``), each text's fold and initial
    context features, and ``labels`` with one row per label column.
    """

    vocabulary: pd.Index
    telling: pd.DataFrame
    found: _TermCounts
    folds: np.ndarray
    context: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain: per-category models in execution order, and their shared vocabulary."""

    vocabulary: pd.Index
    links: Mapping[str, CategoryModel]

    def apply(
        self, docs: DataFrame, text_column: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add a ``<category>_score`` probability and a ``<category>`` flag (score >= ``threshold``) per category.

        The chain runs on every passage, regardless of text length, and each score is the maximum over passages.
        Null or empty text has no terms and gets the models' base rates. Empty input returns an empty DataFrame.
        """
        result_schema = ", ".join(
            f"`{category}_score` double" for category in self.links
        )
        score_udf = make_arrow_udf(
            partial(_score, self.vocabulary, self.links), result_schema
        )
        scored = with_struct_fields(docs, score_udf(sanitize_text(text_column)))
        return scored.withColumns(
            {
                category: scored[f"{category}_score"] >= threshold
                for category in self.links
            }
        )


@dataclass(frozen=True)
class ChainTrainer:
    """Fits a classifier chain on a sample capped by ``sample_size``, with up to ``n_terms`` candidate terms per model.

    Without labels, every probability is 0.5. A category with no positive examples is never predicted.
    """

    sample_size: SampleLimits = SampleLimits()
    n_folds: int = 4
    n_terms: int = 300
    l1: float = 0.3
    l2: float = 0.1
    id_column: str = "doc_id"
    text_column: str = "text"

    def fit(
        self, docs: DataFrame, labels: DataFrame, categories: Sequence[str]
    ) -> ToxicityChain:
        """Fit a chain on the binary ``categories`` columns of ``labels``, in the given order."""
        examples = self._examples(docs, labels, list(categories))
        return self._chain(
            examples, categories, examples.labels, range(len(categories))
        )

    def fit_from_one_label(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        n_kinds: int = 4,
    ) -> ToxicityChain:
        """Fit a chain from a single label: ``kind_1`` to ``kind_<n_kinds>``, followed by ``label_column``.

        The kinds are pseudo-labels obtained by clustering the documents labelled toxic by their terms.
        """
        examples = self._examples(docs, labels, [label_column])
        cluster_labels = _cluster_toxic_texts(
            examples.found, examples.labels[0] == 1, len(examples.vocabulary), n_kinds
        )
        categories = [*(f"kind_{i}" for i in range(1, n_kinds + 1)), label_column]
        return self._chain(
            examples,
            categories,
            [*cluster_labels, examples.labels[0]],
            [0] * len(categories),
        )

    def _examples(
        self, docs: DataFrame, labels: DataFrame, label_columns: list[str]
    ) -> _TrainingSet:
        sample = build_labelled_sample(
            docs,
            labels,
            label_columns,
            self.sample_size,
            self.id_column,
            self.text_column,
        )
        sample = with_sql_columns(sample, fold=f"pmod(hash(text), {self.n_folds:d})")
        top_terms = _select_chi_square_terms(
            sample, len(label_columns), self.n_folds, self.n_terms
        )
        vocabulary = pd.Index(np.unique(top_terms["term"]))
        features_udf = make_arrow_udf(
            partial(_extract_term_counts, vocabulary),
            "n_words long, terms array<int>, counts array<int>",
        )
        features = with_sql_columns(
            with_struct_fields(sample, features_udf("text")), draw="xxhash64(text)"
        ).drop("text")
        table = features.toArrow().sort_by("draw")
        (terms, offsets), (counts, _), (flat_labels, _) = (
            from_list_array(table[name].combine_chunks())
            for name in ("terms", "counts", "labels")
        )
        term_counts = _TermCounts(offsets_to_segment_ids(offsets), terms, counts)
        context = _brevity_feature(table["n_words"].to_numpy())
        folds = table["fold"].to_numpy()
        return _TrainingSet(
            vocabulary,
            top_terms,
            term_counts,
            folds,
            context,
            flat_labels.reshape(-1, len(label_columns)).T,
        )

    def _chain(
        self,
        examples: _TrainingSet,
        categories: Sequence[str],
        labels: Iterable[np.ndarray],
        label_indices: Iterable[int],
    ) -> ToxicityChain:
        """Fit each category to its ``labels``, using the terms selected for its label column in ``label_indices``."""
        top_terms = examples.telling
        term_counts = examples.found
        folds = examples.folds
        context = examples.context
        links = {}
        for category, targets, label_index in zip(categories, labels, label_indices):
            out_of_fold = np.zeros(len(folds))
            for fold in range(self.n_folds + 1):
                selected_terms = top_terms["term"][
                    (top_terms["category"] == label_index)
                    & (top_terms["left_out"] == fold)
                ]
                model = self._link(
                    term_counts,
                    context,
                    targets,
                    folds != fold,
                    examples.vocabulary,
                    selected_terms,
                )
                out_of_fold[folds == fold] = model.predict(term_counts, context)[
                    folds == fold
                ]
            links[category], context = model, np.column_stack([context, out_of_fold])
        return ToxicityChain(examples.vocabulary, links)

    def _link(
        self,
        term_counts: _TermCounts,
        context: np.ndarray,
        labels: np.ndarray,
        train_mask: np.ndarray,
        vocabulary: pd.Index,
        selected_terms: pd.Series,
    ) -> CategoryModel:
        """Fit one model on the texts in ``train_mask``, using all context features and L1-penalized ``selected_terms``."""
        term_indices = vocabulary.get_indexer(selected_terms)
        row_indices = sizes_to_offsets(train_mask)[term_counts.texts]
        entries = np.flatnonzero(train_mask[term_counts.texts])
        by_term = pd.Series(entries).groupby(term_counts.terms[entries]).indices
        columns = [(np.arange(len(values)), values) for values in context[train_mask].T]
        columns += [
            (row_indices[idx], np.log2(1 + term_counts.counts[idx]))
            for idx in (entries[by_term[term]] for term in term_indices)
        ]
        l1_penalties = [0] * context.shape[1] + [self.l1] * len(term_indices)
        weights, bias = fit_logistic(columns, labels[train_mask], l1_penalties, self.l2)
        context_weights, term_weights = np.split(weights, [context.shape[1]])
        return CategoryModel(
            np.bincount(term_indices, term_weights, len(vocabulary)),
            context_weights,
            bias,
        )
