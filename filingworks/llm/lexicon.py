"""Embeddings of hashed words, derived from their document frequencies in a labelled sample."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingworks.functions.expressions import aliased_columns
from filingworks.llm.batches import make_arrow_udf
from filingworks.llm.ragged import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from filingworks.llm.words import TokenizedTexts, hash_strings, normalize_words

N_BUCKETS = 1 << 19
N_DIMENSIONS = 2

# Smoothing prior: a word's label association is shrunk by half when it occurs in this many documents.
_PRIOR_DOCUMENTS = 10


def hash_to_buckets(words: pa.Array) -> np.ndarray:
    """Return the hash bucket of each word, ignoring case and punctuation."""
    return (hash_strings(normalize_words(words)) % N_BUCKETS).astype(np.int64)


def _distinct_buckets(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    keys = np.sort(
        offsets_to_segment_ids(words.offsets) * N_BUCKETS
        + hash_to_buckets(words.distinct)[words.codes]
    )
    doc_indices, buckets = np.divmod(keys[run_offsets(keys)[:-1]], N_BUCKETS)
    return to_list_array(
        buckets.astype(np.int32),
        sizes_to_offsets(np.bincount(doc_indices, minlength=len(texts))),
    )


@dataclass(frozen=True)
class Lexicon:
    """Document frequencies per bucket (``counts``) and document ``totals``, for the poor (0) and good (1) labels."""

    counts: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, sample_df: DataFrame) -> Self:
        """Build a lexicon from rows of ``text`` and a 0/1 ``label``. At most one row per bucket is collected to the driver."""
        label_aggs = aliased_columns(
            poor="int(count_if(label = 0))", good="int(count_if(label = 1))"
        )
        bucket_col = F.explode(
            make_arrow_udf(_distinct_buckets, "array<int>")("text")
        ).alias("bucket")
        bucket_counts = (
            sample_df.select("label", bucket_col)
            .groupBy("bucket")
            .agg(*label_aggs)
            .toArrow()
        )
        seen_buckets, *count_columns = (
            column.to_numpy() for column in bucket_counts.columns
        )
        counts = np.zeros((N_BUCKETS, 2), np.int32)
        counts[seen_buckets] = np.column_stack(count_columns)
        return cls(counts, np.array(sample_df.agg(*label_aggs).first()))

    def embedding(
        self, buckets: np.ndarray, own_label: int | None = None
    ) -> np.ndarray:
        """Return each bucket's log frequency in good documents, scaled from 0 to 1, and its association with that label.

        For a document in the training sample, pass ``own_label`` to use leave-one-out counts, so it is treated as unseen.
        """
        own_counts = np.arange(2) == own_label
        (poor, good), (total_poor, total_good) = (
            self.counts[buckets] - own_counts
        ).T, self.totals - own_counts
        expected_good = (poor + good) * total_good / max(total_poor + total_good, 1)
        log_frequency = np.log1p(good) / np.log1p(max(total_good, 1))
        return np.column_stack(
            [log_frequency, (good - expected_good) / (poor + good + _PRIOR_DOCUMENTS)]
        )
