"""Size-limited samples of labelled documents for training classifiers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingworks.llm.batches import sanitize_text
from filingworks.operators.keyed import first_per_key
from filingworks.scratch import materialize


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the one-third holdout split used for evaluation; false for a null id."""
    return (F.crc32(F.col(id_column).cast("string")) % 3).eqNullSafe(1)


def sample_by_hash(df: DataFrame, column: str, n_rows: int) -> DataFrame:
    """Sample at most ``n_rows`` rows by a hash of ``column``, independent of partitioning and row order."""
    sample_hash = F.pmod(F.xxhash64(column), F.lit(1 << 62))
    # Pre-filter so that each task doesn't send its own top ``n_rows`` rows to the global limit.
    fraction = min(1.0, (2 * n_rows + 100) / max(df.count(), 1))
    return (
        df.where(sample_hash < fraction * (1 << 62))
        .orderBy(sample_hash, *df.columns)
        .limit(n_rows)
    )


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size in bytes for a training sample."""

    documents: int = 20_000
    text_bytes: int = 48 << 20


def build_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_columns: list[str],
    limits: SampleLimits,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return a materialized sample with untruncated ``text`` and ``labels``, an array of 0 or 1 per label column.

    Label rows with a null id or label are dropped. Duplicate ids and texts are deduplicated, taking the
    maximum of each label. If an id has several texts, the lexicographically greatest is kept.
    """
    label_names = [f"label_{i}" for i in range(len(label_columns))]
    binary_labels = [
        (F.col(column).cast("int") != 0).cast("int") for column in label_columns
    ]
    max_labels = [F.max(name).alias(name) for name in label_names]
    labels_by_id = (
        labels.select(id_column, *binary_labels)
        .toDF("id", *label_names)
        .dropna()
        .groupBy("id")
        .agg(*max_labels)
    )
    sampled_labels = F.broadcast(sample_by_hash(labels_by_id, "id", limits.documents))
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    ).join(sampled_labels, "id")
    sample = materialize(
        first_per_key(texts, ["id"], ["text DESC"])
        .groupBy(sanitize_text("text").alias("text"))
        .agg(*max_labels)
        .where(F.octet_length("text") <= limits.text_bytes)
        .select("text", F.array(*label_names).alias("labels"))
        .withColumns({"draw": F.xxhash64("text"), "n_bytes": F.octet_length("text")})
    )
    running_bytes = sample.select(
        "draw",
        F.sum("n_bytes")
        .over(Window.partitionBy(F.lit(0)).orderBy("draw"))
        .alias("total"),
    )
    cutoff_hash = (
        running_bytes.where(F.col("total") <= limits.text_bytes)
        .agg(F.max("draw"))
        .first()[0]
    )
    return sample.where(F.col("draw") <= cutoff_hash).select("text", "labels")
