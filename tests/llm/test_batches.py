import pytest
from pyspark.sql import functions as F

from filingworks.llm import bpe
from filingworks.llm.decontamination import find_contamination
from filingworks.llm.near_duplicates import NearDuplicateDetector
from filingworks.llm.quality_rules import DecisionList
from filingworks.llm.ragged import portions
from tests.llm.texts import documents, generate_prose

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT = generate_prose("copied", 1000)
N_COPIES = 6_000_000 // len(TEXT)
SINGLE_BYTE_VOCABULARY = bpe.Vocabulary.of({bytes([byte]): byte for byte in range(256)})


@pytest.fixture
def copies(spark, monkeypatch):
    """Return 6 MB of text in one partition, with the Arrow batch limit unset and workers rejecting batches over 3 MB."""

    def portions_with_size_check(sizes, limit):
        if sizes.sum() > 3_000_000:
            raise ValueError(f"a batch of {sizes.sum()} bytes")
        return portions(sizes, limit)

    for module in ("batches", "decontamination"):
        monkeypatch.setattr(
            f"filingworks.llm.{module}.portions", portions_with_size_check
        )
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    return spark.range(N_COPIES, numPartitions=1).select(
        F.col("id").alias("doc_id"), F.lit(TEXT).alias("text")
    )


def test_quality_rules_limit_arrow_batch_size(copies):
    assert (
        DecisionList().apply(copies).where("kept AND n_words = 1000").count()
        == N_COPIES
    )


def test_deduplication_limits_arrow_batch_size(copies):
    assert (
        NearDuplicateDetector().groups(copies).where("component_id = 0").count()
        == N_COPIES
    )


def test_decontamination_limits_arrow_batch_size(spark, copies):
    benchmark_df = documents(spark, [" ".join(TEXT.split()[-30:])]).toDF(
        "item_id", "text"
    )
    assert (
        find_contamination(copies, benchmark_df).where("contaminated").count()
        == N_COPIES
    )


def test_encoding_limits_arrow_batch_size(copies):
    assert (
        bpe.encode(copies, SINGLE_BYTE_VOCABULARY)
        .where("n_tokens = octet_length(text)")
        .count()
        == N_COPIES
    )


def test_decoding_limits_arrow_batch_size(copies):
    encoded_df = copies.withColumn(
        "token_ids",
        F.lit(b"".join(byte.to_bytes(4, "little") for byte in TEXT.encode())),
    )
    assert (
        bpe.decode(encoded_df, SINGLE_BYTE_VOCABULARY)
        .where("string(decoded) = text")
        .count()
        == N_COPIES
    )


def test_text_exceeding_batch_limit_is_not_truncated(spark):
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    docs_df = documents(spark, [TEXT, " ".join([TEXT] * N_COPIES), TEXT]).coalesce(1)
    word_counts_df = DecisionList().apply(docs_df).select("doc_id", "n_words")
    assert dict(word_counts_df.collect()) == {0: 1000, 1: 1000 * N_COPIES, 2: 1000}


def test_preserves_configured_batch_limit(spark, configure):
    configure({ARROW_BATCH_BYTES_KEY: "8m"})
    DecisionList().apply(documents(spark, [TEXT]))
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "8m"
