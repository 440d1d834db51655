"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, decontaminate, redact secrets and tokenize.

Every stage takes the Spark session, the previous stage's output and the corpus directory.
All but the last preserve their input columns, including extra ones. Empty input produces empty output,
and fully duplicated rows (including the ID) are kept or dropped together. Texts are never truncated.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingworks.llm.batches import filter_documents
from filingworks.llm.corpus import Corpus
from filingworks.llm.decontamination import DEFAULT_MATCH_CONFIG, find_contamination
from filingworks.llm.near_duplicates import NearDuplicateDetector
from filingworks.llm.quality_rules import DecisionList
from filingworks.llm.queries import build_corpus_scanner, compute_token_digests
from filingworks.scratch import new_scratch_path
from filingworks.sources.folders import (
    exists,
    list_completed_subfolders,
    read_text,
    write_text,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using quality rules fitted on the corpus labels. Null and empty texts are dropped."""
    corpus = Corpus(spark, sf_dir)
    return filter_documents(
        docs, DecisionList.fit(corpus.documents, corpus.training_labels).apply, "kept"
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate near-duplicate documents, keeping the lowest ID per group. Rows with no words or no ID are kept."""
    return NearDuplicateDetector().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain or quote a benchmark item, verbatim or edited.

    Null and empty texts are kept, as are documents that match only text common to many items
    or an item too short to be conclusive.
    """
    benchmark = Corpus(spark, sf_dir).benchmark
    return filter_documents(
        docs,
        lambda texts: find_contamination(texts, benchmark, DEFAULT_MATCH_CONFIG),
        "NOT contaminated",
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. All rows are kept, and null texts remain null."""
    redacted = build_corpus_scanner(docs).redact(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token IDs, with digests of the IDs and the decoded text. Null texts have none."""
    return compute_token_digests(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def _validate_work_dir(spark: SparkSession, work_dir: str, sf_dir: str) -> None:
    """Record the input fingerprint and stage names in ``work_dir``, or raise if different ones are already recorded."""
    run_signature = " ".join(
        [
            Corpus(spark, sf_dir).fingerprint("documents", "labels", "benchmark"),
            *dict(STAGES),
        ]
    )
    if not exists(spark, f"{work_dir}/_inputs"):
        write_text(spark, f"{work_dir}/_inputs", run_signature)
    elif read_text(spark, f"{work_dir}/_inputs") != run_signature:
        raise ValueError(
            f"{work_dir} holds the work of a run with other inputs or stages; name a new folder"
        )


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output as Parquet for the next stage to read.

    Output goes under ``work_dir``, which defaults to a path in the shared scratch directory. Passing an
    earlier run's directory resumes after its completed stages, or raises ``ValueError`` if the input files
    have changed. Each stage attempt writes to its own subdirectory, so nothing is overwritten.
    """
    if work_dir:
        _validate_work_dir(spark, work_dir, sf_dir)
    docs = Corpus(spark, sf_dir).documents
    work_dir = work_dir or new_scratch_path(spark, "pipeline")
    for stage_name, stage in STAGES:
        stage_dir = f"{work_dir}/{stage_name}"
        attempt_id = next(iter(list_completed_subfolders(spark, stage_dir)), None)
        if attempt_id is None:
            attempt_id = uuid.uuid4().hex
            writer = stage(spark, docs, sf_dir).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(f"{stage_dir}/{attempt_id}")
        docs = spark.read.parquet(f"{stage_dir}/{attempt_id}")
    return docs
