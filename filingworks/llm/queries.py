"""Report queries, each applying one operator with its production settings to a full corpus table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from filingworks.functions.expressions import aliased_columns
from filingworks.llm import bpe
from filingworks.llm.corpus import Corpus
from filingworks.llm.decontamination import DEFAULT_MATCH_CONFIG, find_contamination
from filingworks.llm.divergence import SourceProfiles
from filingworks.llm.main_text import extract_main_text
from filingworks.llm.markov import (
    RandomnessModel,
    generate_labelled_samples,
    sample_words,
)
from filingworks.llm.near_duplicates import NearDuplicateDetector
from filingworks.llm.quality_classifier import QualityClassifier
from filingworks.llm.quality_rules import DecisionList
from filingworks.llm.samples import is_held_out
from filingworks.llm.secret_scan import PATTERNS, RANDOM_KIND, SecretScanner
from filingworks.llm.text_statistics import COUNT_COLUMNS
from filingworks.llm.toxicity import ChainTrainer
from filingworks.llm.url_filter import apply_url_rules, create_rule_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Default URL policy, as (verdict, host, path prefix) tuples.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def compute_token_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, SHA-256 digests of its token IDs and decoded text, and the packed IDs."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE, tokenizer_dir)
    tokenized = bpe.encode(
        docs.select("doc_id", "text"), vocabulary, extras=["decoded"]
    )
    digests = aliased_columns(
        ids_sha256="sha2(token_ids, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return tokenized.select("doc_id", "n_tokens", *digests, "token_ids")


def build_corpus_scanner(docs: DataFrame) -> SecretScanner:
    """Build a secret scanner trained to treat words from ``docs`` and from source code as non-random."""
    return SecretScanner(
        RandomnessModel.fit(
            generate_labelled_samples(docs.sparkSession, sample_words(docs))
        )
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests for verifying both steps."""
    return compute_token_digests(Corpus(spark, data_dir).documents, tokenizer_dir).drop(
        "token_ids"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and whether deduplication keeps it."""
    return NearDuplicateDetector().groups(Corpus(spark, data_dir).documents)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its pattern matches, and all secret spans.

    Spans are formatted as ``kind:start:end``. A pattern's span covers the whole match, so the span of an
    assignment starts at the variable name.
    """
    docs = Corpus(spark, data_dir).documents
    scanner = replace(
        build_corpus_scanner(docs),
        patterns=tuple(pattern._replace(whole_match=True) for pattern in PATTERNS),
    )

    def build_count_expr(kind: str) -> str:
        return (
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pattern_spans = f"filter(secrets, span -> span.kind <> '{RANDOM_KIND}')"
    return scanner.scan(docs).selectExpr(
        "doc_id",
        *(build_count_expr(pattern.kind) for pattern in PATTERNS),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
        build_count_expr(RANDOM_KIND),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items, and closest match's distance in words."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(
        corpus.documents, corpus.benchmark, DEFAULT_MATCH_CONFIG
    ).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(matches)) AS n_matches",
        "matches.item_id AS item_ids",
        "array_min(matches.distance) AS least_distance",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction, with overall and per-category probabilities."""
    corpus = Corpus(spark, data_dir)
    chain = ChainTrainer().fit_from_one_label(corpus.documents, corpus.training_labels)
    score_columns = [f"{category}_score" for category in reversed(chain.links)]
    return chain.apply(corpus.documents).select(
        "doc_id", "toxic", *score_columns, is_held_out().alias("held_out")
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Return the matching URL rule and verdict for each page. URLs that match no rule are allowed."""
    pages = Corpus(spark, data_dir).pages.select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, rules)).drop("url")


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, whether it passes the quality rules, and the first matching learned rule."""
    corpus = Corpus(spark, data_dir)
    evaluated = DecisionList.fit(corpus.documents, corpus.training_labels).apply(
        corpus.documents
    )
    return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rule_no")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out of training."""
    corpus = Corpus(spark, data_dir)
    scored = QualityClassifier.fit(corpus.documents, corpus.training_labels).apply(
        corpus.documents
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    return extract_main_text(Corpus(spark, data_dir).pages).select(
        "page_id", "url", "text", "n_chars"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distances to other sources (part ``pair``) and distinctive terms (part ``term``) per language and source."""
    profiles = SourceProfiles.of(Corpus(spark, data_dir).documents)
    pairs = profiles.distances().selectExpr(
        "lang", "source", "'pair'", "peer", "distance", "rank"
    )
    terms = profiles.telling_terms().selectExpr(
        "lang", "source", "'term'", "term", "excess", "rank"
    )
    return pairs.union(terms).toDF("lang", "source", "part", "item", "value", "rank")
