import hashlib
import random
import re
import string
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from filingworks.llm.markov import (
    ALPHABET,
    RandomnessModel,
    generate_labelled_samples,
    sample_words,
)
from filingworks.llm.queries import secret_report
from filingworks.llm.secret_scan import SecretScanner
from tests.compare import get_final_plan, records, read_table_records
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

# All keys, tokens and passwords in this file are fake test values.
HEX_TOKEN = "9f86d081884c7d659a2feaa0c55ad015"
HIGH_ENTROPY_TOKEN = "q7Zk2LxP9vTn4RbW8sYc1HdJ"

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def find_pattern_spans(text, whole_match=False):
    matches = [
        (match.start(0 if whole_match else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def redact_spans(text, spans):
    redacted_positions = {i for _, start, end in spans for i in range(start, end)}
    return "".join(
        (
            "[SECRET]" * (i - 1 not in redacted_positions)
            if i in redacted_positions
            else char
        )
        for i, char in enumerate(text)
    )


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner(RandomnessModel.fit(generate_labelled_samples(spark)))


def scan(spark, scanner, texts):
    rows = collect_sorted_by_id(
        scanner.scan(documents(spark, texts, secrets="clash", span="clash"))
    )
    return [[tuple(span.values()) for span in row["secrets"]] for row in rows]


def test_spans_match_known_examples(spark, scanner):
    cases = {
        f'😀 token = "{HEX_TOKEN}"': [("assign", 11, 43), ("hex", 11, 43)],
        "PassWD:1234567 secret'= 'abcdefgh": [("assign", 25, 33)],
        "token=token: abcdefghij": [],
        "AKIA" + "A" * 11 + " AKIA" + "A" * 12: [("access", 16, 32)],
        "a" * 31 + " " + "a" * 32: [("hex", 32, 64)],
        f"use {HIGH_ENTROPY_TOKEN} here": [("random", 4, 28)],
    }
    detections = scan(spark, scanner, list(cases))
    assert [
        [span for span in spans if span[0] != "random"] for spans in detections[:-1]
    ] + detections[-1:] == list(cases.values())
    assert detections[0] == next(iter(cases.values()))


def test_spans_and_redactions_match_brute_force_on_edge_cases(spark, scanner):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "toKen",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "\ufeff",
        "AKIA",
        "ABCDEF12",
        HEX_TOKEN,
        HIGH_ENTROPY_TOKEN,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"é{HEX_TOKEN} " * 20_000,
        *("".join(rng.choices(fragments, k=25)) for _ in range(400)),
    ]
    redacted_rows = collect_sorted_by_id(scanner.redact(documents(spark, texts)))
    for text, spans, row in zip(
        texts, scan(spark, scanner, texts), redacted_rows, strict=True
    ):
        assert [span for span in spans if span[0] != "random"] == find_pattern_spans(
            text
        )
        assert row["text"] == (text and redact_spans(text, spans))


def test_detects_unseen_keys_without_flagging_identifiers(spark, scanner):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 64)))
        for alphabet in alphabets
        for _ in range(100)
    ]
    non_secrets = """
        AbstractSingletonProxyFactoryBean internationalization MAXIMUM_RETRY_ATTEMPTS getElementsByTagName
        /usr/share/applications/editor content-security-policy 4713403953524564 snake_case_variable_name
        Donaudampfschifffahrtsgesellschaft XMLHttpRequestUpload release-candidate-2024 -------------------------
        IllegalArgumentException com/example/billing/InvoiceRepository ________________________ thequickbrownfoxjumps
    """.split()
    detections = scan(spark, scanner, keys + non_secrets)
    assert sum(map(bool, detections[: len(keys)])) >= 0.95 * len(keys)
    assert [
        text for text, spans in zip(non_secrets, detections[len(keys) :]) if spans
    ] == []


@pytest.mark.parametrize(
    ("before", "alphabet", "length"),
    [
        (
            "https://hooks.example.com/services/incoming/notifications/",
            string.ascii_letters + string.digits,
            24,
        ),
        ("", string.ascii_lowercase, 32),
    ],
    ids=["at the end of a path", "lower case"],
)
def test_detects_url_embedded_and_lowercase_keys(
    spark, scanner, before, alphabet, length
):
    rng = random.Random(0)
    detections = scan(
        spark,
        scanner,
        [before + "".join(rng.choices(alphabet, k=length)) for _ in range(400)],
    )
    assert sum(map(bool, detections)) >= 0.9 * 400


def test_log_likelihood_ratios_match_brute_force_over_all_substrings(spark, scanner):
    tokens = [
        HIGH_ENTROPY_TOKEN,
        HEX_TOKEN,
        f"/some/path/{HIGH_ENTROPY_TOKEN}/more",
        "onlyletters",
        "é?a",
        "ab" * 30,
    ]
    n_states = len(ALPHABET) + 1
    scored_df = documents(spark, tokens).withColumn(
        "ratios", scanner.model.log_likelihood_ratios(F.col("text"), 0.3)
    )
    for token, row in zip(tokens, collect_sorted_by_id(scored_df), strict=True):
        log_ratios = scanner.model.log_ratios[
            n_states**2 * bool(re.fullmatch("[a-z]+", token)) :
        ]
        transition_scores = [
            log_ratios[prev * n_states + curr]
            for prev, curr in pairwise(
                [0, *(ALPHABET.find(char) + 1 for char in token)]
            )
        ]
        substring_scores = (
            sum(transition_scores[start:end]) - 0.3 * (end - start)
            for end in range(len(token) + 1)
            for start in range(end + 1)
        )
        assert (row["ratios"]["total"], row["ratios"]["best"]) == pytest.approx(
            (sum(transition_scores), max(substring_scores))
        )


def test_randomness_model_follows_training_labels(spark):
    rows = [
        ("ab" * 20, True),
        ("cd" * 20, False),
        (None, True),
        ("", False),
        ("é", True),
        ("ab", None),
    ]
    scanner = SecretScanner(
        RandomnessModel.fit(
            spark.createDataFrame(rows, "sample string, is_random boolean")
        )
    )
    assert scan(spark, scanner, ["ab" * 10, "cd" * 10]) == [[("random", 0, 20)], []]


def test_empty_tables(spark, scanner):
    assert (
        records(scanner.scan(documents(spark, [])))
        == records(scanner.redact(documents(spark, [])))
        == []
    )
    assert sample_words(documents(spark, [])) == []
    assert set(
        RandomnessModel.fit(generate_labelled_samples(spark, n_per_style=0)).log_ratios
    ) == {0}


def test_report_assignment_spans_start_at_key_name(spark, tmp_path):
    cases = {
        f'😀 token = "{HEX_TOKEN}"': "assign:2:43,hex:11:43",
        "PassWD:1234567 secret'= 'abcdefgh": "assign:15:33",
        None: "",
    }
    documents(spark, list(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    assert [
        (row["spans"], row["base_sha256"])
        for row in collect_sorted_by_id(secret_report(spark, str(tmp_path)))
    ] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in cases.values()
    ]


def test_report_matches_brute_force_without_python_udfs_or_shuffle(spark, sample_dir):
    report_df = secret_report(spark, sample_dir)
    rows = collect_sorted_by_id(report_df)
    for row, doc in zip(rows, read_table_records(sample_dir, "documents"), strict=True):
        expected_spans = [
            ":".join(map(str, span))
            for span in find_pattern_spans(doc["text"], whole_match=True)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ] == expected_spans
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind, *_ in RULES
        )
    assert sum(row["n_assign"] for row in rows) and sum(
        row["n_random"] for row in rows
    ) <= 0.002 * len(rows)
    assert not re.search("Python|Arrow|Exchange", get_final_plan(report_df))
