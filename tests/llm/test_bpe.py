import base64
import hashlib
import os
import random
import tracemalloc
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filingworks.llm import bpe
from filingworks.llm.pretokenizer import Class, pretokenizer
from filingworks.llm.queries import VOCABULARY_FILE, token_round_trip
from filingworks.llm.ragged import from_binary_array
from tests.compare import get_final_plan, records, read_table_records
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.text(
    "'''  \n\tstmdrvellLSa1²é漢!\u00a0\u0301\x1c😀", max_size=24
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_pretokenizer_matches_reference_regex(texts):
    data, offsets = from_binary_array(pa.array(texts, pa.string()))
    pieces = [
        bytes(data[start:end]).decode()
        for start, end in pairwise(pretokenizer().piece_offsets(data, offsets))
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@pytest.mark.parametrize(
    "pattern, classes",
    [
        (r"\p{L}", range(Class.LETTER, len(Class))),
        (r"\p{N}", [Class.NUMBER]),
        (r"\s", [Class.SPACE, Class.BLANK]),
    ],
)
def test_code_point_classes_match_tiktoken(pattern, classes):
    ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    matched = bytes(
        matcher.encode_ordinary(
            "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        )
    ).decode()
    assert (
        list(map(ord, matched))
        == np.flatnonzero(np.isin(pretokenizer().classes, classes)).tolist()
    )


@pytest.mark.parametrize("block_bytes", [3, 50, 2048])
def test_merge_tie_breaking_and_whole_piece_lookup_match_tiktoken(
    monkeypatch, block_bytes
):
    monkeypatch.setattr(bpe, "_HEAP_BLOCK_BYTES", block_bytes)
    rng = random.Random(1)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    pieces = [
        *tokens,
        *(bytes(rng.choices(b"ab", k=rng.randint(1, 200))) for _ in range(500)),
    ]
    reference_encoder = tiktoken.Encoding(
        "tiny", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    merged = bpe.Vocabulary.of(ranks).merge(pa.array(pieces, pa.large_binary()))
    assert merged.to_pylist() == [
        reference_encoder.encode_ordinary(piece.decode()) for piece in pieces
    ]


def test_later_block_can_change_all_preceding_tokens(monkeypatch):
    monkeypatch.setattr(bpe, "_HEAP_BLOCK_BYTES", 51)
    descending_pairs = [bytes([byte - 1, byte]) for byte in range(255, 0, -1)]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *descending_pairs]
        )
    }
    (ids,) = (
        bpe.Vocabulary.of(ranks)
        .merge(pa.array([bytes(range(256))], pa.large_binary()))
        .to_pylist()
    )
    assert ids == [ranks[bytes([byte, byte + 1])] for byte in range(0, 256, 2)]


def test_merging_long_piece_has_bounded_peak_memory(vocabulary, expected_ids):
    text = "".join(random.Random(0).choices("acgt", k=100_000))
    vocabulary.merge(pa.array([b"warm" * 99], pa.large_binary()))
    tracemalloc.start()
    merged = vocabulary.merge(pa.array([text.encode()], pa.large_binary()))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert merged.to_pylist() == [expected_ids(text)] and peak_bytes < 10 * len(text)


def test_edge_case_texts_round_trip_with_correct_offsets(
    spark, vocabulary, expected_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        "we'll  see\n\n <|endoftext|> 12",
        "x",
        " " * 5000 + "a",
        "漢字" * 2000,
    ]
    docs_df = documents(spark, texts, token_ids="clash", decoded="clash", note="kept")
    rows = collect_sorted_by_id(
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).withColumn(
            "ids", bpe.to_id_array()
        )
    )
    for row, text in zip(rows, texts, strict=True):
        ids = expected_ids(text or "")
        assert (row["ids"], row["n_tokens"], row["decoded"].decode(), row["note"]) == (
            ids,
            len(ids),
            text or "",
            "kept",
        )
        lengths = map(
            len, vocabulary.tokens.take(pa.array(ids, pa.int32())).to_pylist()
        )
        assert row["token_offsets"] == list(accumulate(lengths, initial=0))[:-1]


def test_text_exceeding_chunk_size_is_fully_encoded(spark, vocabulary, expected_ids):
    text = "".join(
        random.Random(0).choices(
            ["we", "'ll", " ", "  ", "\n", "é\u00a0", "12", "."], k=2_500_000
        )
    )
    packed_ids = (
        bpe.encode(documents(spark, [text]), vocabulary).select("token_ids").first()[0]
    )
    assert packed_ids == np.array(expected_ids(text), "<u4").tobytes()


def test_cached_pieces_encode_correctly_across_batches(
    spark, configure, vocabulary, expected_ids
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    texts = [generate_prose(seed % 7, 300) for seed in range(30)]
    rows = collect_sorted_by_id(
        bpe.encode(documents(spark, texts), vocabulary).select(
            "doc_id", bpe.to_id_array().alias("ids")
        )
    )
    assert [row["ids"] for row in rows] == list(map(expected_ids, texts))


def test_decode_range_slices_by_token_offsets(spark, vocabulary):
    encoded_df = bpe.encode(documents(spark, ["the café is open"]), vocabulary)
    slice_columns = [
        bpe.decode_range(F.lit(a), F.lit(b)).cast("string")
        for a, b in ((0, 1), (1, 3), (3, 99), (9, 99))
    ]
    assert list(encoded_df.select(*slice_columns).first()) == [
        "the",
        " café is",
        " open",
        "",
    ]


def test_decode_handles_null_and_unknown_ids(spark, vocabulary):
    encoded_df = spark.createDataFrame(
        [(0, None), (1, b"\xff\xff\xff\xff")], "doc_id long, token_ids binary"
    )
    assert [
        row["decoded"].decode()
        for row in collect_sorted_by_id(bpe.decode(encoded_df, vocabulary))
    ] == ["", "\ufffd"]


def test_invalid_utf8_is_encoded_as_the_replacement_character(spark, vocabulary):
    docs_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert (
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).first().decoded.decode()
        == "a\ufffdb"
    )


def test_empty_table(spark, vocabulary):
    assert (
        records(bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary))
        == []
    )


def test_report_matches_tiktoken_digests_without_shuffle(
    spark, sample_dir, expected_ids
):
    report_df = token_round_trip(spark, sample_dir)
    for row, doc in zip(
        collect_sorted_by_id(report_df),
        read_table_records(sample_dir, "documents"),
        strict=True,
    ):
        ids = np.array(expected_ids(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        assert tuple(row.values()) == (doc["doc_id"], len(ids), *digests)
    assert "Exchange" not in get_final_plan(report_df)
