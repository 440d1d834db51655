"""Digests for validating formatted conversations against their source without comparing the full texts."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from filingworks.llm.chat import ChatTemplate, parse_conversations

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest_conversation(conv_id: int, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(part["loss_text"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's parts in order, a few at a time, since partial SHA-256 digests cannot be merged."""
    slices = (
        batch[start : start + 64]
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    parts = (part for batch_slice in slices for part in batch_slice.to_pylist())
    rows = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    yield from (
        pa.RecordBatch.from_pylist(list(chunk)) for chunk in batched(rows, 4096)
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return the sizes and SHA-256 digests of the parsed turns and loss text for each integer ``conv_id``.

    A turn is hashed as its role and its text, each followed by a line feed.
    """
    parts_df = parse_conversations(formatted_df, template).selectExpr(
        "bigint(conv_id)",
        "part",
        "turns",
        "loss_text",
        "length(formatted) AS formatted_chars",
    )
    return (
        parts_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_batches, _DIGEST_SCHEMA)
    )
