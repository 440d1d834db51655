"""Document-level and word-level counts and ratios for text quality filtering."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from filingworks.llm.batches import (
    make_arrow_udf,
    limit_batch_bytes,
    sanitize_text,
    with_struct_fields,
)
from filingworks.llm.ragged import (
    to_struct_array,
    from_binary_array,
    offsets_to_segment_ids,
    segment_sums,
)
from filingworks.llm.words import TokenizedTexts, mix_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIO_COLUMNS = (
    "chars_per_word",
    "symbols_per_word",
    "digits_per_word",
    "exclamations_per_word",
    "sentence_ends_per_word",
    "upper_word_share",
    "stutter_share",
    "repeat_word_share",
    "distinct_word_share",
    "dup_line_share",
    "words_per_line",
)


def _flag_repeated_ngrams(words: TokenizedTexts) -> np.ndarray:
    """Flag words in any n-gram that occurs more than once in the same text, comparing n-grams by 64-bit hash."""
    hashes, is_complete = words.windows(
        REPEAT_WINDOW,
        np.random.default_rng(0).bit_generator.random_raw(len(words.distinct)),
    )
    positions = np.flatnonzero(is_complete)
    keys = mix_hashes(hashes[positions]) + offsets_to_segment_ids(words.offsets)[
        positions
    ].astype(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    starts = positions[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[starts + shift] = True
    return is_repeated


def compute_word_metrics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Return per-word counts and flags, keyed by the name of the ratio column that holds their per-text mean.

    ``stutter_share`` flags words that are identical to the preceding word.
    """
    data, offsets = from_binary_array(words.distinct)

    def count_chars(characters: bytes) -> np.ndarray:
        return segment_sums(
            np.isin(np.arange(256), list(characters))[data], offsets
        ).astype(np.int32)[words.codes]

    repeats_previous = np.diff(words.codes, prepend=-1) == 0
    repeats_previous[words.offsets[:-1][words.counts > 0]] = False
    return {
        "chars_per_word": pc.utf8_length(words.distinct).to_numpy()[words.codes],
        "symbols_per_word": count_chars(SYMBOLS),
        "digits_per_word": count_chars(b"0123456789"),
        "exclamations_per_word": count_chars(b"!"),
        "sentence_ends_per_word": count_chars(b".?"),
        "upper_word_share": pc.utf8_is_upper(words.distinct).to_numpy(
            zero_copy_only=False
        )[words.codes],
        "stutter_share": repeats_previous,
        "repeat_word_share": _flag_repeated_ngrams(words),
    }


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    lines = lines.where(pc.not_equal(pc.ascii_ltrim_whitespace(lines.distinct), ""))
    n_dup_lines = lines.counts - lines.n_distinct()
    totals = {
        name: segment_sums(values, words.offsets)
        for name, values in compute_word_metrics(words).items()
    }
    totals["distinct_word_share"] = words.n_distinct()
    return to_struct_array(
        n_words=words.counts,
        word_chars=totals["chars_per_word"],
        n_symbols=totals["symbols_per_word"],
        n_dup_lines=n_dup_lines,
        n_repeat_words=totals["repeat_word_share"],
        **{name: total / np.maximum(words.counts, 1) for name, total in totals.items()},
        dup_line_share=n_dup_lines / np.maximum(lines.counts, 1),
        words_per_line=words.counts / np.maximum(lines.counts, 1),
    )


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``RATIO_COLUMNS``, computed over each full text; all are 0 for null or empty text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points and
    ``n_symbols`` counts characters in ``SYMBOLS``. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts words in 5-grams that occur more than
    once in the text, including the first occurrence.
    """
    limit_batch_bytes(docs.sparkSession)
    result_schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            *(f"{name} double" for name in RATIO_COLUMNS),
        ]
    )
    return with_struct_fields(
        docs,
        make_arrow_udf(_compute_statistics, result_schema)(sanitize_text(text_column)),
    )
