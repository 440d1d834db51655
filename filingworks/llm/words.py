"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from filingworks.llm.ragged import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# 2^64 divided by the golden ratio: an odd multiplier that spreads bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to 64-bit values so that every input bit affects the high bits."""
    return (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def normalize_words(strings: pa.Array) -> pa.Array:
    """Lowercase strings and remove everything except letters, marks and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(strings), r"[^\pL\pM\pN]+", "")


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts stored as dictionary-encoded words.

    The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``. Per-word values
    are computed once on the vocabulary, ``distinct``, and looked up by code.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts on runs of space, tab, line feed, vertical tab, form feed and carriage return."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))._without_empty()

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> Self:
        """Build a batch from pre-tokenized input, with one list of words per text."""
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(word_lists.value_lengths().to_numpy()),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def where(self, vocab_mask: pa.Array) -> Self:
        """Filter words by ``vocab_mask``, which has one boolean per distinct word."""
        token_mask = vocab_mask.to_numpy(zero_copy_only=False)[self.codes]
        return type(self)(
            self.distinct,
            self.codes[token_mask],
            sizes_to_offsets(token_mask)[self.offsets],
        )

    def plain(self) -> Self:
        """Apply :func:`normalize_words` and drop words that become empty."""
        encoded = normalize_words(self.distinct).dictionary_encode()
        return type(self)(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.offsets
        )._without_empty()

    def with_single(self, char_class: str) -> Self:
        """Split words so that each character matching the regex class ``char_class`` becomes its own token."""
        if not pc.any(pc.match_substring_regex(self.distinct, char_class)).as_py():
            return self
        subwords = self.of(
            pc.replace_substring_regex(self.distinct, char_class, r" \0 ")
        )
        sizes = subwords.counts[self.codes]
        codes = subwords.codes[concat_ranges(subwords.offsets[self.codes], sizes)]
        return type(self)(
            subwords.distinct, codes, sizes_to_offsets(sizes)[self.offsets]
        )

    def n_distinct(self) -> np.ndarray:
        """Count the distinct words in each text."""
        keys = np.sort(offsets_to_segment_ids(self.offsets) << 32 | self.codes)
        return np.bincount(
            keys[np.diff(keys, prepend=-1) != 0] >> 32, minlength=len(self.counts)
        )

    def windows(self, width: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each word, and whether that n-gram has all ``width`` words.

        ``hashes`` has one value per distinct word. N-grams are truncated at text boundaries.
        """
        positions = np.arange(len(self.codes)) + offsets_to_segment_ids(
            self.offsets
        ) * (width - 1)
        length = len(self.codes) + len(self.counts) * (width - 1)
        padded = np.zeros(length + width, np.uint64)
        is_word = np.zeros(length + width, bool)
        padded[positions], is_word[positions] = hashes[self.codes], True
        combined = padded[:length]
        for shift in range(1, width):
            combined = mix_hashes(combined) + padded[shift : length + shift]
        return mix_hashes(combined[positions]), is_word[positions + width - 1]

    def _without_empty(self) -> Self:
        return self.where(pc.not_equal(self.distinct, ""))
