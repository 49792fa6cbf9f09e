"""Dictionary-encode the words in a batch of texts, so expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ledgerstar.llm.algorithms.arrays import sizes_to_offsets, concat_ranges, splitmix64

# The rolling hash base can be any odd number.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash per word. Splits like ``TokenizedTexts.of`` but avoids building a vocabulary."""
    padded = np.frombuffer(b"".join([b" ", text, b" " * 8]), np.uint8)
    in_word = (padded != ord(" ")) & ((padded < ord("\t")) | (padded > ord("\r")))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes at each position, together with the number of bytes ``remaining`` in the word."""
        excess_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
        return splitmix64(
            splitmix64(uint64_view[positions] << excess_bits)
            + remaining.view(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_blocks)
    byte_offsets = 8 * concat_ranges(np.ones_like(long_words), extra_blocks)
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(
            starts[word_indices] + byte_offsets, lengths[word_indices] - byte_offsets
        ),
    )
    return hashes


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` word hashes starting at each position, truncated at the end of the array."""
    window_hashes = hashes.copy()
    for shift in range(1, length):
        window_hashes *= np.uint64(_HASH_BASE)
        window_hashes[:-shift] += hashes[shift:]
    return window_hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts`` on ASCII whitespace. Texts must not be null."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        offsets = sizes_to_offsets(is_word)[
            sizes_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        return cls(offsets, encoded.indices.to_numpy()[is_word], encoded.dictionary)

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> list[str]:
        """Return the vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def expanded(
        self, offsets: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its row in a vocabulary-indexed ragged array and return (text offsets, values)."""
        sizes = np.diff(offsets)[self.codes]
        return (
            sizes_to_offsets(sizes)[self.offsets],
            values[concat_ranges(offsets[self.codes], sizes)],
        )

    def rewritten(self, rewrite: Callable[[str], str]) -> TokenizedTexts:
        """Replace, split or drop words.

        ``rewrite`` receives the whole vocabulary as one string, one word per line, and must preserve the line breaks.
        """
        replacements = TokenizedTexts.of(
            pa.array(rewrite("\n".join(self.spellings())).split("\n"), pa.string())
        )
        return TokenizedTexts(
            *self.expanded(replacements.offsets, replacements.codes),
            replacements.vocabulary,
        )

    def joined(self) -> list[str]:
        """Return each text's words joined by single spaces."""
        token_lists = pa.LargeListArray.from_arrays(
            self.offsets, self.vocabulary.take(self.codes)
        )
        return pc.binary_join(
            token_lists, pa.scalar(" ", self.vocabulary.type)
        ).to_pylist()

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. Unlike dictionary codes, hashes are stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span ``codes[start:end]``, in time independent of the span's length."""
        num_words = len(self.codes)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.vocabulary_hashes()[self.codes]
            * np.cumprod(np.full(num_words, _HASH_BASE, np.uint64)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(
            np.full(num_words + 1, _INVERSE_HASH_BASE, np.uint64)
        )
        return splitmix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )
