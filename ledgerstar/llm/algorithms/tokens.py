"""Token ids from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerstar.llm.algorithms.arrays import sizes_to_offsets
from ledgerstar.llm.algorithms.words import TokenizedTexts

ID_TYPE = np.dtype("<u4")

# About 150 MB.
_WORD_CACHE_SIZE = 1_000_000
_ENCODE_BATCH_SIZE = 1024
_WORDS_PER_SEQUENCE = 128
_WORD_SEPARATOR = " ~ "
# A tokenizer that cares about white space, or lets a token span it, shows so on this text.
_PROBE_TEXT = "It's  the end.\n\n1 2\t- (of) it ! !"


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that drops white space encodes each word by itself. Its words are remembered, which is
    several times faster than encoding every text.
    """

    def __init__(self, definition: str):
        # A task has one core; threads of the tokenizer's own would only contend with the other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = self._encode([_PROBE_TEXT])[0] == b"".join(
            self._encode(_PROBE_TEXT.split())
        )
        (self._gap,) = self._encode([_WORD_SEPARATOR])
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``texts`` as the offsets and values of a ragged array."""
        if not self._word_by_word:
            return _to_ragged_array(self._encode(texts.to_pylist()))
        if len(self._known) > _WORD_CACHE_SIZE:
            # The words met first are the frequent ones.
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE * 2 // 3))
        words = TokenizedTexts.of(texts)
        spellings = words.spellings()
        encoded = list(map(self._known.get, spellings))
        new = [code for code, ids in enumerate(encoded) if ids is None]
        for code, ids in zip(new, self._encode_words(spellings[code] for code in new)):
            encoded[code] = self._known[spellings[code]] = ids
        return words.expanded(*_to_ragged_array(encoded))

    def _encode_words(self, words: Iterable[str]) -> Iterator[bytes]:
        """Many words as one text with gaps is faster. Should a word look like a gap, they go one by one."""
        for some in batched(words, _WORDS_PER_SEQUENCE):
            parts = (
                self._encode([_WORD_SEPARATOR.join(some)])[0].split(self._gap)
                if self._gap
                else []
            )
            is_clean = len(parts) == len(some) and not any(
                len(part) % ID_TYPE.itemsize for part in parts
            )
            yield from parts if is_clean else self._encode(some)

    def _encode(self, texts: Iterable[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for some in batched(texts, _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                list(some), add_special_tokens=False
            )
        ]


def _to_ragged_array(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize
    return sizes_to_offsets(sizes), np.frombuffer(b"".join(encoded), np.uint32).astype(
        ID_TYPE, copy=False
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """One encoder per Python worker, so that its memory of words serves task after task."""
    return Encoder(definition)
