"""Vectorised word tokenisation and hashing for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np

from touchledger.llm.batches import chunk_by_size, sizes_to_offsets, concat_ranges

BMP_SIZE = 0x10000

_CHARS_PER_BATCH = 1 << 14


class CharClass(IntEnum):
    """Character classes. Values up to and including ``DIGIT`` are word characters."""

    LETTER = 0
    CAPITAL = 1
    DIGIT = 2
    SPACE = 3
    LINE_BREAK = 4
    STOP = 5
    SYMBOL = 6

    @classmethod
    def of(cls, character: str) -> CharClass:
        if character.isdigit():
            return cls.DIGIT
        if unicodedata.category(character)[0] in "LM":
            return cls.CAPITAL if character.isupper() else cls.LETTER
        if character.isspace():
            return cls.LINE_BREAK if character == "\n" else cls.SPACE
        return cls.STOP if character in ".,;:?'\"" else cls.SYMBOL


@cache
def _build_char_class_table() -> np.ndarray:
    return np.array(
        [CharClass.of(chr(code_point)) for code_point in range(BMP_SIZE)], np.uint8
    )


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the class of each code point. Those outside the Basic Multilingual Plane, such as emoji, are symbols."""
    return _build_char_class_table().take(code_points, mode="clip")


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each followed by a newline, and return the code points and per-text offsets."""
    encoded = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(encoded, np.uint32), sizes_to_offsets(
        [len(text) + 1 for text in texts]
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` consecutive values."""
    num_ngrams = max(len(values) - size + 1, 0)
    hashes = np.ones(num_ngrams, np.uint64)
    for offset in range(size):
        hashes = mix(hashes + values[offset : offset + num_ngrams])
    return hashes


@dataclass(frozen=True)
class Words:
    """Case-folded alphanumeric tokens for a batch of texts. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Words:
        code_points, text_offsets = to_code_points([text.casefold() for text in texts])
        is_word_char = classify_code_points(code_points) <= CharClass.DIGIT.value
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        chars = code_points[is_word_char]
        word_offsets = sizes_to_offsets(lengths)
        hashes = np.empty(len(starts), np.uint64)
        for batch in chunk_by_size(lengths, _CHARS_PER_BATCH):
            # A word's hash sums one term per (position, character) pair; the code point occupies the low 21 bits.
            positions = concat_ranges(
                np.ones_like(lengths[batch]), lengths[batch]
            ).view(np.uint64)
            char_hashes = mix(
                positions << 21
                | chars[word_offsets[batch.start] : word_offsets[batch.stop]]
            )
            hashes[batch] = mix(
                np.add.reduceat(
                    char_hashes, word_offsets[batch] - word_offsets[batch.start]
                )
            )
        return cls(
            code_points, starts, lengths, hashes, np.searchsorted(starts, text_offsets)
        )

    @property
    def owners(self) -> np.ndarray:
        """Index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
