"""Tokenize texts into words, either on whitespace or by Unicode character category."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendgauge.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets

# First letters of Unicode general categories: letters, combining marks and numbers.
LETTERS = "LM"
LETTERS_AND_DIGITS = "LMN"


def split_on_whitespace(texts: pa.Array) -> Iterator[list[bytes]]:
    """Split each text on ASCII whitespace into UTF-8 tokens, lowercasing ASCII letters only."""
    return (text.lower().split() for text in texts.cast(pa.large_binary()).to_pylist())


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, ignoring case and punctuation.

    Attributes:
        codes: the lowercase code points of all texts, with 0 outside words and before and after each text.
        starts, ends: the start and end offsets of each word in `codes`.
        text_starts: the start offset of each text in `codes`.
        lengths: the number of words in each text.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, categories: str = LETTERS_AND_DIGITS) -> "Words":
        """Tokenize `texts` into runs of characters from the given Unicode `categories`."""
        lowered = pc.utf8_lower(texts).to_pylist()
        codes = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le"), np.uint32)
        unique_codes = np.flatnonzero(np.bincount(codes))
        is_word_character = np.zeros(unique_codes[-1] + 1, bool)
        is_word_character[unique_codes] = [
            unicodedata.category(chr(code))[0] in categories for code in unique_codes
        ]
        word_mask = is_word_character[codes]
        word_boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts = word_boundaries[0::2].copy()
        ends = word_boundaries[1::2].copy()
        text_offsets = lengths_to_offsets([len(text) + 1 for text in lowered]) + 1
        return cls(
            codes * word_mask,
            starts,
            ends,
            text_offsets[:-1],
            np.diff(starts.searchsorted(text_offsets)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word's code points, normalized by the power at its start offset."""
        powers = np.cumprod(np.full(len(self.codes), GOLDEN_GAMMA))
        last_power_inverse = np.uint64(pow(int(GOLDEN_GAMMA), -len(powers), 1 << 64))
        inverses = powers[::-1][self.starts] * last_power_inverse
        return mix64(np.add.reduceat(self.codes * powers, self.starts) * inverses)

    def prefixes(self, max_length: int) -> list[np.ndarray]:
        """Hash each word's prefixes of length 1 to `max_length`, padding shorter words."""
        return self._affixes(
            np.minimum(self.starts + offset, self.ends) for offset in range(max_length)
        )

    def suffixes(self, max_length: int) -> list[np.ndarray]:
        """Hash each word's suffixes of length 1 to `max_length`, padding shorter words."""
        char_positions = (
            np.maximum(self.ends - offset, self.starts) - 1
            for offset in range(max_length)
        )
        return [~affix for affix in self._affixes(char_positions)]

    def _affixes(self, char_positions: Iterator[np.ndarray]) -> list[np.ndarray]:
        affixes = [np.full(len(self.starts), GOLDEN_GAMMA)]
        for positions in char_positions:
            affixes.append(mix64(affixes[-1] + self.codes[positions]))
        return affixes[1:]
