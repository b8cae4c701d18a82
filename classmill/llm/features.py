"""Extract hashed character and word features from a batch of texts, in chunks of bounded size."""

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from classmill.llm.buffers import GOLDEN_GAMMA, lengths_to_offsets, mix64

CHUNK_CHARACTERS = 1 << 16
# Long texts are split at whitespace, unless there is none within this many characters past the chunk size.
MAX_WORD_LENGTH = 1 << 10
_CHUNK_PATTERN = re.compile(
    rf".{{1,{CHUNK_CHARACTERS}}}\S{{0,{MAX_WORD_LENGTH}}}", re.DOTALL
)


class Ragged(NamedTuple):
    """A ragged array in which ``values[offsets[i]:offsets[i + 1]]`` belong to the text at index ``rows[i]``."""

    rows: np.ndarray
    offsets: np.ndarray
    values: np.ndarray

    def row_of_values(self) -> np.ndarray:
        return np.repeat(self.rows, np.diff(self.offsets))

    def at(self, positions: np.ndarray, values: np.ndarray) -> "Ragged":
        """Return a ragged array of new ``values``, assigned to rows by their ascending ``positions`` in this array."""
        return Ragged(self.rows, np.searchsorted(positions, self.offsets), values)


def _code_points(rows: list[int], segments: list[str], categories: str) -> Ragged:
    codes = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    lowercase_map = np.zeros(codes.max() + 1, np.uint64)
    lowercase_map[codes] = 1
    for code in np.flatnonzero(lowercase_map).tolist():
        character = chr(code)
        lowercase_map[code] = (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else 0
        )
    return Ragged(
        np.array(rows),
        lengths_to_offsets([len(segment) for segment in segments]),
        lowercase_map[codes],
    )


def _iter_code_point_chunks(texts: pa.Array, categories: str) -> Iterator[Ragged]:
    """Yield chunks of lowercased code points from UTF-8 texts.

    Each text is padded with 0 on both sides, and characters outside the given Unicode ``categories`` map to 0.
    """
    rows, segments, n_characters = [], [], 0
    for row, text in enumerate(texts.to_pylist()):
        for match in _CHUNK_PATTERN.finditer(text.decode(errors="replace")):
            rows.append(row)
            segments.append(f" {match[0]} ")
            n_characters += len(segments[-1])
            if n_characters >= CHUNK_CHARACTERS:
                yield _code_points(rows, segments, categories)
                rows, segments, n_characters = [], [], 0
    if rows:
        yield _code_points(rows, segments, categories)


def character_grams(texts: pa.Array, longest: int) -> Iterator[Ragged]:
    """Yield hashes of each word's character n-grams of length 1 to ``longest``. Word boundaries count as characters."""
    for chunk in _iter_code_point_chunks(texts, "LM"):
        codes = chunk.values
        is_letter = codes != 0
        hashes = (codes + 1) * GOLDEN_GAMMA
        in_word = is_letter
        for length in range(1, longest + 1):
            if length > 1:
                hashes = (hashes[:-1] + codes[length - 1 :]) * GOLDEN_GAMMA
                in_word = (
                    in_word[:-1] | is_letter[1:]
                    if length == 2
                    else in_word[:-1] & is_letter[length - 2 : -1]
                )
            positions = np.flatnonzero(in_word)
            yield chunk.at(positions, hashes[positions])


def word_hashes(texts: pa.Array) -> Iterator[Ragged]:
    """Yield hashes of the lowercased words (runs of letters and digits), in text order."""
    powers = inverse_powers = np.empty(0, np.uint64)
    for chunk in _iter_code_point_chunks(texts, "LMN"):
        codes = chunk.values
        if len(powers) < len(codes):
            bases = (GOLDEN_GAMMA, np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64)))
            powers, inverse_powers = (
                np.cumprod(np.full(2 * len(codes), base)) for base in bases
            )
        starts = np.flatnonzero((codes[:-1] == 0) & (codes[1:] != 0))
        polynomial_hashes = (
            np.add.reduceat(codes * powers[: len(codes)], starts)
            * inverse_powers[starts]
        )
        yield chunk.at(starts, mix64(polynomial_hashes))
