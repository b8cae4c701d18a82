"""Compute token counts for a unigram tokenizer without materializing the tokens.

An Aho-Corasick automaton finds all vocabulary matches in a text. The Viterbi algorithm then tracks only the best
score and that path's token count at each position. The rules match those of the public unigram tokenizers: ties go
to the path with the longest final piece, and an out-of-vocabulary character scores ``UNKNOWN_PENALTY`` below the
lowest-scoring piece. Scores are summed in double precision.

If two bytes are never adjacent within a piece, every best path has a token boundary between them. Texts are split
at these boundaries, and each task caches the count for each distinct segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from classmill.llm.buffers import to_string_array, flatten_strings
from classmill.llm.rows import limit_arrow_batch_size, text_bytes
from classmill.operators.partitioning import repartition_if_small

UNKNOWN_PENALTY = 10.0
# SentencePiece's whitespace marker. It is converted back to a space in both pieces and texts.
SPACE_MARK = "▁"
# Limits for the per-task token count cache: number of segments, and bytes per segment.
SEGMENT_CACHE_SIZE = 1 << 19
MAX_CACHED_SEGMENT_BYTES = 64


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores, with an optional SentencePiece model for text normalization.

    With ``byte_fallback``, unknown characters count as one token per UTF-8 byte; otherwise as one token per run.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "UnigramVocabulary":
        """Load the pieces, scores and normalizer from a model file on the driver."""
        proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=proto)
        ids = range(len(model))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        scores = {
            model.id_to_piece(i).replace(SPACE_MARK, " "): model.get_score(i)
            for i in regular_ids
        }
        return cls(scores, any(map(model.is_byte, ids)), proto)


class ViterbiCounter:
    """Token counter backed by a vocabulary automaton and a per-task cache of segment counts."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self.byte_fallback = vocabulary.byte_fallback
        self.normalizer = vocabulary.normalizer and SentencePieceProcessor(
            model_proto=vocabulary.normalizer
        )
        self.unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self.characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.is_border = self._borders(vocabulary)
        self.remembered: dict[bytes, int] = {}

    def _borders(self, vocabulary: UnigramVocabulary) -> np.ndarray:
        """Return a mask of byte pairs that never occur inside a piece, a character or a run of unknown characters."""
        is_boundary = np.zeros((256, 256), bool)
        known_ascii = [
            ord(character) for character in self.characters if character.isascii()
        ]
        is_boundary[
            :, np.r_[0:0x80, 0xC0:0x100] if self.byte_fallback else known_ascii
        ] = True
        data, offsets = flatten_strings(pa.array(list(vocabulary.scores)))
        inner_offsets = np.delete(np.arange(len(data) + 1), offsets)
        is_boundary[data[inner_offsets - 1], data[inner_offsets]] = False
        return is_boundary.ravel()

    def count_segment(self, text: str) -> int:
        """Return the number of tokens on the Viterbi path through a normalized text."""
        matches = self.automaton.iter(text)
        if not self.characters.issuperset(text):
            unknown_matches = [
                (
                    end,
                    (
                        1,
                        self.unknown_score,
                        len(character.encode()) if self.byte_fallback else 0,
                    ),
                )
                for end, character in enumerate(text)
                if character not in self.characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        scores = [0.0] + [-np.inf] * len(text)
        counts = [0] * (len(text) + 1)
        last_token_known = [True] * (len(text) + 1)
        # Matches are ordered by end position, longest first, so a strict comparison keeps the longest on ties.
        for end, (length, score, n_tokens) in matches:
            end += 1
            score += scores[end - length]
            if score > scores[end]:
                scores[end], last_token_known[end] = score, n_tokens > 0
                counts[end] = counts[end - length] + (
                    n_tokens or last_token_known[end - length]
                )
        return counts[-1]

    def _solve(self, segment: bytes) -> int:
        count = self.count_segment(segment.decode())
        if len(segment) <= MAX_CACHED_SEGMENT_BYTES:
            self.remembered[segment] = count
        return count

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each UTF-8 text."""
        if len(self.remembered) > SEGMENT_CACHE_SIZE:
            self.remembered.clear()
        texts = [text.decode(errors="replace") for text in texts.to_pylist()]
        if self.normalizer:
            texts = [
                self.normalizer.normalize(text).replace(SPACE_MARK, " ")
                for text in texts
            ]
        data, offsets = flatten_strings(pa.array(texts, pa.string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.is_border[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_string_array(data, boundaries).dictionary_encode()
        counts = [
            self.remembered.get(segment) or self._solve(segment)
            for segment in segments.dictionary.to_pylist()
        ]
        prefix_sums = np.append(
            0, np.cumsum(np.array(counts, np.int64)[segments.indices.to_numpy()])
        )
        return np.diff(prefix_sums[np.searchsorted(boundaries, offsets)])


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, output: str = "n_tokens"
) -> DataFrame:
    """Add an ``output`` column with the token count of the full ``text``, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens, and special token strings are treated as plain text. Duplicate rows get
    the same count. All rows and other columns are preserved, an existing ``output`` column is replaced, and empty
    input produces empty output.
    """
    if not vocabulary.scores or "" in vocabulary.scores:
        raise ValueError("The vocabulary must have pieces, none of them empty")
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in batches:
            counter = counter or ViterbiCounter(
                UnigramVocabulary(**broadcast_vocabulary.value)
            )
            yield pa.array(counter.count(texts))

    return repartition_if_small(limit_arrow_batch_size(docs)).withColumn(
        output, n_tokens(text_bytes())
    )
