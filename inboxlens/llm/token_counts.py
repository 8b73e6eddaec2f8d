"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at each character, and
dynamic programming carries the best score and the number of pieces that reach it. Ties
go to the piece that begins first, as in the tokenizers library, and characters without
a piece cost ten less than the lowest score and count as one piece a UTF-8 byte where the
vocabulary has all bytes, else as one for each run of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.words import distinct_words, slices, split_words

SPACE = "▁"  # stands for a space in the vocabulary
_UNKNOWN_PENALTY = 10.0
_KEPT_SEGMENTS = 1_000_000


class PieceCounter:
    """Best score and piece count of text segments."""

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in dict(vocabulary).items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        pieces = {piece for piece, _ in vocabulary}
        self._bytes = all(f"<0x{b:02X}>" in pieces for b in range(256))
        self._unknown = min(score for _, score in vocabulary) - _UNKNOWN_PENALTY
        #: True where texts can be cut before spaces without cutting through a piece.
        self.separable = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self._known: dict[tuple[int, str], tuple[float, int]] = {}

    def count(self, segment: str) -> tuple[float, int]:
        """Score and number of pieces of the best segmentation."""
        ending: list[list[tuple[int, float]]] = [[] for _ in segment]
        for stop, match in self._automaton.iter(segment):
            ending[stop].append(match)  # longest first, so the earliest start leads
        scores, counts, unknown = [0.0], [0], [False]
        for at, character in enumerate(segment):
            best, number, single = None, 0, False
            for size, score in ending[at]:
                total = scores[at + 1 - size] + score
                if best is None or total > best:
                    best, number = total, counts[at + 1 - size] + 1
                single = single or size == 1
            last_unknown = False
            if not single and (best is None or scores[at] + self._unknown > best):
                best, last_unknown = scores[at] + self._unknown, True
                number = counts[at] + (len(character.encode("utf-8", "replace")) if self._bytes else not unknown[at])
            scores.append(best)
            counts.append(number)
            unknown.append(last_unknown)
        return scores[-1], counts[-1]

    def word(self, spaces: int, word: str) -> tuple[float, int]:
        """The same for a word after a number of spaces, remembered between calls."""
        found = self._known.get((spaces, word))
        if found is None:
            if len(self._known) > _KEPT_SEGMENTS:
                self._known.clear()
            found = self._known[spaces, word] = self.count(SPACE * spaces + word)
        return found

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Scores and counts of whole texts, each read as if a space stood before it."""
        if not self.separable:
            results = [self.count(SPACE + t.replace(" ", SPACE)) if t else (0.0, 0) for t in texts.to_pylist()]
            return np.array([s for s, _ in results]), np.array([c for _, c in results], np.int64)
        words = split_words(texts, b" ", lower=False)
        distinct, inverse = distinct_words(words)
        results = [self.word(1, word) for word in distinct]
        scores = np.array([s for s, _ in results])[inverse] if distinct else np.zeros(0)
        counts = np.array([c for _, c in results], np.int64)[inverse] if distinct else np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
        sizes = np.array([len(t.as_buffer()) for t in texts], np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        before = np.concatenate([[0], words.ends])[:-1]
        opens = np.diff(owner, prepend=-1) > 0
        gaps = words.starts - np.where(opens, offsets[owner] - 1, before)
        for i in np.flatnonzero(gaps != 1):
            scores[i], counts[i] = self.word(int(gaps[i]), distinct[inverse[i]])
        score = np.bincount(owner, scores, len(texts))
        count = np.bincount(owner, counts, len(texts)).astype(np.int64)
        wordless = words.first[1:] == words.first[:-1]
        last = offsets[:-1] - 1  # the space that is read before the text
        last[~wordless] = words.ends[words.first[1:][~wordless] - 1]
        for i in np.flatnonzero((offsets[1:] > last) & (sizes > 0)):
            more = self.word(int(offsets[i + 1] - last[i]), "")
            score[i] += more[0]
            count[i] += more[1]
        return score, count


@lru_cache(maxsize=2)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(vocabulary)


def read_vocabulary(model_file: str) -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()))


def count_tokens(documents: DataFrame, vocabulary: tuple[tuple[str, float], ...]) -> DataFrame:
    """Add ``n_tokens`` and ``token_score`` for every whole text; null and empty texts get 0.

    All columns are kept; existing columns of these two names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    source = documents.drop("n_tokens", "token_score")
    schema = source.withColumns({"n_tokens": F.lit(0).cast("long"), "token_score": F.lit(0.0)}).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            found = [counter.texts(part) for _, part in slices(batch.column("text"))]
            scores = np.concatenate([np.zeros(0), *(s for s, _ in found)])
            counts = np.concatenate([np.zeros(0, np.int64), *(c for _, c in found)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts), pa.array(scores)], [*batch.schema.names, "n_tokens", "token_score"]
            )

    return source.mapInArrow(count, schema)
