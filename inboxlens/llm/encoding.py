"""Token ids of whole texts, encoded once per different word.

Texts that repeat words spend most of a tokenizer's time on work already done. Here
each worker keeps the ids of the words it has met and gathers a text's ids from them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from inboxlens.llm.words import different_words, spelled, split_words

_WORD_END = "</w>"
#: ASCII punctuation that joins nothing to the letters before it; the apostrophe does.
_TRAILING = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordPool:
    """A run of integers for each known word hash, in four arrays however many words there are.

    Past ``most`` integers or words it starts anew, so a worker's memory stays bounded.
    """

    def __init__(self, most: int = 1 << 23) -> None:
        self._most = most
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._begins = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._sizes, self._values = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Places of those ``hashes`` (sorted, different) that have no run yet."""
        if max(len(self._values), len(self._hashes)) > self._most:
            self._forget()
        if not len(self._hashes):
            return np.arange(len(hashes))
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        return np.flatnonzero(self._hashes[at] != hashes)

    def add(self, hashes: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> None:
        """Learn the runs of missing ``hashes``, which lie one after the other in ``values``."""
        at = np.searchsorted(self._hashes, hashes)
        begins = len(self._values) + np.cumsum(sizes) - sizes
        self._hashes, self._begins = np.insert(self._hashes, at, hashes), np.insert(self._begins, at, begins)
        self._sizes, self._values = np.insert(self._sizes, at, sizes), np.concatenate([self._values, values.astype(np.int32)])

    def runs(self, hashes: np.ndarray, inverse: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs of ``hashes[inverse]`` one after the other, and where each begins (and the last ends)."""
        at = np.searchsorted(self._hashes, hashes)
        sizes = self._sizes[at][inverse]
        first = np.concatenate([[0], np.cumsum(sizes)])
        return self._values[np.repeat(self._begins[at][inverse] - first[:-1], sizes) + np.arange(first[-1])], first


class WordEncoder:
    """Ids for a tokenizer whose words end at white space and carry an end mark."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True
        self._known = WordPool()

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words and their numbers; letters and the punctuation after them go in long joined texts."""
        parts: dict[str, int] = {}
        places = np.full((len(words), 2), -1)
        alone = []
        for i, word in enumerate(words):
            core = word.rstrip(_TRAILING)
            if core.isalpha():
                places[i, 0] = parts.setdefault(core.lower() if core.isascii() else core, len(parts))
                if len(core) < len(word):
                    places[i, 1] = parts.setdefault(word[len(core) :], len(parts))
            else:
                alone.append(i)
        single, encoded, sizes = list(parts), [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for low in range(0, len(single), 500):
            some = single[low : low + 500]
            ids = self._encode(" ".join(some))
            stops = np.flatnonzero(self._ends[ids]) + 1
            if len(stops) != len(some):  # a letter that the tokenizer's own tables class otherwise
                found = [self._encode(part) for part in some]
                ids, stops = np.concatenate(found), np.cumsum([len(x) for x in found])
            encoded.append(ids)
            sizes.append(np.diff(stops, prepend=0))
        for i in alone:
            encoded.append(self._encode(words[i]))
            places[i, 0] = len(single)
            single.append(words[i])
        sizes.append(np.array([len(x) for x in encoded[len(encoded) - len(alone) :]], np.int64))
        ids, lengths = np.concatenate(encoded), np.append(np.concatenate(sizes), 0)  # place -1 has length 0
        begins = np.cumsum(lengths) - lengths
        per_part = lengths[places].ravel()
        first = np.cumsum(per_part) - per_part
        return ids[np.repeat(begins[places].ravel() - first, per_part) + np.arange(per_part.sum())], lengths[places].sum(axis=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and each text's first index among them."""
        words = split_words(texts, lower=False)
        where, inverse = different_words(words)
        hashes = words.hashes[where]
        new = self._known.missing(hashes)
        if len(new):
            self._known.add(hashes[new], *self._learn(spelled(words, where[new])))
        ids, first = self._known.runs(hashes, inverse)
        return ids.astype("<u4"), first[words.first]


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer given as JSON text."""
    return WordEncoder(definition)
