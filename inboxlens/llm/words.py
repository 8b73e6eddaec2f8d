"""Words of a whole Arrow text column at once: boundaries, hashes, shingles.

Texts are read as UTF-8 bytes. A word is a run of bytes outside the separator
set, so only ASCII bytes may separate. Everything here is array arithmetic over
the column's buffer; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The ASCII white space that separates words: space, and tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: White space, control characters and ASCII punctuation.
NON_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_CODES = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SLICE = 1 << 18


class Words(NamedTuple):
    """Words of a column; those of text ``i`` are ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any of their bits can be used alone."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``max_bytes`` with their first row; a longer text is alone."""
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(texts):
        done = sizes[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(sizes, done + max_bytes, side="right")))
        yield row, texts.slice(row, end - row)
        row = end


def in_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch in consecutive parts, cut as ``slices`` cuts its ``text``, so that what is made of a part stays small."""
    for batch in batches:
        for row, part in slices(batch.column("text")):
            yield batch.slice(row, len(part))


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True) -> Words:
    """Find and hash the words of every text; null counts as empty.

    ``lower`` hashes A-Z like a-z; other letters are left as they are.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a text's end also ends its last word
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    return Words(data, starts, ends, first, hash_spans(data, starts, ends, lower))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """Polynomial hashes from prefix sums, taken over slices of whole words."""
    codes = _CODES.copy()
    if lower:
        codes[65:91] = codes[97:123]
    out = np.empty(len(starts), np.uint64)
    size, word = 0, 0
    while word < len(starts):
        low = starts[word]
        stop = max(word + 1, int(np.searchsorted(ends, low + _SLICE, side="right")))
        length = int(ends[stop - 1] - low)
        if length > size:
            size = max(length, _SLICE)
            powers = np.cumprod(np.full(size, _BASE, np.uint64))
            inverses = np.cumprod(np.full(size, pow(_BASE, -1, 2**64), np.uint64))
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(codes[data[low : low + length]] * powers[:length], out=sums[1:])
        at, to = starts[word:stop] - low, ends[word:stop] - low
        out[word:stop] = (sums[to] - sums[at]) * inverses[at]
        word = stop
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each text's first index among them.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(words.first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(words.first[:-1] - first[:-1], made) + np.arange(first[-1])
    left = np.repeat(words.first[1:], made) - at
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        present = left > k
        word = words.hashes[np.minimum(at + k, max(len(words.hashes) - 1, 0))] if len(at) else out
        out = np.where(present, mix(out * np.uint64(3) + word + np.uint64(k + 1)), out)
    return out, first


def different_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where each different word first stands, by rising hash, and for each word its place among them."""
    order = np.argsort(words.hashes)
    ranked = words.hashes[order]
    opens = np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(order)]
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(opens) - 1
    return order[opens], inverse


def spelled(words: Words, where: np.ndarray) -> list[str]:
    """The words at the given places as strings."""
    data = words.data.tobytes()
    return [data[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[where].tolist(), words.ends[where].tolist())]


def distinct_words(words: Words) -> tuple[list[str], np.ndarray]:
    """The different words as strings, and for each word its place among them."""
    where, inverse = different_words(words)
    return spelled(words, where), inverse


def unique(values: np.ndarray) -> np.ndarray:
    """The different values, sorted; for long arrays of hashes many times faster than numpy's own."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]]
