"""Align the tokens that two tokenizers make of the same texts.

One is a byte-level tokenizer of the tokenizers library, the other a sentencepiece model.
The character offsets of the first and the spans of the second are coarse cuts; where
several tokens share a character, the bytes that they decode to place the cuts inside it.
Where tokens of both end, a group of aligned tokens ends.

Neither tokenizer joins a character other than white space to a space after it. So texts
are cut before such spaces, and each worker aligns every different cutting only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from inboxlens.llm.encoding import WordPool
from inboxlens.llm.words import WHITE_SPACE, Words, different_words, hash_spans, slices, spelled
from inboxlens.session import new_output_dir

#: A cutting whose tokens don't decode to it, and one that only its whole text can settle.
_LOSSY, _OPEN = -1, -2
_GROUPS = "a_ids array<int>, b_ids array<int>, a_counts array<int>, b_counts array<int>"


def _byte_level(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id: visible Latin-1 characters stand for themselves, 256 and up for the rest in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    decoded = [b""] * tokenizer.get_vocab_size()
    for token, number in tokenizer.get_vocab().items():
        decoded[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return decoded


def _sentencepiece(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id; the model writes a space as U+2581 and a single byte as <0xHH>."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def _refined(ends: np.ndarray, exact: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte ends of tokens: ``ends`` where ``exact``, else counted on from the last exact one."""
    done = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(exact, np.arange(len(ends)), -1))
    return np.where(last >= 0, ends[last] - done[last], 0) + done


class Aligner:
    """Aligned tokens of whole texts. In a run of tokens, each is 4 x id, + 2 for the second tokenizer, + 1 for the last of its group."""

    def __init__(self, byte_definition: str, piece_model: bytes) -> None:
        self._bytes = Tokenizer.from_str(byte_definition)
        self._bytes.encode_special_tokens = True
        self._pieces = SentencePieceProcessor(model_proto=piece_model)
        self._decoded = _byte_level(self._bytes), _sentencepiece(self._pieces)
        self._sizes = tuple(np.array([len(x) for x in decoded]) for decoded in self._decoded)
        self._known = WordPool(1 << 22)

    def _tokens(self, text: str, data: bytes) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Ids and byte ends by both tokenizers; None where ids don't decode to the text."""
        encoded = self._bytes.encode(text, add_special_tokens=False)
        a = np.array(encoded.ids, np.int64)
        spans = np.array(encoded.offsets, np.int64).reshape(-1, 2)
        # Behind another letter the model adds no space of its own and keeps those that are there.
        pieces = [(p.id, p.begin, p.end) for p in self._pieces.encode("x" + text, return_type="proto").pieces]
        b, begins, stops = np.array([p for p in pieces if p[2] > 1 or p[1] > 0], np.int64).reshape(-1, 3).T
        if any(b"".join(map(decoded.__getitem__, ids.tolist())) != data for ids, decoded in zip((a, b), self._decoded)):
            return None
        letters = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        a_ends = np.append(letters, len(data))[spans[:, 1]]
        apart = np.append(spans[1:, 0] >= spans[:-1, 1], True)
        return [(a, _refined(a_ends, apart, self._sizes[0][a])), (b, _refined(stops - 1, stops > begins, self._sizes[1][b]))]

    def _align(self, cuttings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The run of each cutting, one after the other, and their lengths."""
        parts = [c.encode() for c in cuttings]
        found = self._tokens("".join(cuttings), b"".join(parts))
        if found is None:
            if len(cuttings) == 1:
                return np.array([_LOSSY]), np.array([1])
            half = len(cuttings) // 2
            runs, sizes = zip(self._align(cuttings[:half]), self._align(cuttings[half:]))
            return np.concatenate(runs), np.concatenate(sizes)
        (a, a_ends), (b, b_ends) = found
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        group = np.concatenate([2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1])
        run = np.concatenate([4 * a + a_last, 4 * b + 2 + b_last])[np.argsort(group, kind="stable")]
        stops = np.cumsum([len(p) for p in parts])
        return run, np.diff(np.searchsorted(a_ends, stops, "right") + np.searchsorted(b_ends, stops, "right"), prepend=0)

    def _learn(self, cuttings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        runs: list[np.ndarray] = [np.zeros(0, np.int64)]
        sizes = np.ones(len(cuttings), np.int64)
        inner = [i for i, c in enumerate(cuttings) if not c[-1].isspace()]
        order = []
        for low in range(0, len(inner), 256):
            some = inner[low : low + 256]
            run, sizes[some] = self._align([cuttings[i] for i in some])
            runs.append(run)
            order += some
        for i in sorted(set(range(len(cuttings))) - set(inner)):
            # White space at the end of a text stays apart; other kinds than ASCII may join what follows.
            run, size = self._align([cuttings[i]]) if cuttings[i][-1] in WHITE_SPACE.decode() else (np.array([_OPEN]), [1])
            runs.append(run)
            sizes[i] = size[0]
            order.append(i)
        joined = np.concatenate(runs)
        begins = np.zeros(len(cuttings), np.int64)
        begins[order] = np.cumsum(sizes[order]) - sizes[order]
        first = np.cumsum(sizes) - sizes
        return joined[np.repeat(begins - first, sizes) + np.arange(sizes.sum())], sizes

    def align(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Runs of all texts, and where each begins; every text that isn't empty starts with an added space."""
        words = _cuttings(texts)
        where, inverse = different_words(words)
        hashes = words.hashes[where]
        new = self._known.missing(hashes)
        if len(new):
            self._known.add(hashes[new], *self._learn(spelled(words, where[new])))
        runs, first = self._known.runs(hashes, inverse)
        first = first[words.first]
        odd = np.flatnonzero(runs < 0)
        if not len(odd):
            return runs, first
        parts = np.split(runs, first[1:-1])
        for row in np.unique(np.searchsorted(first, odd, "right") - 1).tolist():
            if (parts[row] == _OPEN).any():
                parts[row] = self._align([texts[row].as_py()])[0]
            if (parts[row] < 0).any():
                parts[row] = parts[row][:0]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def _cuttings(texts: pa.Array) -> Words:
    """Texts cut before each space that follows anything but ASCII white space."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    white = np.zeros(256, bool)
    white[list(WHITE_SPACE)] = True
    begins = data == 0x20
    begins[1:] &= ~white[data[:-1]]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hash_spans(data, starts, ends, lower=False))


@lru_cache(maxsize=1)
def _aligner(byte_definition: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_definition, piece_model)


def _release_aligner() -> None:
    """Give back what an aligner took in this worker, which Spark may reuse for later steps."""
    _aligner.cache_clear()
    pa.default_memory_pool().release_unused()


def _list(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int32)))


def align_tokens(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """One row per document: doc_id, a_ids, b_ids, a_counts, b_counts.

    ``byte_tokenizer`` is a JSON file of a byte-level tokenizer (A), ``piece_tokenizer`` a
    sentencepiece model (B) that puts a space before each text; A is given that space too.
    Special tokens' strings inside texts are plain text. Group g of aligned tokens takes the next
    ``a_counts[g]`` of ``a_ids`` and ``b_counts[g]`` of ``b_ids``. Null and empty texts, and
    those that a tokenizer can't give back byte for byte, have no tokens. Other columns are ignored.
    """
    with open(byte_tokenizer, encoding="utf-8") as text, open(piece_tokenizer, "rb") as model:
        files = documents.sparkSession.sparkContext.broadcast((text.read(), model.read()))  # two vocabulary files

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for row, part in slices(batch.column("text"), 1 << 19):
                runs, first = aligner.align(part)
                last, of_b = runs & 1 > 0, runs & 2 > 0
                columns = []
                for own in (~of_b, of_b):
                    columns.append(_list(runs[own] >> 2, np.concatenate([[0], np.cumsum(own)])[first]))
                groups = np.concatenate([[0], np.cumsum(last & of_b)])[first]
                for own in (~of_b, of_b):
                    columns.append(_list(np.diff(np.flatnonzero(last[own]), prepend=-1), groups))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(part)), *columns], ["doc_id", "a_ids", "b_ids", "a_counts", "b_counts"]
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise("")
    return documents.select("doc_id", spaced.alias("text")).mapInArrow(read, f"doc_id {id_type}, {_GROUPS}")


def _groups(batch: pa.RecordBatch, most: int = 1 << 17) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Rows of a batch with about ``most`` tokens at a time: first and last row, and each list column's values and bounds."""
    columns = [batch.column(name) for name in ("a_ids", "b_ids", "a_counts", "b_counts")]
    bounds = [c.offsets.to_numpy() for c in columns]
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(bounds[0], bounds[0][row] + most, "right")) - 1)
        yield row, stop, [(c.values.to_numpy()[b[row] : b[stop]], b[row : stop + 1] - b[row]) for c, b in zip(columns, bounds)]
        row = stop


@lru_cache(maxsize=1)
def _spelling(bits: int) -> list[bytes]:
    """All ids below 2 ** ``bits`` as text, first as they stand inside a list, then as last of A and last of B."""
    return [b"%d%c" % (i, mark) for mark in b",|;" for i in range(1 << bits)]


def _linked(a_ids: np.ndarray, b_ids: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray) -> np.ndarray:
    """For each group the two tokens that end together, as one number."""
    a, b = a_ids[np.cumsum(a_counts) - 1], b_ids[np.cumsum(b_counts) - 1]
    return (a.astype(np.int64) << 32) | b


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """How often a token of A and one of B end together in the whole corpus: a_id, b_id, n.

    One of two such tokens ends with all the bytes of the other, so there are at most as many
    pairs as both vocabularies have bytes, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_aligner()
        for batch in batches:
            for _, _, columns in _groups(batch):
                pairs = np.sort(_linked(*(values for values, _ in columns)))
                opens = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)])
                counts = np.diff(opens, append=len(pairs))
                found = pairs[opens]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((found >> 32).astype(np.int32)), pa.array(found.astype(np.int32)), pa.array(counts)], ["a_id", "b_id", "n"]
                )

    counted = aligned.select("a_ids", "b_ids", "a_counts", "b_counts").mapInArrow(count, "a_id int, b_id int, n long")
    return counted.groupBy("a_id", "b_id").agg(F.sum("n").alias("n"))


def alignment_summary(aligned: DataFrame) -> DataFrame:
    """Facts of each row of :func:`align_tokens`, judged by the links of all rows.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (tokens that end together), n_best
    (links whose pair is the most frequent of its B token), count_sum (how often the links'
    pairs occur in all rows) and groups_sha256, of ``a1,a2|b1;a3|b2``; '' without tokens.
    """
    table = linked_pairs(aligned).toArrow()  # bounded by the vocabularies
    codes = (table.column("a_id").to_numpy().astype(np.int64) << 32) | table.column("b_id").to_numpy()
    order = np.argsort(codes)
    counts, b_ids = table.column("n").to_numpy()[order], table.column("b_id").to_numpy()[order]
    highest = np.zeros(int(b_ids.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b_ids, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((codes[order], counts, counts == highest[b_ids]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_aligner()
        known, times, best = shared.value
        for batch in batches:
            for row, stop, columns in _groups(batch):
                (a, a_first), (b, b_first), (a_counts, groups), (b_counts, _) = columns
                at = np.searchsorted(known, _linked(a, b, a_counts, b_counts))
                sums = [np.concatenate([[0], np.cumsum(x[at])])[groups] for x in (best, times)]
                a_stops, b_stops = np.cumsum(a_counts, dtype=np.int64), np.cumsum(b_counts, dtype=np.int64)
                text, bits = np.empty(len(a) + len(b), np.int64), max(16, int(max(a.max(initial=0), b.max(initial=0))).bit_length())
                a_at = np.arange(len(a)) + np.repeat(b_stops - b_counts, a_counts)
                b_at = np.arange(len(b)) + np.repeat(a_stops, b_counts)
                text[a_at], text[b_at] = a, b
                text[a_at[a_stops - 1]] += 1 << bits
                text[b_at[b_stops - 1]] += 2 << bits
                bounds = (a_first + b_first).tolist()
                parts = list(map(_spelling(bits).__getitem__, text.tolist()))
                digests = [hashlib.sha256(b"".join(parts[x:y])[:-1]).hexdigest() if y > x else "" for x, y in zip(bounds[:-1], bounds[1:])]
                n_groups = pa.array(np.diff(groups).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, stop - row), *(pa.array(np.diff(x).astype(np.int64)) for x in (a_first, b_first)),
                     n_groups, n_groups, *(pa.array(np.diff(x)) for x in sums), pa.array(digests, pa.string())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
                )

    id_type = aligned.schema["doc_id"].dataType.simpleString()
    return aligned.mapInArrow(read, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def alignment_facts(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """:func:`alignment_summary` of the aligned documents, which are written once and read twice."""
    spark = documents.sparkSession
    folder = new_output_dir(spark, "alignment")
    align_tokens(documents, byte_tokenizer, piece_tokenizer).write.parquet(f"{folder}/tokens")
    session = spark.newSession()  # so that the caller's settings stay as they are
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")  # rows with thousands of ids each
    alignment_summary(session.read.parquet(f"{folder}/tokens")).write.parquet(f"{folder}/facts")
    return spark.read.parquet(f"{folder}/facts")
