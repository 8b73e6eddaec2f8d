"""Pack documents into token sequences with a grouping genetic algorithm.

Documents become pieces of at most one sequence. Full pieces stand alone. The others
are dealt into blocks, and several islands evolve groupings of each block: crossover
injects another parent's well-filled sequences whole, drops the pieces that are then
double, and best-fits the displaced ones. After each epoch an island's elite moves on
to the next island. An island stops as soon as it reaches the least possible number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.encoding import word_encoder
from inboxlens.llm.words import slices
from inboxlens.session import new_output_dir

_PIECES = "doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
_PLACED = "block long, island int, item long, length long, bin int, offset long"


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of each document's ids followed by ``end_id``; only longer ones are cut."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            for row, part in slices(batch.column("text")):
                ids, first = encoder.encode(part)
                pieces = []
                for i in range(len(part)):
                    own = np.append(ids[first[i] : first[i + 1]], np.uint32(end_id)).astype("<u4")
                    for number, start in enumerate(range(0, len(own), capacity)):
                        piece = own[start : start + capacity]
                        pieces.append((row + i, number, start, len(piece), zlib.crc32(piece.tobytes())))
                rows, numbers, starts, lengths, sums = map(np.array, zip(*pieces))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(numbers, pa.int32()), *map(pa.array, (starts, lengths, sums))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, _PIECES.format(id_type=id_type))


class _Gaps:
    """Open sequences by free space; finds the tightest one that still fits."""

    def __init__(self, free: dict[int, list[int]] | None = None) -> None:
        self._free = free or {}
        self._spaces = sum(1 << space for space in self._free)

    def put(self, number: int, space: int) -> None:
        if space:
            self._free.setdefault(space, []).append(number)
            self._spaces |= 1 << space

    def take(self, length: int) -> tuple[int, int] | None:
        fitting = self._spaces >> length
        if not fitting:
            return None
        space = length + (fitting & -fitting).bit_length() - 1
        number = self._free[space].pop()
        if not self._free[space]:
            del self._free[space]
            self._spaces ^= 1 << space
        return number, space


def _best_fit(bins: list[list[int]], items: np.ndarray, lengths: list[int], capacity: int) -> list[list[int]]:
    """Put items, in the order given, into the tightest gaps, opening sequences when none fits."""
    gaps = _Gaps()
    for number, held in enumerate(bins):
        gaps.put(number, capacity - sum(lengths[i] for i in held))
    for item in items.tolist():
        found = gaps.take(lengths[item])
        if found is None:
            bins.append([])
            found = len(bins) - 1, capacity
        bins[found[0]].append(item)
        gaps.put(found[0], found[1] - lengths[item])
    return bins


def evolve(
    lengths: np.ndarray, capacity: int, seed: int, elite: np.ndarray | None = None, population: int = 6, generations: int = 30
) -> np.ndarray:
    """A sequence number for each length, starting from ``elite`` where one has arrived."""
    rng, sizes, least = np.random.default_rng(seed), lengths.tolist(), -(-int(lengths.sum()) // capacity)

    def worth(bins: list[list[int]]) -> tuple[int, float]:
        return len(bins), -sum(sum(sizes[i] for i in held) ** 2 for held in bins)

    everything = np.arange(len(lengths))
    parents = []
    if elite is not None:
        grouped = np.argsort(elite, kind="stable")
        parents = [[x.tolist() for x in np.split(grouped, np.flatnonzero(np.diff(elite[grouped])) + 1)]]
    if not parents or len(parents[0]) > least:
        # The first groupings are random, so what fills sequences well comes from crossover.
        parents += [_best_fit([], rng.permutation(everything), sizes, capacity) for _ in range(population - len(parents))]
        parents.sort(key=worth)
    for _ in range(generations):
        if len(parents[0]) <= least:
            break
        first, second = (parents[i] for i in rng.permutation(len(parents))[:2])
        fills = np.array([sum(sizes[i] for i in held) for held in second])
        full = np.flatnonzero(fills >= np.median(fills))
        injected = [list(second[i]) for i in rng.permutation(full)[: max(1, len(full) // 2)]]
        double = np.zeros(len(lengths), bool)
        double[[i for held in injected for i in held]] = True
        kept, displaced = injected, []
        for held in first:
            if any(double[i] for i in held):
                displaced += [i for i in held if not double[i]]
            else:
                kept.append(list(held))
        displaced = np.array(displaced, int)
        child = _best_fit(kept, displaced[np.argsort(-lengths[displaced], kind="stable")], sizes, capacity)
        parents = sorted([*parents, child], key=worth)[:population]
    out = np.empty(len(lengths), np.int32)
    for number, held in enumerate(parents[0]):
        out[held] = number
    return out


def pack_pieces(pieces: DataFrame, capacity: int, block_items: int = 20_000, islands: int = 3, epochs: int = 2, level: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which need a unique ``item`` and a ``length``.

    A block holds about ``block_items`` pieces whatever the table's size, so no task grows
    with it. What is in the emptiest sequence of each block is then packed anew, together
    with that of the other blocks; ``level`` counts how often that has happened.
    """
    spark = pieces.sparkSession
    short = pieces.where(F.col("length") < capacity).select("item", "length")
    blocks = max(1, -(-short.count() // block_items))

    def live(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item", ignore_index=True)
        elite = rows["bin"].to_numpy() if rows["bin"].iloc[0] >= 0 else None
        lengths = rows["length"].to_numpy()
        if elite is None or elite.max() >= -(-lengths.sum() // capacity):  # else it can't be bettered
            rows["bin"] = evolve(lengths, capacity, seed=int(key[0]) * islands + int(key[1]), elite=elite)
        order = np.argsort(rows["bin"].to_numpy(), kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        bins = rows["bin"].to_numpy()[order]
        opens = np.concatenate([[True], bins[1:] != bins[:-1]])
        offsets = np.empty(len(rows), np.int64)
        offsets[order] = before - np.maximum.accumulate(np.where(opens, before, 0))
        rows["offset"] = offsets
        rows["island"] = (rows["island"] + 1) % islands
        return rows

    placed = short.select(
        F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"),
        F.explode(F.array(*map(F.lit, range(islands)))).alias("island"),
        "item",
        "length",
        F.lit(-1).alias("bin"),
        F.lit(0).cast("long").alias("offset"),
    )
    for _ in range(epochs):
        placed = placed.groupBy("block", "island").applyInPandas(live, _PLACED)
    folder = new_output_dir(spark, "packing")
    placed.write.parquet(folder)
    placed = spark.read.parquet(folder)
    best = placed.groupBy("block", "island").agg(F.max("bin").alias("last")).groupBy("block").agg(F.min(F.struct("last", "island")).alias("best"))
    chosen = placed.join(best.select("block", F.col("best.island").alias("island")), ["block", "island"]).select(
        "item", "block", "length", (F.lit(level << 56) + F.col("block") * F.lit(2**31) + F.col("bin")).alias("sequence_id"), "offset"
    )
    if blocks > 1:
        fills = chosen.groupBy("block", "sequence_id").agg(F.sum("length").alias("fill"))
        emptiest = fills.groupBy("block").agg(F.min_by("sequence_id", F.struct("fill", "sequence_id")).alias("sequence_id"))
        chosen.join(emptiest.select("sequence_id"), "sequence_id", "left_semi").select("item", "length").write.parquet(f"{folder}-leftovers")
        again = pack_pieces(spark.read.parquet(f"{folder}-leftovers"), capacity, block_items, islands, epochs, level + 1)
        again = again.select("item", F.col("sequence_id").alias("new_id"), F.col("offset").alias("new_offset"))
        chosen = chosen.join(again, "item", "left").withColumns(
            {"sequence_id": F.coalesce("new_id", "sequence_id"), "offset": F.coalesce("new_offset", "offset")}
        )
    chosen = chosen.select("item", "sequence_id", "offset")
    return pieces.join(chosen, "item", "left").withColumns(
        {"sequence_id": F.coalesce("sequence_id", -1 - F.col("item")), "offset": F.coalesce("offset", F.lit(0).cast("long"))}
    )


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset. A null or empty
    text is the end id alone. Rows that repeat a doc_id are packed each for itself, and
    other columns are ignored.
    """
    spark = documents.sparkSession
    folder = new_output_dir(spark, "pieces")
    token_pieces(documents, tokenizer_file, capacity, end_id).withColumn("item", F.monotonically_increasing_id()).write.parquet(folder)
    return pack_pieces(spark.read.parquet(folder), capacity).drop("item")
