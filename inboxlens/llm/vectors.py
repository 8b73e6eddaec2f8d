"""Near-duplicate embeddings by product quantisation with inverted lists.

A bounded sample fits coarse centroids and, for the residuals, codebooks of 8 subspaces.
A vector visits every list that can hold a neighbour within the radius: those whose border
with its own list is no farther away. There, distances from lookup tables leave out codes
that are too far even if their stored quantisation error pointed at the vector, and exact
cosines in double precision decide the rest. So no link is lost to the index. Identical
vectors are one entry, and lists are compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.components import connected_components
from inboxlens.session import new_output_dir

_SUBSPACES, _CODES = 8, 64
_ENTRY = "node long, copies long, place long, list int, home int, asks boolean, vector array<double>, codes binary, error double"


@dataclass(frozen=True)
class VectorIndex:
    """Coarse centroids, codebooks by subspace, and where subspaces begin."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]
    splits: np.ndarray

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals and the distance that coding moves each."""
        codes, moved = [], np.zeros(len(residuals))
        for book, part in zip(self.codebooks, np.split(residuals, self.splits, axis=1)):
            distances = _distances(part, book)
            codes.append(distances.argmin(axis=1).astype(np.uint8))
            moved += ((part - book[codes[-1]]) ** 2).sum(axis=1)
        return np.stack(codes, axis=1), np.sqrt(moved)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres."""
    squares = (rows**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)[None, :]
    return np.maximum(squares - 2 * rows @ centres.T, 0)


def _means(rows: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    centres = rows[rng.permutation(len(rows))[:count]].copy()
    for _ in range(8):
        nearest = _distances(rows, centres).argmin(axis=1)
        for k in np.unique(nearest):
            centres[k] = rows[nearest == k].mean(axis=0)
    return centres


def fit_index(sample: np.ndarray, max_lists: int = 64) -> VectorIndex:
    """Fit on unit vectors; about one list for 256 of them."""
    rng = np.random.default_rng(11)
    centroids = _means(sample, int(np.clip(len(sample) // 256, 1, max_lists)), rng)
    residuals = sample - centroids[_distances(sample, centroids).argmin(axis=1)]
    parts = np.array_split(np.arange(sample.shape[1]), min(_SUBSPACES, sample.shape[1]))
    splits = np.array([p[0] for p in parts[1:]], int)
    return VectorIndex(centroids, [_means(part, _CODES, rng) for part in np.split(residuals, splits, axis=1)], splits)


def _spanning(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """The smallest index that links (i, j) connect with each index."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[i], label[j])
        before = label.copy()
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            return label


def linked_vectors(embeddings: DataFrame, cosine: float = 0.98, max_sample: int = 16_384, block: int = 4_096) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors link when their labels and lengths are equal and their cosine is at least
    ``cosine``. A null or zero vector, one with a null or non-finite component, or one
    without a label links with nothing. ``component_id`` is the smallest vec_id reachable.
    Rows that repeat a vec_id are vectors of their own.
    """
    spark = embeddings.sparkSession
    folder = new_output_dir(spark, "vectors")
    radius = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = embeddings.select(
        "vec_id",
        "label",
        "embedding",
        F.when(usable, F.xxhash64("label", "embedding")).alias("h1"),
        F.when(usable, F.xxhash64("embedding", "label")).alias("h2"),
    )
    entries = rows.where("h1 is not null").groupBy("h1", "h2").agg(
        F.first("embedding").cast("array<double>").alias("vector"),
        F.xxhash64(F.first("label"), F.size(F.first("embedding"))).alias("place"),
        F.min("vec_id").alias("smallest"),
        F.count("*").alias("copies"),
    )
    entries = saved(entries.withColumn("node", F.monotonically_increasing_id()), "entries")
    lengths = entries.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    index = None
    if lengths:
        chosen = entries.where(F.size("vector") == lengths["length"]).orderBy(F.xxhash64("node")).limit(max_sample)
        index = fit_index(_unit(np.array([r.vector for r in chosen.select("vector").collect()])))
    shared = spark.sparkContext.broadcast(index)  # at most max_sample / 256 centroids and 8 x 64 codes

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Put each vector on its list, and let it ask there and on the lower lists in reach."""
        fitted = shared.value
        for batch in batches:
            for length, part in batch.groupby(batch["vector"].map(len)):
                unit = _unit(np.stack(part["vector"].to_numpy()))
                own, codes, errors = np.zeros(len(part), int), np.zeros((len(part), _SUBSPACES), np.uint8), np.full(len(part), np.inf)
                reach = np.ones((len(part), 1), bool)
                if length == fitted.centroids.shape[1]:
                    distances = _distances(unit, fitted.centroids)
                    own = distances.argmin(axis=1)
                    codes, errors = fitted.encode(unit - fitted.centroids[own])
                    apart = np.sqrt(_distances(fitted.centroids, fitted.centroids))[own]
                    border = distances - distances[np.arange(len(part)), own][:, None]
                    reach = (border <= 2 * (radius + 1e-6) * apart + 1e-9) & (np.arange(apart.shape[1]) <= own[:, None])
                asking, lists = np.nonzero(reach)
                for who, where, asks in ((np.arange(len(part)), own, False), (asking, lists, True)):
                    yield pd.DataFrame({
                        "node": part["node"].to_numpy()[who], "copies": part["copies"].to_numpy()[who],
                        "place": part["place"].to_numpy()[who], "list": where.astype(np.int32), "home": own[who].astype(np.int32), "asks": asks,
                        "vector": list(unit[who]), "codes": [c.tobytes() for c in codes[who]], "error": errors[who],
                    })

    placed = saved(entries.select("node", "copies", "place", "vector").mapInPandas(place, _ENTRY), "lists")
    sizes = placed.groupBy("place", "list").agg(
        F.ceil(F.sum(F.when(F.col("asks"), 0).otherwise(1)) / block).alias("held_blocks"),
        F.ceil(F.sum(F.when(F.col("asks"), 1).otherwise(0)) / block).alias("asking_blocks"),
    )
    mine = F.when(F.col("asks"), F.col("asking_blocks")).otherwise(F.col("held_blocks"))
    others = F.when(F.col("asks"), F.col("held_blocks")).otherwise(F.col("asking_blocks"))
    dealt = (
        placed.join(sizes.where("held_blocks > 0 and asking_blocks > 0"), ["place", "list"])
        .withColumn("own_block", F.pmod(F.xxhash64("node"), mine))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
        .withColumn("held_block", F.when(F.col("asks"), F.col("other_block")).otherwise(F.col("own_block")))
        .withColumn("asking_block", F.when(F.col("asks"), F.col("own_block")).otherwise(F.col("other_block")))
    )

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links of one block of asking vectors with one block of a list, as counts and a forest."""
        fitted, asks = shared.value, rows["asks"].to_numpy()
        asking, held = rows[asks], rows[~asks]
        if not len(asking) or not len(held):
            return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
        one, other = np.stack(asking["vector"].to_numpy()), np.stack(held["vector"].to_numpy())
        errors = held["error"].to_numpy()
        codes = np.frombuffer(b"".join(held["codes"]), np.uint8).reshape(len(held), -1)
        ids, held_ids = asking["node"].to_numpy(), held["node"].to_numpy()
        coded = np.isfinite(errors[0])
        found_i, found_j = [], []
        for low in range(0, len(one), 256):
            some = one[low : low + 256]
            near = np.ones((len(some), len(other)), bool)
            if coded:
                far = np.zeros(near.shape)
                parts = np.split(some - fitted.centroids[key[1]], fitted.splits, axis=1)
                for k, (part, book) in enumerate(zip(parts, fitted.codebooks)):
                    far += _distances(part, book)[:, codes[:, k]]
                near = np.sqrt(far) <= radius + errors[None, :] + 1e-6
            i, j = np.nonzero(near)
            for a in range(0, len(i), 100_000):  # exact cosines, some candidates at a time
                x, y = i[a : a + 100_000], j[a : a + 100_000]
                hit = np.einsum("ij,ij->i", some[x], other[y]) >= cosine
                found_i.append(x[hit] + low)
                found_j.append(y[hit])
        i, j = np.concatenate(found_i), np.concatenate(found_j)
        names, place = np.unique(np.concatenate([ids, held_ids]), return_inverse=True)
        a, b = place[: len(ids)][i], place[len(ids) :][j]
        home = rows.groupby("node")["home"].first().reindex(names).to_numpy()
        once = (home[a] != home[b]) | (a < b)  # vectors of one list find each other twice
        a, b = a[once], b[once]
        copies = rows.groupby("node")["copies"].first().reindex(names).to_numpy()
        links = np.bincount(a, copies[b], len(names)) + np.bincount(b, copies[a], len(names))
        touched = np.flatnonzero(links)
        return pd.DataFrame({"node": names[touched], "links": links[touched].astype(np.int64), "root": names[_spanning(a, b, len(names))[touched]]})

    found = saved(
        dealt.groupBy("place", "list", "held_block", "asking_block").applyInPandas(compare, "node long, links long, root long"),
        "links",
    )
    joined = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = entries.select("h1", "h2", "node", "smallest", "copies").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    members = counted.join(joined.withColumnRenamed("id", "node"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = members.groupBy("root").agg(F.min("smallest").alias("component_id"))
    result = members.join(smallest, "root").select("h1", "h2", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (
        rows.select("vec_id", "h1", "h2")
        .join(result, ["h1", "h2"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
