"""Connected components of large graphs by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.session import new_output_dir


def _saved(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every vertex of ``edges`` (a, b) to one vertex of its component: id, root.

    In each round a vertex moves to the vertex of the lowest random rank within two
    links, so a star folds in one round and a path in about log n. Only edges between
    different vertices are left for the next round, and each round is saved, so no
    lineage builds up. Roots are arbitrary members, not the smallest.
    """
    folder = new_output_dir(edges.sparkSession, "components")
    moves: list[DataFrame] = []
    edges = _saved(edges.select("a", "b").where("a != b").distinct(), f"{folder}/edges")
    while not edges.isEmpty():
        step = len(moves)

        def ranked(vertex: str) -> Column:
            return F.struct(F.xxhash64(F.col(vertex), F.lit(step)).alias("rank"), F.col(vertex).alias("id"))

        both = edges.unionByName(edges.select(F.col("a").alias("b"), F.col("b").alias("a")))
        near = both.groupBy("a").agg(F.least(F.min(ranked("b")), F.first(ranked("a"))).alias("near"))
        far = both.join(near.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("near").alias("far"))
        moved = _saved(far.select(F.col("a").alias("id"), F.col("far.id").alias("root")), f"{folder}/moves-{step}")
        moves.append(moved)
        left = moved.select(F.col("id").alias("a"), F.col("root").alias("to_a"))
        right = moved.select(F.col("id").alias("b"), F.col("root").alias("to_b"))
        edges = edges.join(left, "a").join(right, "b").where("to_a != to_b")
        edges = _saved(edges.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), f"{folder}/edges-{step}")
    if not moves:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    found = moves[0]
    for later in moves[1:]:
        later = later.select(F.col("id").alias("root"), F.col("root").alias("next"))
        found = found.join(later, "root", "left").select("id", F.coalesce("next", "root").alias("root"))
    return found
