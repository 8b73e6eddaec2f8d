"""Centroid clustering in whole numbers, with built-in functions only.

Components become scaled integers, so sums, means and distances are exact and do not depend
on how rows are spread. The centroids, a fixed number of short arrays, are literals of each
round's plan: a vector's cluster is the least of its (distance, cluster) pairs, and one
aggregate of column sums per round gives the next centroids.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.session import new_output_dir

#: Scaled components are kept within this, so that no squared distance of 2**8 components overflows.
_MOST = 2**26


def scaled(vector: Column, size: int, scale: int) -> Column:
    """floor(scale x component) for each; null unless there are ``size`` finite components."""
    whole = vector.cast("array<double>")
    usable = (F.size(whole) == size) & F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limited = F.transform(whole, lambda x: F.floor(F.greatest(F.lit(float(-_MOST)), F.least(F.lit(float(_MOST)), x * scale))))
    return F.when(usable, limited)


def squared_distance(vector: Column, centroid: list[int]) -> Column:
    """Squared Euclidean distance of an array<long> to a literal centroid."""
    squares = F.zip_with(vector, F.array(*(F.lit(c).cast("long") for c in centroid)), lambda x, c: (x - c) * (x - c))
    return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """A struct of the least ``distance`` and its ``cluster``; of equal distances, the smallest number."""
    found = (F.struct(squared_distance(vector, c).alias("distance"), F.lit(k).alias("cluster")) for k, c in enumerate(centroids))
    return F.array_min(F.array(*found))


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid's floored mean of the vectors nearest to it; one without vectors stays."""
    size = len(centroids[0])
    assigned = vectors.select(nearest(F.col("vector"), centroids)["cluster"].alias("cluster"), "vector")
    sums = assigned.groupBy("cluster").agg(F.count("*").alias("n"), *(F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(size)))
    moved = list(centroids)
    for row in sums.collect():  # one row per centroid
        moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
    return moved


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """One row per usable vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Usable vectors have ``size`` components, none null or non-finite; others have no row. Each
    component x counts as floor(``scale`` * x), kept within 2**26 on either side. Centroids start
    as the vectors with the smallest SHA-256 of ``seed:vec_id`` (a null id is empty text; rows
    that share an id follow the order of their components), fewer where there are fewer vectors.
    ``distance`` is squared, inertia its sum over the cluster and over all (null beyond a long),
    and the digest is that of the final centroid's components joined by commas.
    """
    spark = embeddings.sparkSession
    folder = new_output_dir(spark, "clusters")
    whole = embeddings.select("vec_id", scaled(F.col("embedding"), size, scale).alias("vector"))
    whole.where("vector is not null").write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = [list(row.vector) for row in vectors.orderBy(lot, "vector").limit(clusters).select("vector").collect()]
    for _ in range(rounds if centroids else 0):
        centroids = moved_centroids(vectors, centroids)
    place = nearest(F.col("vector"), centroids or [[0] * size])
    vectors.select("vec_id", place.alias("place")).select("vec_id", "place.*").write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    # One row per centroid: sums as decimals can't overflow, and what no long can hold is null.
    inertia = {row["cluster"]: int(row["total"]) for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    total = sum(inertia.values())
    facts = [
        (k, *(value if value < 2**63 else None for value in (inertia.get(k, 0), total)), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for k, c in enumerate(centroids)
    ]
    named = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
