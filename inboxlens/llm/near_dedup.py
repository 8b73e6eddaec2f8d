"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

Shingles are ordered by their hashes, frequent ones last. Two sets that are similar enough
share one of their first shingles, so rare shingles index a document alone. A frequent
first shingle says little. Documents that begin with one, such as those made of passages
that many others quote, extend their prefix to twice the length and are indexed by pairs
of neighbouring shingles: similar sets differ in too few places to break all of these pairs.

Documents with equal sets are one class from the start. Within an index entry, each class
is first compared with one hub. Classes that this connects need no further comparison, so
a large group of copies costs about one comparison each. The remaining pairs have to pass
bounds on set sizes and on a 512-bit parity sketch, long documents also on a longer sketch
of about a bit a shingle, before their sets are intersected.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.components import connected_components
from inboxlens.llm.membership import bitmap_of, maybe_in, surely_not_in
from inboxlens.llm.words import in_parts, shingles, slices, split_words, unique
from inboxlens.session import new_output_dir

#: A shingle at the start of more documents than this is frequent.
_RARE = 16
_SKETCH_WORDS = 8
_SKETCH = [f"s{i}" for i in range(_SKETCH_WORDS)]


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's different shingles, sorted."""
    for _, part in slices(texts):
        found, first = shingles(split_words(part), size)
        for a, b in zip(first[:-1], first[1:]):
            yield unique(found[a:b])


def _class(found: np.ndarray) -> int | None:
    """A name that equal sets share; none for the empty set."""
    return int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True) if len(found) else None


def _parities(found: np.ndarray) -> np.ndarray:
    """For each residue of the shingles, whether their number is odd: at least a bit a shingle, in a power of two of words."""
    words = max(_SKETCH_WORDS, 1 << max(0, len(found) - 1).bit_length() >> 6)
    odd = np.bincount((found % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _list(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *rows]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _frequent(documents: DataFrame, size: int, percent: int) -> np.ndarray:
    """A bitmap of fixed size that holds the shingles at the start of many documents.

    It decides the order of shingles and thus how selective the index is, never which
    pairs the index finds. So 40 bits tell shingles apart well enough, and shuffle less.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = [x[: 2 * ((100 - percent) * len(x) // percent) + 2] for x in _sets(batch.column("text"), size)]
            keys = np.sort(np.concatenate([np.zeros(0, np.uint64), *starts]) & np.uint64((1 << 40) - 1))
            opens = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
            yield pa.RecordBatch.from_arrays([pa.array(keys[opens].view(np.int64)), pa.array(np.diff(opens, append=len(keys)))], ["key", "n"])

    counted = documents.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return bitmap_of(counted.where(F.col("n") > _RARE).select("key"))


def _prefixes(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, class (null without words), both prefixes, the sketch s0 to s7, and a longer one of long documents."""
    shared = documents.sparkSession.sparkContext.broadcast(_frequent(documents, size, percent))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for batch in in_parts(batches):
            counts, classes, single, extended, sketches, longer = [], [], [], [], [], []
            for found in _sets(batch.column("text"), size):
                apart = (100 - percent) * len(found) // percent  # most shingles that a similar set changes
                counts.append(len(found))
                classes.append(_class(found))
                parities = _parities(found)
                sketches.append(np.bitwise_xor.reduce(parities.reshape(-1, _SKETCH_WORDS)).view(np.int64))
                longer.append(parities if len(parities) > _SKETCH_WORDS else parities[:0])
                at = found % np.uint64(8 * len(frequent))
                late = (frequent[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
                found = np.concatenate([found[~late], found[late]])
                single.append(found[: apart + 1] if apart else found[:0])  # without changes, sets are equal
                extended.append(found[apart + 1 : 2 * apart + 2] if apart else found[:0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(classes, pa.int64()), _list(single), _list(extended), _list(longer),
                 *map(pa.array, np.array(sketches, np.int64).reshape(-1, _SKETCH_WORDS).T)],
                ["doc_id", "n_shingles", "class", "single", "extended", "parities", *_SKETCH],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles long, class long, single array<long>, extended array<long>, parities array<long>, " + ", ".join(f"{s} long" for s in _SKETCH)
    return documents.select("doc_id", "text").mapInArrow(read, schema)


def _full_sets(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, class and all its shingles."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = list(_sets(batch.column("text"), size))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(_class, found), pa.int64()), _list(found)], ["doc_id", "class", "shingles"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(read, f"doc_id {id_type}, class long, shingles array<long>")


def _shared(entries: DataFrame, folder: str) -> DataFrame:
    """Index entries of more than one class, with the number of classes that have them; ``entries`` hold each class once.

    Most entries belong to one class alone; a bitmap leaves them out before the join shuffles any.
    """
    entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").write.parquet(folder)
    counts = entries.sparkSession.read.parquet(folder)
    return maybe_in(entries, "key", counts.select("key")).join(counts, "key")


def _similar(shared: Column, total: Column, percent: int) -> Column:
    return 100 * shared >= percent * (total - shared)


def _possible(percent: int) -> Column:
    """What sizes and sketches of x and y allow: each bit of odd parity is a shingle apart."""
    apart = F.lit(0)
    for word in _SKETCH:
        apart = apart + F.bit_count(F.col(f"x.{word}").bitwiseXOR(F.col(f"y.{word}")))
    total = F.col("x.size") + F.col("y.size")
    return _similar(F.least("x.size", "y.size"), total, percent) & ((100 + percent) * apart <= (100 - percent) * total)


def _with_like_parities(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose longer sketches don't already differ in too many shingles."""
    wanted = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    sketches = maybe_in(rows, "class", wanted).join(wanted, "class", "left_semi").dropDuplicates(["class"])
    sketches = sketches.select("class", "parities", F.col("n_shingles").alias("size"))
    both = pairs.join(sketches.alias("x"), F.col("a") == F.col("x.class")).join(sketches.alias("y"), F.col("b") == F.col("y.class"))
    words = F.least(F.size("x.parities"), F.size("y.parities"))  # similar sizes: at most twice as many in the other

    def folded(parities: str) -> Column:
        halves = F.zip_with(F.slice(parities, 1, words), F.slice(parities, words + 1, words), lambda one, other: one.bitwiseXOR(other))
        return F.when(F.size(parities) > words, halves).otherwise(F.col(parities))

    odd = F.zip_with(folded("x.parities"), folded("y.parities"), lambda one, other: F.bit_count(one.bitwiseXOR(other)))
    apart = F.aggregate(odd, F.lit(0), lambda total, bits: total + bits)
    return both.where((100 + percent) * apart <= (100 - percent) * (F.col("x.size") + F.col("y.size"))).select("a", "b")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents link when 100 x shared shingles >= percent x all shingles of both;
    a component is what links connect, named by its smallest doc_id. Words are runs without
    ASCII white space, A-Z counting as a-z. A text with fewer than ``size`` words is one
    shingle; one without words, or null, links with nothing and is its own component. Rows
    that repeat a doc_id are documents of their own. ``percent`` is at least 60.
    """
    spark = documents.sparkSession
    folder = new_output_dir(spark, "near-duplicates")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = saved(_prefixes(documents, size, percent), "prefixes")
    # One document of each class is indexed. Only classes of several documents are shuffled for that.
    indexed = rows.where(F.size("single") > 0).select("class", "single", "extended")
    repeated = saved(indexed.groupBy("class").count().where("count > 1").select("class"), "repeated-classes")
    once = saved(maybe_in(indexed, "class", repeated).dropDuplicates(["class"]), "repeated-prefixes")
    indexed = surely_not_in(indexed, "class", repeated).unionByName(once)
    first = saved(_shared(indexed.select("class", F.explode("single").alias("key")), f"{folder}/first-counts"), "first-shingles")
    crowded = first.where(F.col("n") > _RARE).select("class").distinct()
    prefix = F.concat("single", "extended")
    count = F.size(prefix) - 1
    neighbours = F.zip_with(F.slice(prefix, 1, count), F.slice(prefix, 2, count), lambda one, next: F.xxhash64(one, next))
    pairs = maybe_in(indexed, "class", crowded).select("class", F.explode(neighbours).alias("key"))
    entries = saved(first.where(F.col("n") <= _RARE).unionByName(_shared(pairs, f"{folder}/pair-counts")), "index")

    classes = saved(
        rows.where("class is not null")
        .groupBy("class")
        .agg(F.min("doc_id").alias("smallest"), F.min("n_shingles").alias("size"), *(F.min(word).alias(word) for word in _SKETCH)),
        "classes",
    )

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) whose whole sets are similar; only their texts are read again."""
        pairs = saved(pairs, f"{name}-pairs")
        pairs = saved(_with_like_parities(pairs, rows, percent), f"{name}-close-pairs")
        wanted = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct().join(classes, "class")
        texts = maybe_in(documents.select("doc_id", "text"), "doc_id", wanted.select("smallest"))
        named = wanted.select("class", F.col("smallest").alias("doc_id"))
        sets = saved(_full_sets(texts, size).join(named, ["class", "doc_id"], "left_semi"), f"{name}-sets")
        sets = sets.dropDuplicates(["class"])  # rows may repeat; the joins below use the same partitions
        one = sets.select(F.col("class").alias("a"), F.col("shingles").alias("set_a"))
        other = sets.select(F.col("class").alias("b"), F.col("shingles").alias("set_b"))
        common = F.size(F.array_intersect("set_a", "set_b"))
        found = pairs.join(one, "a").join(other, "b").where(_similar(common, F.size("set_a") + F.size("set_b"), percent))
        return saved(found.select("a", "b"), f"{name}-links")

    # The hub of an entry is the class whose entries are the most common: the text that others vary.
    support = entries.groupBy("class").agg(F.sum("n").alias("support"))
    hubs = entries.join(support, "class").groupBy("key").agg(F.max(F.struct("support", "class")).alias("hub"))
    dealt = saved(entries.join(hubs, "key").select("key", "class", F.col("hub.class").alias("hub")).where("class != hub"), "spokes")
    spokes = dealt.select(F.col("class").alias("a"), F.col("hub").alias("b")).distinct()
    spokes = spokes.join(classes.alias("x"), F.col("a") == F.col("x.class")).join(classes.alias("y"), F.col("b") == F.col("y.class"))
    links = verified(spokes.where(_possible(percent)).select("a", "b"), "hub")
    joined = connected_components(links)

    # Hubs have been compared with all others of their entries, so entries of two classes are done.
    placed = dealt.select("key", "class").join(joined.withColumnRenamed("id", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    open_keys = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("key")
    placed = saved(placed.join(open_keys, "key", "left_semi").join(classes.drop("smallest"), "class"), "open-entries")
    x, y = placed.alias("x"), placed.alias("y")
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.class") < F.col("y.class")) & (F.col("x.root") != F.col("y.root"))
    rest = x.join(y, apart & _possible(percent)).select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct()
    links = links.unionByName(verified(rest, "rest"))

    joined = connected_components(links)
    members = classes.select("class", "smallest").join(joined.withColumnRenamed("id", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = members.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = members.join(smallest, "root").select("class", "component_id")
    return rows.select("doc_id", "n_shingles", "class").join(named, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents that name their component, with their columns unchanged.

    Where several rows share that doc_id, all of them stay.
    """
    spark = documents.sparkSession
    folder = new_output_dir(spark, "near-duplicates-left-out")
    others = near_duplicates(documents, size, percent).where("doc_id != component_id")
    others.select(F.col("doc_id").alias("__id")).write.parquet(folder)
    others = spark.read.parquet(folder)
    rows = documents.select("doc_id", F.struct(*documents.columns).alias("__row"))
    doubtful = maybe_in(rows, "doc_id", others).join(others, F.col("doc_id") == F.col("__id"), "left_anti")
    return surely_not_in(rows, "doc_id", others).unionByName(doubtful).select("__row.*")  # most documents aren't shuffled
