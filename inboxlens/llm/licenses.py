"""Find licences in texts by ordered signature rules, with built-in functions only.

A rule's regular expression is tried on texts that hold its keyword, so almost all texts
cost one clean-up and a few searches. Places are counted in words. Of places inside each
other the longest stays, of partly overlapping neighbours the one whose rule comes first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.llm.exact_dedup import normalised
from inboxlens.llm.license_rules import FAMILIES, Rule, signature_rules
from inboxlens.session import new_output_dir

#: Everything between words once A-Z are in lower case: other letters and digits than ASCII count as word parts.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_text(text: str = "text") -> Column:
    """The words of a text in lower case (A-Z only), with one space before, between and after them."""
    return F.regexp_replace(F.concat(F.lit(" "), normalised(text), F.lit(" ")), _BETWEEN, " ")


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _in_words(keyword: str) -> str:
    return f" {keyword[:-1]}" if keyword.endswith("*") else f" {keyword} "


def _found(words: Column, rules: Sequence[Rule]) -> Column:
    """For each rule that matches: its number, the words of each match, and the words before each since the last."""
    table = F.array(*(
        F.struct(F.lit(i).alias("rule"), F.lit(_in_words(r.keyword)).alias("keyword"), F.lit(f" (?:{r.pattern})(?= )").alias("pattern")) for i, r in enumerate(rules)
    ))
    # Each match begins with a space, so its spaces are its words.
    tried = F.transform(
        F.filter(table, lambda r: F.contains(words, r["keyword"])),
        lambda r: F.struct(
            r["rule"].alias("rule"),
            F.transform(F.regexp_extract_all(words, r["pattern"], F.lit(0)), _spaces).alias("lengths"),
            F.transform(F.split(words, r["pattern"], -1), _spaces).alias("gaps"),
        ),
    )
    return F.filter(tried, lambda r: F.size(r["lengths"]) > 0)


def _places(texts: DataFrame) -> DataFrame:
    """row, rule, start and stop (in words, from 0) of every match."""
    matches = texts.select("row", F.explode("found").alias("f")).select(
        "row", "f.rule", F.posexplode(F.arrays_zip("f.lengths", F.slice("f.gaps", F.lit(1), F.size("f.lengths")).alias("gaps")))
    )
    # One exchange serves all windows; a text's matches are never more than its words.
    matches = matches.select("row", "rule", "pos", F.col("col.lengths").alias("length"), F.col("col.gaps").alias("gap")).repartition("row")
    so_far = Window.partitionBy("row", "rule").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return matches.withColumn("stop", F.sum(F.col("gap") + F.col("length")).over(so_far)).select(
        "row", "rule", (F.col("stop") - F.col("length")).alias("start"), "stop"
    )


def resolved(places: DataFrame) -> DataFrame:
    """Places that no other one of their row covers or, as an overlapping neighbour with an earlier rule, displaces."""
    by_start = Window.partitionBy("row").orderBy("start", F.desc("stop"), "rule")
    covered = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("stop")
    outer = places.withColumn("covered", F.coalesce(covered, F.lit(False))).where(~F.col("covered")).drop("covered")
    before = F.lag(F.struct("stop", "rule")).over(by_start)
    after = F.lead(F.struct("start", "rule")).over(by_start)
    beside = outer.select("*", before.alias("before"), after.alias("after"))
    displaced = F.coalesce((F.col("before.stop") > F.col("start")) & (F.col("before.rule") < F.col("rule")), F.lit(False)) | F.coalesce(
        (F.col("after.start") < F.col("stop")) & (F.col("after.rule") < F.col("rule")), F.lit(False)
    )
    return beside.where(~displaced).select("row", "rule", "start", "stop")


def scan_licenses(documents: DataFrame, families: Sequence[Rule] = FAMILIES, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``families`` are plain names that count wherever they stand: ``n_base`` places, of which the
    first and last begin at these words (from 0, null without any), under ``base_labels``.
    ``labels`` adds those of the signature ``rules`` whose places were not resolved away; both are
    distinct, sorted and comma-joined. ``score`` is the certainty of the surest rule, 0 without
    any. Null texts are empty, rows that repeat a doc_id are scanned each for itself, and other
    columns are ignored.
    """
    spark = documents.sparkSession
    folder = new_output_dir(spark, "licenses")
    rules = [*families, *(signature_rules() if rules is None else rules)]
    words = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), word_text().alias("words"))
    keywords = {_in_words(r.keyword) for r in rules}
    fewest = sorted(k for k in keywords if not any(other in k for other in keywords - {k}))
    likely = reduce(Column.__or__, (F.contains("words", F.lit(keyword)) for keyword in fewest))
    words.select("doc_id", "row", (_spaces(F.col("words")) - 1).cast("long").alias("n_words"), F.when(likely, _found(F.col("words"), rules)).alias("found")).write.parquet(folder)
    texts = spark.read.parquet(folder)

    places = _places(texts)
    is_base = F.col("rule") < len(families)
    kept = places.where(is_base).unionByName(resolved(places.where(~is_base)))
    labels, sure = (F.array(*(F.lit(getattr(r, name)) for r in rules)) for name in ("label", "certainty"))
    facts = kept.groupBy("row").agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("start"))).alias("first_word"),
        F.max(F.when(is_base, F.col("start"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(is_base, labels[F.col("rule")]))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set(labels[F.col("rule")])), ",").alias("labels"),
        F.max(sure[F.col("rule")]).alias("score"),
    )
    return texts.select("doc_id", "row", "n_words").join(facts, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).cast("double").alias("score"),
    )
