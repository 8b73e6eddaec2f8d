"""Token alignment, centroid clustering and licence scans against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from inboxlens.llm import alignment, clusters, licenses
from inboxlens.llm.license_rules import Rule, signature_rules

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENTS = "doc_id long, text string, a_ids string, row string, words string"


def documents(spark, rows):
    """Documents with extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "x", "r", None) for i, t in rows], DOCUMENTS)


@pytest.fixture(scope="module")
def tokenizer_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def grouped(text, aligner):
    """Groups of both tokenizers' ids for a whole text, token by token."""
    if not text:
        return []
    a = aligner._bytes.encode(" " + text, add_special_tokens=False).ids
    b = aligner._pieces.encode(text)
    sizes = [[len(decoded[i]) for i in ids] for ids, decoded in zip((a, b), aligner._decoded)]
    for ids, decoded in zip((a, b), aligner._decoded):
        if b"".join(decoded[i] for i in ids) != (" " + text).encode():
            return []
    ends = [np.cumsum(s).tolist() for s in sizes]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    return [
        tuple([i for i, end in zip(ids, stops) if before < end <= cut] for ids, stops in zip((a, b), ends))
        for before, cut in zip([0, *cuts], cuts)
    ]


def test_aligned_rows_are_summed_up_in_small_parts():
    ids, ones = [[7] * 20_000] * 40, [[1] * 20_000] * 40
    batch = pa.RecordBatch.from_pydict({"a_ids": ids, "b_ids": ids, "a_counts": ones, "b_counts": ones})
    parts = list(alignment._groups(batch))
    assert [row for row, _, _ in parts[1:]] == [stop for _, stop, _ in parts[:-1]]
    assert sum(len(columns[0][0]) for _, _, columns in parts) == 800_000
    assert max(len(columns[0][0]) for _, _, columns in parts) <= 1 << 17


def test_alignment_matches_whole_texts(spark, tokenizer_files):
    rng = random.Random(8)
    letters = "ab Zé漢\U0001f600 \n\t\r\x20 　'.,-19x▁<s>\x00\x1c\x85ñ́"
    texts = [None, "", " ", "a ", "a  b ", "<|endoftext|> <s></s><unk>", "It's  über 漢字.", "a   b", "mark ▁ of a space", "x" * 50_000, " " * 3_000]
    texts += ["".join(rng.choices(letters, k=rng.randrange(14))) for _ in range(400)]
    texts += ["the same words, again"] * 3
    with open(tokenizer_files[0], encoding="utf-8") as text, open(tokenizer_files[1], "rb") as model:
        aligner = alignment.Aligner(text.read(), model.read())
    expected = {i: grouped(t, aligner) for i, t in enumerate(texts)}
    docs = documents(spark, [*enumerate(texts), (None, "no id"), (2, "again")])
    aligned = alignment.align_tokens(docs, *tokenizer_files)
    for r in aligned.where("doc_id is not null and doc_id != 2").collect():
        a, b = iter(r.a_ids), iter(r.b_ids)
        assert [([next(a) for _ in range(n)], [next(b) for _ in range(m)]) for n, m in zip(r.a_counts, r.b_counts)] == expected[r.doc_id]
        assert next(a, None) is next(b, None) is None
    expected[None], again = grouped("no id", aligner), grouped("again", aligner)
    pairs = Counter((a[-1], b[-1]) for groups in [*expected.values(), again] for a, b in groups)
    highest = Counter()
    for (_, b), n in pairs.items():
        highest[b] = max(highest[b], n)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.alignment_facts(docs, *tokenizer_files).collect() if r.doc_id != 2}
    for doc_id in found:
        groups = expected[doc_id]
        counts = [pairs[a[-1], b[-1]] for a, b in groups]
        spelt = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert found[doc_id] == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
            sum(n == highest[b[-1]] for n, (_, b) in zip(counts, groups)), sum(counts),
            hashlib.sha256(spelt.encode()).hexdigest() if groups else "",
        )
    assert len(found) == len(texts)
    empty = alignment.align_tokens(documents(spark, [(1, "a")]).limit(0), *tokenizer_files)
    assert alignment.alignment_summary(empty).count() == 0


def test_clusters_match_whole_number_arithmetic(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.standard_normal((300, 8)))]
    rows += [(400 + i, rows[5][1]) for i in range(40)] + [(5, rows[5][1])]
    odd = [(None, [0.5] * 8), (900, None), (901, [1.0] * 7), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, v, "c") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string")
    found = clusters.cluster_vectors(table, clusters=5, rounds=2, size=8).collect()
    kept = [*rows, odd[0]]
    vectors = np.floor(64 * np.array([v for _, v in kept])).astype(int)
    lots = [hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest() for i, _ in kept]
    centroids = vectors[sorted(range(len(kept)), key=lambda k: lots[k])[:5]]
    for step in range(3):
        apart = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        if step < 2:
            centroids = np.array([vectors[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centroids)])
    least = apart.min(axis=1)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    expected = [(str(i), k, d, least[own == k].sum(), least.sum(), names[k]) for (i, _), k, d in zip(kept, own, least)]
    assert sorted((str(r.vec_id), *tuple(r)[1:]) for r in found) == sorted(expected)
    assert clusters.cluster_vectors(table.limit(0)).count() == 0


def test_clusters_keep_huge_components_within_bounds(spark):
    table = spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in clusters.cluster_vectors(table, clusters=1, size=2).collect()}
    assert found[1].distance == found[2].distance == 2 * (2**25) ** 2


def plain_names(text):
    """Words, places, first and last place and labels of the licence families, by comparing words."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + p.count(" ") + 1] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


LICENSED = [
    ("mit license MIT-License mit\tlicense", {"mit"}),
    ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.', {"apache", "apache-2.0"}),
    ("Released under the GNU General Public License, version 3 or later.", {"gpl", "gpl-3.0-or-later"}),
    ("SPDX-License-Identifier: GPL-3.0-or-later", {"gpl-3.0-or-later"}),
    ("SPDX-License-Identifier: MIT", {"mit"}),
    ("GNU Lesser General Public License v2.1 or later; BSD-3-Clause", {"gpl", "lgpl-2.1-or-later", "bsd-3-clause"}),
    ("Licensed under CC BY-NC 4.0.", {"cc-by-nc-4.0"}),
    ("It is not permitted to limit licensees.", set()),
    ("Émit license, smit license, mit licenses", set()),
    ("no licence here", set()),
]


def test_license_scan_matches_plain_search(spark):
    rng = random.Random(3)
    texts = [None, "", " -- ", *(t for t, _ in LICENSED), "Mit License " * 20_000]
    texts += [" ".join(rng.choices(["MIT", "license", "Apache", "general", "public", "of-", "é"], k=30)) for _ in range(200)]
    found = licenses.scan_licenses(documents(spark, [*enumerate(texts), (None, "mit license"), (1, "gpl license")])).collect()
    assert len(found) == len(texts) + 2
    rows = {r.doc_id: r for r in found if r.doc_id not in (None, 1)}
    for i, text in enumerate(texts):
        if i != 1:
            assert tuple(rows[i])[1:6] == plain_names(text)
            assert set(filter(None, rows[i].base_labels.split(","))) <= set(rows[i].labels.split(","))
            assert 0 <= rows[i].score <= 1 and (rows[i].score > 0) == (rows[i].labels != "")
    for i, (_, labels) in enumerate(LICENSED, 3):
        assert set(filter(None, rows[i].labels.split(","))) == labels
    assert licenses.scan_licenses(documents(spark, texts and [(1, "a")]).limit(0)).count() == 0


def test_overlapping_places_are_resolved(spark):
    rules = [Rule(0.9, "late", "c*", "c d"), Rule(0.8, "long", "a", "a b c"), Rule(0.7, "inner", "b", "b"), Rule(0.6, "same", "c*", "c d")]
    found = licenses.scan_licenses(documents(spark, [(1, "a b c d"), (2, "a b c"), (3, "b x cc")]), [], rules).collect()
    assert {r.doc_id: r.labels for r in found} == {1: "late", 2: "long", 3: "inner"}
    assert len(signature_rules()) > 150


def test_license_scan_uses_no_python(spark):
    plan = licenses.scan_licenses(documents(spark, [(1, "a")]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan
