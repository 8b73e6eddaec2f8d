"""The whole preparation of a small corpus that is made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from inboxlens.llm.queries import LANGUAGE_SHARES


def test_pipeline_removes_what_it_should_and_packs_the_rest(spark, scratch_dir):
    rng = random.Random(8)
    vocabulary = {lang: [f"{lang}{i}" for i in range(300)] for lang in LANGUAGE_SHARES}
    langs = rng.choices(list(LANGUAGE_SHARES), [7, 1, 1, 1], k=600)
    words = [rng.choices(vocabulary[lang], k=120) for lang in langs]
    toxic = set(range(0, 600, 5))
    for i in toxic:
        words[i][7:7] = ["vilename", "vilename"]
    texts = [" ".join(w) for w in words]
    texts[11], texts[12] = texts[11], texts[11].upper()  # equal but for case: the larger id stays
    near = texts[21].split()
    near[60] = "changed"
    texts[22] = " ".join(near)  # the smaller id stays
    texts[31] = None
    rows = [(i, t, lang, "made up", len(t or "")) for i, (t, lang) in enumerate(zip(texts, langs))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    left = {r.doc_id for r in packed}
    assert left == set(range(600)) - toxic - {11, 22}
    ends = Counter()
    for r in packed:
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096
    assert all(r.offset + r.length <= ends[r.sequence_id] for r in packed)
    copies = Counter(r.doc_id for r in packed if r.piece == 0)
    rare = [copies[i] for i in left if langs[i] != "en"]
    assert sum(rare) > len(rare)  # languages below their share are repeated
