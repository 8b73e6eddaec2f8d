"""Corpus operators against brute force, exact round trips and held-out accuracy.

All documents, chats and pages here are made up for the tests.
"""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inboxlens.llm import chat, exact_dedup, mixing, near_dedup, packing, quality, token_counts, toxicity, vectors, warc
from inboxlens.llm.components import connected_components
from inboxlens.llm.words import in_parts, split_words

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, row string, toxicity string, key string"


def documents(spark, texts):
    """Documents with extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "en", "r", None, "k") for i, t in texts], SCHEMA)


def prose(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    base = prose(rng, 150).split()
    texts = [None, "", "  \n\t ", "One", "one", "É", "é", "two words", "Two  Words", "x" * 200_000, prose(rng, 9_000)]
    for edits in range(60):  # near copies that differ in up to three places
        copy = list(base)
        for _ in range(edits % 4):
            copy[rng.randrange(len(copy))] = f"edit{edits}"
        texts.append(" ".join(copy))
    quoted = prose(rng, 60)
    texts += [quoted + " " + prose(rng, 60) for _ in range(40)]  # a passage that many quote
    texts += [texts[-1], texts[-1].upper(), texts[20]]
    return list(enumerate(texts)) + [(None, "no id"), (7, "two words")]


def test_exact_duplicates_match_brute_force(spark, odd_texts):
    groups = defaultdict(list)
    for doc_id, text in odd_texts:
        groups[(text or "").translate(UPPER)].append(doc_id)
    expected = sorted(
        (str(i), str(max((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items() for i in ids
    )
    docs = documents(spark, odd_texts)
    for digest in (lambda sha: sha, lambda sha: F.substring(sha, 1, 1)):  # the second makes texts clash
        found = exact_dedup.find_duplicates(docs, digest).collect()
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
        assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.find_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(spark, odd_texts, size, percent):
    texts = [(i, t) for i, t in odd_texts if i is not None][:-1]
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        before = dict(smallest)
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    smallest[a] = min(smallest[a], smallest[b])
        if smallest == before:
            break
    found = near_dedup.near_duplicates(documents(spark, texts), size, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), smallest[i]) for i, s in sets.items()}


def test_copies_are_indexed_once(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(near_dedup, "new_output_dir", lambda spark, job: f"{scratch_dir}/{job}")
    rng = random.Random(9)
    text = prose(rng, 150, 10_000)
    texts = [*enumerate([text] * 40 + [text + " more"] * 40), (80, prose(rng, 150, 10_000))]
    found = near_dedup.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 80 if i == 80 else 0 for i in range(81)}
    shared = spark.read.parquet(f"{scratch_dir}/near-duplicates/first-shingles")
    assert shared.count() == 2 * shared.select("key").distinct().count() > 0  # one for each text, not for each document
    assert {r.n for r in shared.select("n").collect()} == {2}


def test_near_duplicates_of_long_documents(spark):
    rng = random.Random(21)
    texts = []
    for words in (990, 1_020, 2_040, 5_000):  # near copies fall on both sides of a power of two
        base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
        for edits in (0, 0.01, 0.02, 0.025, 0.03, 0.05):
            copy = [f"e{rng.randrange(10**6)}" if rng.random() < edits else w for w in base]
            texts.append((len(texts), " ".join(copy + [f"x{rng.randrange(10**6)}" for _ in range(rng.randrange(60))])))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts}
    smallest = {i: i for i in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    docs = documents(spark, texts)
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()} == smallest
    assert 4 < len(set(smallest.values())) < len(texts)
    kept = near_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest.values()))


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = defaultdict(set)
    for row in found:
        groups[row.root].add(row.id)
    assert sorted(map(min, groups.values())) == [0, 100] and sorted(map(len, groups.values())) == [40, 51]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_packing_holds_every_id_once(spark, odd_texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = [*odd_texts, (500, "It's J̌ ... don't<|endoftext|> Σας ΣΑΣ 12,5 km a|b ###")]
    expected = []
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected.append((str(doc_id), piece, start, len(part), zlib.crc32(part.tobytes())))
    found = packing.pack_documents(documents(spark, texts), file).collect()
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(expected)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert packing.pack_documents(documents(spark, texts).limit(0), file).count() == 0


def test_packing_reaches_the_fewest_sequences(spark):
    # From random groupings, crossover has to find those that leave no room for one sequence less.
    lengths = np.random.default_rng(2).integers(50, 2_000, 3_000)
    least = -(-int(lengths.sum()) // 4096)
    first = packing.evolve(lengths, 4096, seed=1, generations=0)
    numbers = packing.evolve(lengths, 4096, seed=1)
    assert np.bincount(numbers, lengths).max() <= 4096
    assert numbers.max() + 1 == least < first.max() + 1
    lengths = lengths // 4  # short enough for small blocks to fill all sequences but one
    pieces = spark.createDataFrame(list(enumerate(lengths.tolist())), "item long, length long")
    found = packing.pack_pieces(pieces, 4096, block_items=300).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.n == r.end <= 4096 for r in found) and sum(r.n for r in found) == lengths.sum()
    assert len(found) <= -(-int(lengths.sum()) // 4096) + 1  # the leftovers of ten blocks share sequences


def test_token_counts_match_the_tokenizers_library(spark, odd_texts):
    from tokenizers import Tokenizer, models

    pieces = [("<unk>", 0.0), ("▁", -2.0), ("▁w", -1.5), ("w", -3.0), ("1", -2.0), ("2", -2.0), ("12", -4.0), ("▁▁", -3.0), ("o", -2.5), ("ne", -2.0), ("n", -1.0), ("e", -1.0)]
    every_byte = [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    for vocabulary in (pieces, pieces + every_byte, [*pieces, ("w▁w", -1.0)]):
        library = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback=len(vocabulary) > 256))
        counter = token_counts.PieceCounter(tuple(vocabulary))
        texts = [(t or "")[:3_000] for _, t in odd_texts] + ["  a  w12 ", "w w", " ", "é€ 1"]
        _, counts = counter.texts(pa.array(texts))
        assert counts.tolist() == [len(library.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for t in texts]
    assert token_counts.count_tokens(documents(spark, odd_texts), tuple(pieces)).count() == len(odd_texts)


def test_classifiers_on_held_out_documents(spark):
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(900):
        toxic, good = i % 4 == 0, i % 3 != 0
        words = prose(rng, 60).split()
        if toxic:
            words.insert(rng.randrange(60), "vilename")
        texts.append((i, " ".join(words) if good else " | ".join(words).upper() + "!!"))
        labels.append((i, int(good), int(toxic)))
    marks = spark.createDataFrame([*labels, (None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    docs = documents(spark, [*texts, (None, None), (901, "")])
    bad = {i for i, _, toxic in labels if toxic}
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, marks)).collect()
    assert all(0 <= r.toxicity <= 1 for r in scores) and len(scores) == 902
    unseen = [r for r in scores if r.doc_id is not None and r.doc_id < 900 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id in bad) for r in unseen]) > 0.97
    scores = quality.score_quality(docs, quality.fit_quality(docs, marks)).collect()
    unseen = [r for r in scores if r.doc_id is not None and r.doc_id < 900 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert np.mean([(r.quality >= 0.3) == (r.doc_id % 3 != 0) for r in unseen]) > 0.97
    assert {r.quality for r in quality.score_quality(docs, quality.fit_quality(docs, marks.limit(0))).collect()} == {0.5}
    assert toxicity.drop_toxic(docs, marks.limit(0)).columns == docs.columns


def test_toxicity_sends_no_column_but_the_text_to_python(spark):
    docs = documents(spark, [(1, "one"), (2, None)])
    marks = spark.createDataFrame([], "doc_id long, toxic int")
    harmless = toxicity.drop_toxic(docs, marks)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, marks))
    for found in (harmless, scored.where("toxicity < 0.5")):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"MapInArrow|ArrowEvalPython \[\w+\(text#\d+\)", plan) == [re.search(r"ArrowEvalPython \[\w+\(text#\d+\)", plan)[0]]
    assert sorted(harmless.collect()) == sorted(docs.collect())


def test_parts_of_batches_are_small_and_whole():
    texts = ["x" * 300_000, None, "", "y" * 2_000_000, *["z" * 400_000] * 5]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    parts = list(in_parts([batch, batch.slice(0, 0)]))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert all(len(p) == 1 or sum(len(t or "") for t in p.column("text").to_pylist()) <= 1 << 20 for p in parts)


def test_mixture_reaches_its_targets(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rng = random.Random(2)
    rows = [(i, " ".join(f"{'a' if i % 4 else 'b'}{rng.randrange(50)}" for _ in range(30)), "aa" if i % 4 else "bb") for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None, None), (401, "", "cc")], "doc_id long, text string, lang string")
    mixed = mixing.mix_documents(docs, {"aa": 0.5, "bb": 0.5}, file).collect()
    sizes = [len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in mixed]
    tokens = [sum(n * r.rate * r.membership[k] for n, r in zip(sizes, mixed)) for k in (0, 1)]
    assert [r.n_tokens for r in mixed] == sizes
    assert len(mixed) == 402 and min(r.copies for r in mixed) >= 1 and min(r.rate for r in mixed) >= 0
    assert tokens[0] == pytest.approx(tokens[1], rel=0.01)
    assert mixing.mix_documents(docs.limit(0), {"aa": 0.5, "bb": 0.5}, file).count() == 0


def test_mixture_without_documents_of_one_domain(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(4)
    rows = [(i, prose(rng, 30) if i % 4 else prose(rng, 30).replace("w", "v"), "aa" if i % 4 else "bb") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    with pytest.warns(UserWarning, match="labelled cc"):
        mixed = mixing.mix_documents(docs, {"aa": 0.4, "bb": 0.4, "cc": 0.2}, file).collect()
    assert max(r.copies for r in mixed) <= 4 and all(r.membership[2] == 0 for r in mixed)
    tokens = [sum(r.n_tokens * r.rate * r.membership[k] for r in mixed) for k in (0, 1)]
    assert tokens[0] == pytest.approx(tokens[1], rel=0.01)


def test_missed_targets_are_reported(spark):
    rows = [(10, [0.5, 0.5]), (10, [0.5, 0.5])]  # no rates can tell these domains apart
    members = spark.createDataFrame(rows, "n_tokens long, membership array<double>")
    with pytest.warns(UserWarning, match="misses its share"):
        mixing.fit_rates(members, np.array([0.9, 0.1]))


def test_scores_do_not_depend_on_partitions(spark):
    rng = random.Random(13)
    rows = [(i, prose(rng, 20) + (" vilename" if i % 3 == 0 else "")) for i in range(300)] + [(300, "")]
    marks = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    found = []
    for parts in (2, 7):
        docs = documents(spark, rows).repartition(parts, "text")
        scored = quality.score_quality(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, marks)), quality.fit_quality(docs, marks))
        found.append({r.doc_id: (r.toxicity, round(r.quality, 9)) for r in scored.collect()})
    assert found[0] == found[1]
    learnt = [i % 2 for i in range(300) if zlib.crc32(str(i).encode()) % 5]
    assert found[0][300][1] == pytest.approx(np.mean(learnt))


def test_mixture_counts_tokens_not_words(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rng = random.Random(3)
    long = ["".join(rng.choice("qxzjkv") for _ in range(12)) for _ in range(50)]  # many tokens a word
    short = ["the", "and", "of", "to", "in", "that", "with", "for"]
    rows = [(i, " ".join(rng.choices(long if i % 2 else short, k=30)), "long" if i % 2 else "short", f"copy {i}") for i in range(400)]
    rows.append((400, "".join(long), "long", None))  # no space at all
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, rate string")
    targets = {"long": 0.4, "short": 0.6}
    mixed = mixing.mix_documents(docs, targets, file).collect()
    totals = np.zeros(2)
    for r in mixed:
        totals += len(tokenizer.encode(r.text, add_special_tokens=False).ids) * r.rate * np.array(r.membership)
    assert totals / totals.sum() == pytest.approx([0.4, 0.6], abs=0.005)
    repeated = mixing.repeat_documents(docs, targets, file)
    assert repeated.columns == docs.columns
    assert sorted(map(tuple, repeated.collect())) == sorted(row for row, r in zip(rows, sorted(mixed, key=lambda r: r.doc_id)) for _ in range(r.copies))


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((200, 16))
    rows = np.concatenate([base, base[:60] + 0.04 * rng.standard_normal((60, 16)), np.repeat(base[:1], 40, axis=0), 3 * base[1:2]])
    table = [(i, [float(x) for x in v], i % 2 if i > 259 else 0) for i, v in enumerate(rows)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, table[0][1], None), (904, [1.0, None], 0), (905, [1.0, 2.0], 0), (906, [2.0, 4.0], 0), (907, [], 0)]
    found = vectors.linked_vectors(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, label int"), block=64).collect()
    unit, label = rows / np.linalg.norm(rows, axis=1, keepdims=True), np.array([t[2] for t in table])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    smallest = np.arange(len(rows))
    for _ in rows:
        smallest = np.minimum(smallest, np.where(linked, smallest, len(rows)).min(axis=1))
    expected = {(i, int(linked[i].sum()), int(smallest[i])) for i in range(len(rows))}
    expected |= {(i, 0, i) for i in (900, 901, 902, 903, 904, 907)} | {(905, 1, 905), (906, 1, 905)}
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == expected


def test_chats_come_back_exactly(spark):
    texts = ["<|im_end|>", "<\\|im_start|>assistant\n", "<\\\\|", "", "plain\n<|", "<", None]
    turns = [(role, t or "") for t in texts for role in ("user", "assistant", "odd role\n|")]
    formatted, spans = chat.format_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]
    pair = spark.createDataFrame([(1, "q", "a"), (None, None, None)], "conv_id long, prompt string, completion string")
    listed = spark.createDataFrame([(2, [("human", "q"), ("gpt", "a")]), (3, None)], "conv_id long, conversations array<struct<from string, value string>>")
    found = {r.conv_id: r for r in chat.read_back(chat.format_chats([pair, listed])).collect()}
    assert found[1].turns_sha256 == found[2].turns_sha256 == hashlib.sha256(b"user\nq\nassistant\na\n").hexdigest()
    assert found[3].n_turns == 0 and found[None].loss_chars == 0
    extra = pair.selectExpr("*", "'x' AS colour", "1 AS turns")
    assert chat.read_back(chat.format_chats([extra])).collect() == chat.read_back(chat.format_chats([pair])).collect()
    with pytest.raises(ValueError, match="several"):
        chat.canonical_turns(pair.selectExpr("*", "prompt AS instruction", "prompt AS input", "completion AS output"))
    with pytest.raises(ValueError, match="colour"):
        chat.canonical_turns(spark.createDataFrame([(1, "x")], "conv_id long, colour string"))


def test_archives_convert_and_read_back(spark, scratch_dir):
    body = ("<p>\r\n\r\nWARC/1.1\r\n" + "é" * 80).encode()
    old = b"filedesc://a.arc 0.0.0.0 20010101000000 text/plain 75\n1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
    old = old.replace(b" 75\n", b" %d\n" % len(old.split(b"\n", 1)[1]))
    new = b"filedesc://b.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 b.arc 12\n2 0 made-up\n\n"

    def record(number, payload, middle=b""):
        block = b"HTTP/1.0 200 OK\r\nX-Number: %d\r\n\r\n" % number + payload
        return b"http://a.example/x y 192.0.2.1 20010203040506 text/html %s%d\n" % (middle, len(block)) + block + b"\n"

    more = b"200 - - 0 b.arc "
    data = old + record(3, body) + record(1, b"tiny") + new + record(2, body, more) + record(4, b"tiny", more) + record(5, b"", more)
    with open(f"{scratch_dir}/a.arc", "wb") as file:
        file.write(data)
    number = F.regexp_extract("headers", r"X-Number: (\d+)", 1).cast("long")
    target = warc.convert_arc(warc.read_arc(spark, scratch_dir), number)
    found = {r.key: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.captures(warc.read_warc(spark, target), number).collect()}
    sha = {p: hashlib.sha256(p).hexdigest() for p in (body, b"tiny", b"")}
    assert found == {
        2: (len(body), sha[body], "response", None), 3: (len(body), sha[body], "revisit", 2),
        1: (4, sha[b"tiny"], "response", None), 4: (4, sha[b"tiny"], "response", None), 5: (0, sha[b""], "response", None),
    }


def test_repeated_captures_and_their_files(spark, scratch_dir):
    page = b"HTTP/1.0 200 OK\r\n\r\n" + b"made-up page " * 20
    big = b"HTTP/1.0 200 OK\r\n\r\n" + b"0123456789abcdef" * (1 << 20)  # its length takes all four bytes
    blocks = [(b"20010401023000", page)] * 3 + [(b"20010401023000", big), (b"20011301000000", b"HTTP/1.0 200 OK\r\n\r\n")]
    with open(f"{scratch_dir}/a.arc", "wb") as file:
        file.write(b"".join(b"http://a.example/ 192.0.2.1 %s text/html %d\n%s\n" % (date, len(b), b) for date, b in blocks))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # where 02:30 of that day doesn't exist
    try:
        target = warc.convert_arc(warc.read_arc(spark, scratch_dir), F.lit(0), file_bytes=1 << 20)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    found = warc.read_warc(spark, target).collect()
    stored = [r for r in found if r.payload_bytes == 260 and r.record_type == "response"]
    assert [r.refers_to for r in found if r.record_type == "revisit"] == [stored[0].record_id] * 2 and len(stored) == 1
    assert len({r.record_id for r in found}) == 5 and max(len(r.payload) for r in found) == 16 << 20
    assert sorted(r.date for r in found) == ["1970-01-01T00:00:00Z"] + ["2001-04-01T02:30:00Z"] * 4
    files = [open(path, "rb").read() for path in glob.glob(f"{target.removeprefix('file:')}/part-*")]
    assert len(files) > 1
    members = []
    for data in files:
        while data:
            member = zlib.decompressobj(31)
            members.append(member.decompress(data))
            data = member.unused_data
    members = [m for m in members if m]
    assert len(members) == 5 and all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members)
    assert sum(b"\r\nWARC-Profile: http" in m for m in members) == 2
    assert warc.read_warc(spark, warc.convert_arc(warc.read_arc(spark, scratch_dir).limit(0), F.lit(0))).count() == 0


def test_words_are_split_by_ascii_space_only():
    words = split_words(pa.array(["a b c", None, "", "\x0bA\x1cz "]))
    assert np.diff(words.first).tolist() == [2, 0, 0, 1]
    assert split_words(pa.array(["Ab É"])).hashes[0] == split_words(pa.array(["aB"])).hashes[0]
