"""Operators against brute force, exact round trips and held-out accuracy."""

import random
import re
import time
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm import decontamination, divergence, licenses, packing, resampling, simhash, token_index, tokens, toxicity, warc

PARTS = "aB '\n\t 1²é.$\xa0\x1fßÀ0µ日"


def random_texts(n, length=40, seed=1):
    r = random.Random(seed)
    return ["".join(r.choice(PARTS) for _ in range(r.randrange(length))) for _ in range(n)]


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_index.TOKENIZER])
def test_cached_encoding_equals_the_library(name, sf, spark):
    texts = random_texts(1500) + [r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").select("text").limit(200).collect()]
    path = tokens.tokenizer_path(name)
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in tokens.Encoder(path).encode(texts)] == expected


def test_index_round_trip(spark, sf):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    own, at = Tokenizer.from_file(tokens.tokenizer_path(token_index.TOKENIZER)), 0
    for r in token_index.indexed_documents(spark, sf).orderBy("doc_id").collect():
        ids = np.array([*own.encode(docs.pop(r["doc_id"]), add_special_tokens=False).ids, token_index.END_ID], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert not docs


def test_perfect_hash_is_minimal_and_absent_keys_are_refused():
    keys = np.unique(np.random.default_rng(0).integers(-(2**62), 2**62, 20_000))
    assert sorted(token_index.PerfectHash.over(keys).slots(keys).tolist()) == list(range(len(keys)))
    ids = [np.array([i], "<u4").tobytes() for i in range(100)]
    shard = token_index.Shard(token_index.build_shard(0, 0, keys[:100].tolist(), ids, 2))
    assert shard.find(keys[:100]).tolist() == list(range(100))
    assert (shard.find(keys[100:5000]) == -1).all()


def test_a_key_is_found_by_opening_one_shard(spark, workdir):
    texts = [(None, "no key"), *((k, f"text number {k}") for k in range(0, 120, 2)), (40, "a repeat"), (41, None)]
    path = tokens.tokenizer_path(token_index.TOKENIZER)
    token_index.write_token_shards(spark.createDataFrame(texts, "doc_id long, text string"), f"{workdir}/shards", path, shard_ids=60)
    token_index.shard_key_ranges(spark, f"{workdir}/shards").write.parquet(f"{workdir}/ranges")
    ranges, own = spark.read.parquet(f"{workdir}/ranges"), Tokenizer.from_file(path)
    assert ranges.count() > 3
    for key in (0, 38, 118):
        wanted = own.encode(f"text number {key}", add_special_tokens=False).ids + [token_index.END_ID]
        assert token_index.find_document(spark, ranges, key) == wanted
    assert token_index.find_document(spark, ranges, 41) == [token_index.END_ID]
    assert [token_index.find_document(spark, ranges, key) for key in (-5, 39, 500)] == [None] * 3


def test_packing_is_gapless_and_near_the_bound(spark, sf):
    rows = packing.packed_documents(spark, sf).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (rows.offset == ends - rows.length).all() and ends.max() <= packing.CAPACITY
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // packing.CAPACITY) + 1


def test_large_pieces_are_matched_in_pairs():
    plan = packing.plan_sequences({60: 3, 40: 2, 35: 2, 50: 2, 10: 3}, 100)
    places = [(first + k // each, offset + k % each * length, length)
              for (length, rank, first, each, offset), nxt in zip(plan.tolist(), [*plan.tolist()[1:], None])
              for k in range((nxt[1] if nxt and nxt[0] == length else {60: 3, 40: 2, 35: 2, 50: 2, 10: 3}[length]) - rank)]
    assert len({s for s, _, _ in places}) == 5
    for (s, a, n), (t, b, m) in combinations(places, 2):
        assert s != t or a + n <= b or b + m <= a


def test_fingerprints_and_links_against_all_pairs(spark):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    texts = random_texts(200)
    assert [simhash.fingerprint(t.encode()) % (1 << 64) for t in texts] == [plain(t) for t in texts]
    r = random.Random(5)
    centres = [r.getrandbits(64) for _ in range(30)]
    values = {c ^ sum(1 << b for b in r.sample(range(64), r.randrange(4))) for c in centres for _ in range(40)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in links)

    def groups(pairs):
        parent = {v: v for v in signed}

        def top(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in pairs:
            parent[max(top(a), top(b))] = min(top(a), top(b))
        return {v: top(v) for v in signed}

    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 2]
    assert groups(links) == groups(near)


def test_large_shards_are_cut_without_losing_links(monkeypatch):
    values = [a << 8 | b for a in range(40) for b in (0, 1, 255)]
    whole = simhash.shard_links(values, 2, list(range(16)))
    monkeypatch.setattr(simhash, "_LARGE_SHARD", 10)

    def groups(links):
        parent = {v: v for v in values}
        for _ in values:
            for a, b in links:
                parent[a] = parent[b] = min(parent[a], parent[b])
        return parent

    assert groups(simhash.shard_links(values, 2, list(range(16)))) == groups(whole)


def test_matches_against_every_window():
    r = random.Random(3)
    words = lambda n: [r.choice("abcd") for _ in range(n)]
    items = [(str(i), " ".join(words(n)).encode()) for i, n in enumerate((12, 4, 5, 9, 30, 0))]
    texts = [" ".join(words(r.randrange(200))) for _ in range(40)]
    _, found = decontamination.scan([t.encode() for t in texts], decontamination.Items(items, 6))
    for text, matches in zip(texts, found):
        own, hit, ids = text.split(), set(), set()
        for item, data in items:
            of = data.decode().split()
            n = min(6, len(of))
            for i in range(len(of) - n + 1 if of else 0):
                for at in range(len(own) - n + 1):
                    if own[at : at + n] == of[i : i + n]:
                        hit.update(range(at, at + n))
                        ids.add(item)
        assert decontamination._covered(matches) == len(hit) and {i for _, _, i in matches} == ids


def test_a_benchmark_in_several_blocks_gives_the_same_result(spark, sf):
    docs, items = spark.read.parquet(f"{sf}/documents.parquet"), spark.read.parquet(f"{sf}/benchmark.parquet")
    one, many = (docs.select("doc_id", decontamination.benchmark_matches(docs, items, block_bytes=b).alias("m"))
                 .select("doc_id", "m.n_words", "m.n_hit", "m.items").orderBy("doc_id").collect() for b in (1 << 20, 4000))
    assert one == many


def test_kth_largest_with_ties(spark, workdir):
    values = [float(i % 700) / 7 for i in range(5000)] + [5.0] * 3000
    spark.createDataFrame([(v,) for v in values], "v double").write.parquet(f"{workdir}/v")
    for k in (1, 2, 4000, 7000, 8000):
        assert resampling.kth_largest(spark.read.parquet(f"{workdir}/v"), "v", k) == sorted(values, reverse=True)[k - 1]


def test_long_unlabelled_clean_documents_are_drawn(spark):
    # made-up texts: clean ones share a vocabulary, each with its own favourites; poor ones are noise
    r = random.Random(2)
    words = [f"w{i}" for i in range(2000)]

    def clean(n):
        return " ".join(r.choices(words + r.sample(words, 50) * 4, [1 / (i % 2000 + 10) for i in range(2200)], k=n))

    texts = [clean(100) for _ in range(600)] + [" ".join(f"x{r.random()}" for _ in range(60)) for _ in range(20)]
    texts += [clean(20_000) for _ in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 600)) for i in range(0, 620, 2)], "doc_id long, quality int")
    kept = {row["doc_id"] for row in docs.where(resampling.Resampling(docs, labels).drawn()).collect()}
    assert kept >= set(range(620, 628)) and not kept & set(range(600, 620))


def test_verdicts_agree_with_quality_labels(spark, sf):
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    judged = divergence.document_quality(spark, sf).where("not base_failed").join(labels, "doc_id")
    assert judged.where(F.col("kept") == (F.col("quality") == 1)).count() >= 0.98 * judged.count()
    drawn = resampling.importance_sample(spark, sf).join(labels, "doc_id")
    assert drawn.where(F.col("kept") == (F.col("quality") == 1)).count() >= 0.95 * drawn.count()


def test_toxicity_on_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held = toxicity.document_toxicity(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id").toPandas()
    ranks = held.score.rank()
    toxic = held.toxic == 1
    auc = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / toxic.sum() / (~toxic).sum()
    assert auc > 0.97 and (held.toxic == held.predicted).mean() > 0.97


def test_toxicity_knows_rare_words(spark):
    # made-up syllable words: 300 stand for toxic ones, each in about 1% of the toxic texts
    r = random.Random(1)
    words = ["".join(r.choice("bcdfghklmnprstvz") + r.choice("aeiou") for _ in range(r.randint(3, 4))) for _ in range(1300)]

    def text(toxic):
        return " ".join(r.sample(r.choices(words[300:], k=40) + (r.sample(words[:300], 3) if toxic else []), k=40 + 3 * toxic))

    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(4000)]
    model = toxicity.fit(spark.createDataFrame(rows[:3200], "text string, toxic int"))
    new = spark.createDataFrame(rows[3200:], "text string, toxic int").select("toxic", toxicity.toxicity(model).alias("score")).toPandas()
    assert ((new.score >= toxicity.THRESHOLD) == (new.toxic == 1)).mean() > 0.95


def test_license_rules():
    def labels(text):
        return [(d["label"], d["exact"]) for d in licenses.detect(text.encode())[1]]

    assert len(licenses.rules()) > 200
    assert labels("Licensed under the Apache License, Version 2.0") == [("apache-2", False), ("apache-2", True)]
    assert labels("SPDX-License-Identifier: BSD-3-Clause") == [("bsd-3-clause", False)]
    assert labels("released under the GNU General Public License version 3") == [("gpl-3", False)]
    for text in ("under the terms of the GNU GPL version 3", "GPLv3", "SPDX-License-Identifier: GPL-3.0-or-later",
                 "modify it under the terms of the GNU General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License, or (at your option) any later version"):
        assert labels(text) == [("gpl-3", False)], text
    assert labels("distributed under the GNU Lesser General Public License v2.1") == [("lgpl-2.1", False)]
    assert labels("licensed under the Artistic License") == [("artistic", False)]
    for text in ("the artistic license taken by the director", "we boost license sales", "released under boost pressure"):
        assert labels(text) == [], text
    assert labels("we ate under the mit licensed tree") == []


def test_phrase_places_and_many_detections(spark, sf):
    texts = [r["text"] or "" for r in spark.read.parquet(f"{sf}/documents.parquet").select("text").collect()]
    texts += random_texts(300) + ["cc by nc cc by nc", "Under  the MIT-license é", "x under the mit licensed"]
    found = 0
    for text in texts:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        wanted = sorted(
            (i, len(p.split()), label) for p, label in licenses.PHRASES.items()
            for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
        )
        n, got = licenses.detect(text.encode())
        assert n == len(words) and sorted((d["word"], d["words"], d["label"]) for d in got if d["exact"]) == wanted
        found += len(wanted)
    assert found
    started = time.process_time()
    assert len(licenses.detect(b"some words under the mit license " * 100_000)[1]) >= 100_000
    assert time.process_time() - started < 30


def test_every_license_rule_needs_only_its_own_words():
    r = random.Random(4)

    def example(pattern):
        """A random text that a rule's pattern matches: optional parts and choices are drawn."""
        innermost = re.compile(r"\(\?:([^()]*)\)(\??)|\[(.)(?:-(.)|(.))\](\??)|(\w| )\?")

        def draw(m):
            group, maybe, low, high, other, maybe_one, one = m.groups()
            if (maybe or maybe_one or one) and r.random() < 0.5:
                return ""
            if group is not None:
                return example(r.choice(group.split("|")))
            return one or r.choice((low, high or other))

        while innermost.search(pattern):
            pattern = innermost.sub(draw, pattern, count=1)
        return pattern

    for _, label, _, keyword, pattern in licenses.rules():
        for _ in range(30):
            text = example(pattern.pattern.decode().removeprefix("(?<= )").removesuffix("(?= )"))
            assert keyword in f" {text} ".encode(), (keyword, text)
            assert any(d["word"] == 0 for d in licenses.detect(text.encode())[1]), (label, text)
    for text, label in (("Released under GPL v3", "gpl-3"), ("published under CC0", "cc0"), ("licensed under the Expat license", "mit"),
                        ("shared under Creative Commons Attribution 4.0", "cc-by")):
        assert [d["label"] for d in licenses.detect(text.encode())[1]] == [label]


def test_warc_filters_are_decided_on_headers(spark, tables):
    warc.write_warc(spark.read.parquet(f"{tables}/pages.parquet"), f"{tables}/warc")
    records = warc.read_warc(spark, f"{tables}/warc")
    assert records.count() == 7
    responses = records.where("record_type = 'response' and target_uri is not null")
    assert {bytes(r["payload"]) for r in responses.collect()} == {b"", b"x", b"x\r\n\r\nWARC/1.1\r\n"}
    assert "PushedFilters: [EqualTo" in responses._jdf.queryExecution().toString() or responses.count() == 4
    skipped = warc.read_warc(spark, f"{tables}/warc", payload=False)
    assert skipped.where("payload is not null").count() == 0 and skipped.agg(F.sum("payload_bytes")).first()[0] == 19


def test_remembered_words_are_limited_in_bytes(monkeypatch):
    path = tokens.tokenizer_path(packing.TOKENIZER)
    monkeypatch.setattr(tokens, "CACHED_BYTES", 200_000)
    own = tokens.Encoder(path)
    long = [chr(97 + k) * 1_000_000 for k in range(3)]
    texts = [*long, *(" ".join(f"w{random.Random(k).random()}" for _ in range(50)) for k in range(60)), "a b c"]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    monkeypatch.setattr(tokens, "_CHUNK", 10_000)
    assert [np.frombuffer(b, "<u4").tolist() for b in own.encode(texts)] == expected
    assert sum(len(w) + len(i) + 200 for w, i in own.known.items()) <= own.held_bytes <= 200_000


def test_words_that_come_back_are_encoded_once():
    own = tokens.Encoder(tokens.tokenizer_path(token_index.TOKENIZER))
    encoded, tokenize = [], own.known.tokenize
    own.known.tokenize = lambda word: encoded.append(word) or tokenize(word)
    text = " ".join(f"{chr(97 + k % 26)}{'é' * (k % 3)}" + "".join(chr(97 + int(d)) for d in str(k)) for k in range(140_000))
    first, again = own.encode([text, text])
    assert first == again and len(encoded) == len(set(encoded)) == 140_000


def test_words_of_a_long_text_are_not_listed():
    path = tokens.tokenizer_path(token_index.TOKENIZER)
    own, text = tokens.Encoder(path), "so it is " * 200_000
    tracemalloc.start()
    (ids,) = own.encode([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    # a word takes its ids and a place in the row of words, not a string of its own
    assert peak < 25 * 600_000


def test_clean_texts_in_languages_without_a_reference_are_kept(spark, sf):
    # made-up sentences; the corpus has neither language
    italian = ("La casa di mia nonna è in una piccola via del centro e non è lontana dalla stazione. Per arrivare si "
               "prende il treno che parte la mattina, con i libri e il pane in una borsa, ma più tardi il treno è pieno. ")
    russian = "В этом году зима была долгой и холодной, но дети всё равно играли во дворе и катались на санках до вечера. "
    junk = "&&& $$$ ### buy%% ||| 000 111 *** x9x <<>> "

    def shuffled(text):
        return " ".join(random.Random(1).choices(text.split(), k=300))

    rows = list(enumerate((shuffled(text), lang) for text, lang in ((italian, None), (italian, "it"), (russian, None), (russian, "ru"))))
    rows = [(k, text, lang) for k, (text, lang) in rows] + [(4, " ".join(f"{w}{i}" for i, w in enumerate(junk.split() * 9)), None)]
    references = divergence.language_references(spark.read.parquet(f"{sf}/documents.parquet"))
    judged = spark.createDataFrame(rows, "doc_id long, text string, lang string").select(
        "doc_id", divergence.quality_rules(references).alias("q")).orderBy("doc_id").collect()
    assert [r["q"]["kept"] for r in judged] == [True] * 4 + [False], judged
