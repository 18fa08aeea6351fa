"""Repeated passages against a plain search over all windows."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quire.llm import repeats


def plain(texts, window):
    """Words kept of each text, by counting every window."""
    words = [[w for w in re.split(r"[\x20\x09-\x0D]+", t or "") if w] for t in texts]
    starts = lambda ws: range(len(ws) - window + 1)
    seen = Counter(tuple(ws[i : i + window]) for ws in words for i in starts(ws))
    out = []
    for ws in words:
        gone = {i + k for i in starts(ws) if seen[tuple(ws[i : i + window])] > 1 for k in range(window)}
        out.append((len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone)))
    return out


def made_up_texts(seed):
    """Texts with shared passages, runs of one word, periodic stretches and copies."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(r.choice([1, 2, 5, 80]))] + ["é🙂", "x" * 70]
    line = lambda n: " ".join(r.choice(words) for _ in range(n))
    shared = [line(n) for n in (5, 12, 13, 40)] + ["same " * 30, "a b c " * 12]
    texts = ["\n".join(r.choice([r.choice(shared), line(r.randrange(60))]) for _ in range(r.randrange(6))) for _ in range(25)]
    return [None, "", " \t\x0b", *texts, texts[0], texts[1]]


@pytest.mark.parametrize("seed", range(4))
def test_against_all_windows(spark, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for part_bytes in (1 << 20, 500):
        got = repeats.remove_repeats(docs, "id", window=12, part_bytes=part_bytes).orderBy("id").collect()
        assert [(r["n_words"], r["n_removed"], r["kept"]) for r in got] == plain(texts, 12)


def test_equal_windows_have_equal_representatives():
    for seed in range(20):
        texts = [t for t in made_up_texts(seed) if t]
        for window in (1, 12, 35, 60):
            found = repeats.Windows([t.encode() for t in texts], window)
            prints, of = found.representatives()
            words = [w for t in texts for w in t.split()]
            seen = {}
            for start, k in zip(found.starts.tolist(), of.tolist()):
                own = prints[k] if k >= 0 else None
                assert seen.setdefault(tuple(words[start : start + window]), own) == own


def test_whole_corpus(spark, sf):
    rows = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()
    expected = {r["doc_id"]: (n, gone, hashlib.sha256(rest.encode()).hexdigest())
                for r, (n, gone, rest) in zip(rows, plain([r["text"] for r in rows], repeats.WINDOW))}
    got = repeats.documents_without_repeats(spark, sf).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == expected
    assert sum(r["n_removed"] for r in got) > 0


def test_odd_rows(spark, tables, empty_tables):
    got = {r["key"]: r for r in repeats.remove_repeats(
        spark.read.parquet(f"{tables}/documents.parquet").withColumn("key", F.monotonically_increasing_id()), "key").collect()}
    assert len(got) == 12 and sum(r["n_removed"] == r["n_words"] > 0 for r in got.values()) == 4
    assert repeats.documents_without_repeats(spark, empty_tables).collect() == []
