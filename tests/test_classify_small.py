"""Training and scoring on a few made-up example lines, and against a plain-Python trainer."""

import hashlib
import math
import re

import pytest
from pyspark.sql import functions as F

from quire.operators import sgd
from quire.plans import classify
from quire.sources.writers import latest_version
from quire.sources.examples import doc_number_modulo, parse_examples, parse_models


def examples(spark, *lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return parse_examples(df, keep=[F.col("line").alias("_line")])


def weights(df):
    return {r["feature"]: r["weight"] for r in df.collect()}


@pytest.mark.parametrize("order,expected", [
    ("forward", {1: 0.001, 2: -0.0000005, 3: -0.002001}),
    ("backward", {1: 0.0010005, 2: 0.0000005, 3: -0.002}),
])
def test_one_shard_follows_the_recurrence(spark, order, expected):
    ex = examples(spark, "d1 spam 1 2", "d2 ham 2 3 3")
    key = F.col("doc_id") if order == "forward" else F.when(F.col("doc_id") == "d1", 2).otherwise(1)
    w = weights(sgd.train_one_pass(ex, [key]))
    assert w.keys() == expected.keys()
    assert all(abs(w[k] - expected[k]) < 1e-12 for k in w)


def test_block_boundaries_do_not_change_the_model(spark, sf):
    lines = spark.read.parquet(f"{sf}/example_lines.parquet")
    ex = parse_examples(lines, keep=[F.trim(F.col("line")).alias("_line")])
    order = [F.col("doc_id"), F.col("_line")]
    one = weights(sgd.train_one_pass(ex, order))
    many = weights(sgd.train_one_pass(ex, order, block_rows=150))
    assert one.keys() == many.keys()
    assert all(abs(one[k] - many[k]) < 1e-15 for k in one)


def _python_model(rows, order):
    w = {}
    for _, label, feats in sorted(rows, key=order):
        s = sum(w.get(f, 0.0) for f in feats)
        p = 1.0 / (1.0 + math.exp(-s))
        y = 1.0 if label == "spam" else 0.0
        for f in feats:
            w[f] = w.get(f, 0.0) + 0.002 * (y - p)
    return w


def _parsed(sf, spark):
    out = []
    for (line,) in spark.read.parquet(f"{sf}/example_lines.parquet").collect():
        t = line.strip(" \t\r\n")
        tok = re.split(r"[ \t\r\n]+", t)
        if len(tok) < 2 or not tok[0] or not all(re.fullmatch(r"[+-]?[0-9]+", x) for x in tok[2:]):
            continue
        out.append(((tok[0], t), tok[1], [int(x) for x in tok[2:]]))
    return out


def test_trainers_match_a_plain_python_pass(spark, sf):
    rows = _parsed(sf, spark)
    exact = _python_model(rows, lambda r: r[0])
    got = weights(classify.train_spam_model(spark, sf))
    assert got.keys() == exact.keys() and all(abs(got[k] - exact[k]) < 1e-14 for k in got)

    shuffled = _python_model(rows, lambda r: (hashlib.md5(f"7:{r[0][0]}".encode()).hexdigest(), r[0]))
    got = weights(classify.train_spam_model_shuffled(spark, sf, seed=7))
    assert all(abs(got[k] - shuffled[k]) < 1e-14 for k in got)

    def shard(r):
        digits = re.sub("[^0-9]", "", r[0][0])
        return int(digits) % 8 if digits else 0

    parts = {}
    for r in rows:
        parts.setdefault(shard(r), []).append(r)
    models = [_python_model(v, lambda r: r[0]) for v in parts.values()]
    avg = {}
    for m in models:
        for k, v in m.items():
            avg[k] = avg.get(k, 0.0) + v / len(models)
    got = weights(classify.train_spam_model_sharded(spark, sf))
    assert got.keys() == avg.keys() and all(abs(got[k] - avg[k]) < 1e-14 for k in got)


def test_parsing_rules(spark):
    # made-up lines: odd white space, a bad feature, too few tokens
    raw = spark.createDataFrame([(" m-1\tspam  3 3\t4 ",), ("m-2 ham x1",), ("m-3",), ("",), ("m-4 Spam",)], "line string")
    got = sorted((r["doc_id"], r["label"], tuple(r["features"])) for r in parse_examples(raw).collect())
    assert got == [("m-1", "spam", (3, 3, 4)), ("m-4", "Spam", ())]
    mod = spark.createDataFrame([(0, " (12,-2.3329E-8) "), (0, "(13,0.0028)"), (1, "(x,1)"), (1, "(5,1,2)")],
                                "model_id int, line string")
    assert sorted(tuple(r) for r in parse_models(mod).collect()) == [(0, 12, -2.3329e-8), (0, 13, 0.0028)]
    long = "9" * 25 + "-" + "1234567" * 5
    nums = spark.createDataFrame([("msg-012-000000034",), ("none",), (long,), (None,)], "doc_id string")
    for m in (5, 8, 999_999_937):
        expected = [12000000034 % m, 0, int(long.replace("-", "")) % m, 0]
        assert [r[0] for r in nums.select(doc_number_modulo(m)).collect()] == expected


def test_exported_model_reads_back(spark, sf, workdir):
    out = f"{workdir}/model"
    model = weights(classify.export_model_lines(spark, sf, output=out).select(
        F.regexp_extract("line", r"\((\d+),", 1).cast("long").alias("feature"),
        F.regexp_extract("line", r",(.*)\)", 1).cast("double").alias("weight")))
    back = weights(classify.read_model_folder(spark, out))
    assert back == model


def test_ensemble_models_written_one_file_each(spark, sf, workdir):
    out = f"{workdir}/ensemble"
    trained = classify.train_spam_ensemble(spark, sf, output=out)
    back = classify.read_model_folder(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, trained.collect()))
    files = spark.read.text(latest_version(spark, out)).select(F.input_file_name().alias("f")).distinct().count()
    assert files == 3


def test_holdout_quality_bar(spark, sf):
    row = classify.spam_holdout_evaluation(spark, sf).first()
    assert row["n"] > 0 and 0.5 <= row["auc"] <= 1.0 and 0.0 <= row["accuracy"] <= 1.0


def test_training_resumes_from_written_rounds(spark, sf, workdir):
    lines = spark.read.parquet(f"{sf}/example_lines.parquet")
    ex = parse_examples(lines, keep=[F.trim(F.col("line")).alias("_line")])
    order = [F.col("doc_id"), F.col("_line")]
    state = f"{workdir}/sgd"
    first = weights(sgd.train_one_pass(ex, order, block_rows=400, state_dir=state))
    again = weights(sgd.train_one_pass(ex, order, block_rows=400, state_dir=state))
    assert first == again


def test_blocks_stay_small_with_many_copies_and_long_lines(spark, workdir, monkeypatch):
    monkeypatch.setattr(sgd, "BLOCK_VALUES", 200, raising=False)
    rows = [("same", "spam", [1, 2, 2])] * 300 + [(f"x{i}", "ham", list(range(i % 7))) for i in range(100)]
    ex = spark.createDataFrame(rows, "doc_id string, label string, features array<bigint>")
    whole = weights(sgd.train_one_pass(ex.where("doc_id = 'same'"), [F.col("doc_id")], state_dir=workdir))
    blocks = spark.read.parquet(f"{workdir}/blocks/*").groupBy("_block").agg(F.sum(F.size("features")).alias("n"))
    assert blocks.agg(F.max("n")).first()[0] <= 2 * 200 + 6
    w = {1: 0.0, 2: 0.0}
    for _ in range(300):
        step = 0.002 * (1 - 1 / (1 + math.exp(-(w[1] + 2 * w[2]))))
        w = {1: w[1] + step, 2: w[2] + 2 * step}
    assert whole == pytest.approx(w)


def test_models_of_one_pass_equal_models_trained_alone(spark):
    rows = [(i, "spam" if i % 3 else "ham", [i % 5, i % 11, i % 5], i % 2) for i in range(60)]
    ex = spark.createDataFrame(rows, "doc_id long, label string, features array<bigint>, fold int")
    models = [(0.002, 0), (0.002, 1), (0.5, 0)]
    together = sgd.train_models(ex, [F.col("doc_id")], models, fold=F.col("fold")).collect()
    for m, (rate, left_out) in enumerate(models):
        alone = weights(sgd.train_one_pass(ex.where(F.col("fold") != left_out), [F.col("doc_id")], rate=rate))
        assert {r["feature"]: r[f"w{m}"] for r in together if r["feature"] in alone} == alone
