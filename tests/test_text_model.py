"""Hashed n-gram features, training and scoring against NumPy brute force."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lurelens.operators.textmodel import add_feature_ids, feature_lists, mean_weight_sigmoid, text_model_score, text_scores, train_weights
from lurelens.plans.training import fit_text_model
from tests.test_text_functions import py_fold, py_normalize

TEXTS = ["", "hi", "Click the link for crypto signals and passive income now",
         "the city council approved the new bus schedule " * 20, "ab cd ef", "ünïcödé wörds ılık"]


def py_ids(text, stop, dim=131072):
    norm = py_normalize(py_fold(text))
    toks = [t for t in re.findall(r"[A-Za-z0-9_']+", norm) if len(t) >= 2 and t not in stop]
    feats = [f"w:{t}" for t in toks[:120]]
    feats += [f"wb:{a}_{b}" for a, b in zip(toks[:119], toks[1:120])]
    src = " ".join(toks)[:600]
    for n in (3, 4, 5):
        feats += [f"c{n}:{src[i:i + n]}" for i in range(0, len(src) - n + 1)]
    return sorted({zlib.crc32(f.encode("utf-8")) % dim for f in feats})


def test_feature_ids_match_python(spark, vocab):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, t string")
    from lurelens.functions.text import normalize_folded
    from lurelens.functions.unicode_fold import fold_text
    df = df.withColumn("n", normalize_folded(fold_text(F.col("t"))))
    got = {r.id: (r.feature_ids, r.feature_count) for r in add_feature_ids(df, "n", vocab).collect()}
    for i, t in enumerate(TEXTS):
        exp = py_ids(t, vocab.stop_terms)
        assert got[i][0] == exp
        assert got[i][1] == len(exp)


def test_train_weights_match_numpy(spark):
    docs = [(1, [1, 2, 3]), (1, [2, 3]), (1, [3]), (0, [3, 4]), (0, [4]), (0, [5, 1])]
    df = spark.createDataFrame(docs, "label int, feature_ids array<long>")
    m = 3
    got = {r.feature_id: r.weight for r in train_weights(df, m).collect()}
    for fid in range(1, 6):
        pos = sum(1 for lab, ids in docs if lab == 1 and fid in ids)
        neg = sum(1 for lab, ids in docs if lab == 0 and fid in ids)
        exp = np.clip(np.log((pos + 0.5) / (m + 1)) - np.log((neg + 0.5) / (m + 1)), -5, 5)
        assert abs(got[fid] - exp) < 1e-12


def test_mean_weight_sigmoid():
    w = np.zeros(8)
    w[1], w[2] = 2.0, -1.0
    arr = pa.array([[1, 2], [], None, [5], [1]], type=pa.list_(pa.int64()))
    out = mean_weight_sigmoid(arr, w, 1.0).to_pylist()
    assert abs(out[0] - 1 / (1 + np.exp(-0.5))) < 1e-12
    assert out[1] is None and out[2] is None
    assert out[3] == 0.5
    assert abs(out[4] - 1 / (1 + np.exp(-2.0))) < 1e-12


def test_udf_scoring_matches_batch_function(spark):
    w = np.linspace(-1, 1, 16)
    df = spark.createDataFrame([([1, 3, 5],), ([],), ([15],)], "ids array<long>")
    got = [r[0] for r in df.select(text_model_score(F.col("ids"), w, 2.2)).collect()]
    exp = mean_weight_sigmoid(pa.array([[1, 3, 5], [], [15]]), w, 2.2).to_pylist()
    assert got == exp


def test_texts_are_scored_in_one_pass(spark, vocab):
    # Made-up texts of random words, some longer than the model reads.
    r = random.Random(3)
    texts = [*TEXTS, *[" ".join("".join(r.choices("abcz019'_", k=r.randint(1, 8))) for _ in range(r.randint(0, 200))) for _ in range(60)]]
    normalized = [py_normalize(py_fold(t)) for t in texts]
    assert feature_lists(normalized, frozenset(vocab.stop_terms)).to_pylist() == [py_ids(t, vocab.stop_terms) for t in texts]
    weights = np.linspace(-1, 1, 131072)
    df = spark.createDataFrame(list(enumerate([*normalized, None])), "id int, n string")
    scored = df.select("id", text_scores(F.col("n"), vocab, weights, 2.2).alias("s")).select("id", "s.*")
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "crc32(" not in plan
    wanted = mean_weight_sigmoid(pa.array([*[py_ids(t, vocab.stop_terms) for t in texts], []], pa.list_(pa.int64())), weights, 2.2).to_pylist()
    found = scored.orderBy("id").collect()
    assert [x.score for x in found] == wanted
    assert [x.feature_count for x in found] == [*[len(py_ids(t, vocab.stop_terms)) for t in texts], 0]


def test_trained_weights_are_stored_and_counted(spark, vocab):
    # Made-up posts, enough of each class to train on.
    rows = [(i, i % 2, f"{'prize' if i % 2 else 'garden'} number{i} today") for i in range(120)]
    weights, meta = fit_text_model(spark.createDataFrame(rows, "post_id long, label int, normalized_text string"), vocab)
    assert weights.inputFiles()  # read again without finding the n-grams again
    counts = {label: sum(len(py_ids(t, vocab.stop_terms)) for _, k, t in rows if k == label) for label in (0, 1)}
    assert (meta["negative_doc_features"], meta["positive_doc_features"]) == (counts[0], counts[1])
