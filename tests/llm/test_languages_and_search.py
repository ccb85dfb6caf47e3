"""Language identification, ranked search and spelling variants, against plain versions."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from lurelens.llm.language_id import LanguageModel, document_counts, fit_temperature, is_held_out, letter_ngrams, predict_language, train_language_model
from lurelens.llm.ranked_search import Shard, count_terms, ranked_search
from lurelens.llm.spelling_variants import count_words, find_words, group_variants


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = predict_language(docs.where(is_held_out(docs["doc_id"])), train_language_model(docs, max_docs=150)).toPandas()
    assert len(found) > 100 and (found["lang"] == found["lang_pred"]).mean() > 0.97
    assert found["score"].between(0.25, 1).all()


def test_language_of_odd_rows(spark):
    rows = [(1, "la casa de la niña", "es"), (3, "the house of the girl", "en"), (3, "the house of the girl", "en"), (4, None, "en"), (5, "12 !", "es"), (6, "İI ß 中" * 3000, None), (7, "", "en")]
    docs = spark.createDataFrame([(i, t, lang, 0.5) for i, t, lang in rows], "doc_id long, text string, lang string, score double")
    model = train_language_model(docs)
    found = sorted(map(tuple, predict_language(docs, model).select("doc_id", "lang_pred").collect()))
    assert found[:3] == [(1, "es"), (3, "en"), (3, "en")] and found[3:5] == [(4, "und"), (5, "und")] and found[5][1] in ("es", "en") and found[6] == (7, "und")
    nothing = train_language_model(docs.limit(0))
    assert {(r.lang_pred, r.score) for r in predict_language(docs, nothing).collect()} == {("und", 0.0)}
    assert predict_language(docs.limit(0), model).count() == 0


def test_texts_do_not_depend_on_their_neighbours():
    r = np.random.default_rng(0)
    texts = ["", "a", "Das Haus", "x" * 50, "été là", " "]
    weights = r.normal(size=(1 << 16, 3)).astype(np.float32)
    model = LanguageModel(["a", "b", "c"], weights)
    together = model.predict(texts)[1]
    assert together == pytest.approx([model.predict([t])[1][0] for t in texts])
    held, share = document_counts("Das Haus")
    logit = (share[:, None] / 100 * weights[held]).sum(0)
    assert together[2] == pytest.approx(np.exp(logit).max() / np.exp(logit).sum())
    assert letter_ngrams(texts)[2].tolist() == [0, 1, 7, 50, 5, 0]


def test_temperature_makes_scores_honest():
    r = np.random.default_rng(1)
    logit = r.normal(size=(20000, 3)) * 2
    p = np.exp(logit) / np.exp(logit).sum(1, keepdims=True)
    label = (p.cumsum(1) > r.random((20000, 1))).argmax(1)
    assert fit_temperature(logit * 4, label) == pytest.approx(4, rel=0.1)


def plain_search(docs, queries, k):
    """Scores every document for every query."""
    counts = [(i, Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in queries:
        wanted, scored = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower()), []
        for i, c in counts:
            long = 75 + 25 * c.total() * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * long)) for t in wanted if t in c)
            if score:
                scored.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def test_ranked_search_finds_what_scoring_every_document_finds(spark):
    r = random.Random(5)
    words = ["the", "The", "of", "é", "naïve", "x1", "7", *(f"w{i}" for i in range(40))]
    docs = [(i, r.choice([" ", ", ", "-"]).join(r.choices(words, [40, 9, 20] + [1] * (len(words) - 3), k=r.choice([0, 1, 3, 10, 200])))) for i in range(400)]
    docs += [(1000 + i, "w1 w2 same text") for i in range(30)] + [(2000, None), (2001, ""), (2002, "w3 " * 100_000)]
    queries = [(q, " ".join(r.choices(words, k=r.randint(1, 12)))) for q in range(12)] + [(50, None), (51, ""), (52, "unheard"), (53, "w1 w2 same same")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(5)
    asked = spark.createDataFrame(queries + queries[:1], "item_id int, text string")
    assert sorted(map(tuple, ranked_search(table, asked, 7).collect())) == plain_search(docs, queries, 7)
    assert ranked_search(table.limit(0), asked).count() == ranked_search(table, asked.limit(0)).count() == 0


def test_range_maxima():
    r = np.random.default_rng(2)
    scores = r.integers(0, 9, (5, 37)) * (r.random((5, 37)) < 0.5)
    term, owner = np.nonzero(scores)
    shard = Shard.build(np.arange(37), owner, term, scores[term, owner])
    terms, repeats = np.array([0, 2, 4]), np.array([1, 3, 1])
    for a in range(37):
        for b in range(a + 1, 38):
            bound, split = shard.bounds(terms, repeats, np.array([a]), np.array([b]))
            assert bound[0] == (scores[terms, a:b].max(1) * repeats).sum() and (bound[0] == 0 or a <= split[0] < b)


def test_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr("lurelens.llm.ranked_search.SLICE", 5)
    assert count_terms("Ab ab, ab abcdefghij-ab  ") == {b"ab": 4, b"abcdefghij": 1}


def plain_variants(n, ratio):
    """Compares every two words."""
    def near(a, b):
        if len(a) < len(b):
            a, b = b, a
        return a != b and (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1 or len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a))))

    others = {w: [o for o in n if near(w, o)] for w in n}
    best = {w: min(o, key=lambda x: (-n[x], x)) for w, o in others.items() if o}
    form = {w: b for w, b in best.items() if n[b] >= ratio * n[w]}
    rows = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n[w], len(others[w]), n[form[w]] if w in form else None))
    return sorted(rows)


def test_variants_are_those_of_comparing_every_two_words(spark):
    r = random.Random(9)
    words = {"".join(r.choices("abé😀", k=r.randint(1, 6))): r.choice([1, 2, 3, 20, 25, 200, 2000]) for _ in range(500)} | {"": 4, "a" * 3000: 50, "a" * 2999: 2, "a" * 1500 + "b" + "a" * 1499: 1}
    table = spark.createDataFrame([*words.items(), (None, 3)], "word string, n int")
    found = sorted(map(tuple, group_variants(table, 10).collect()))
    assert found == plain_variants(words, 10)
    assert any(form and root != form for _, form, root, *_ in found)
    assert group_variants(table.limit(0)).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Reading readinG, ÉTUDIANT étudiants2 reading"), (2, None), (3, "x" * 6 + " " + "y" * 50_000), (3, "y" * 50_000)], "doc_id long, text string")
    assert sorted(map(tuple, count_words(find_words(docs)).collect())) == [("reading", 3), ("y" * 50_000, 2)]
