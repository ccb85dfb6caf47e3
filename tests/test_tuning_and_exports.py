"""Lexicon tuning, the holdout check of the text model, and CSV exports."""

import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from lurelens.operators import tuning as T
from lurelens.plans.corpus import Corpus, cached_vocabulary
from lurelens.plans.training import check_holdout

# Made-up posts that hold phrases of the small test lexicon, some of them together.
TEXTS = [
    "Passive income for all: verify your wallet, act now!", "giveaway, link in bio, join and share", "wake up and copy and spread this, urgent",
    "you won! pay the shipping fee", "presale of the next big coin, act now", "the support team says you will lose it, act now", "giveaway today",
    "urgent: passive income and crypto signals", "A quiet day at the lake with friends and family", "", "everyone is joining", "account will be closed",
]
COLUMNS = ("post_id long, original_text string, english_keywords string, sentiment double, main_emotion string, primary_theme string, language string, url string, "
           "author_hash string, date string")


def corpus_of(spark, vocab):
    rows = [(i, t, "", 0.1, None, "t", "en", "a.example", f"u{i % 4}", f"2024-11-2{i % 5}T10:00:00Z") for i, t in enumerate(TEXTS * 2)]
    corpus = Corpus(spark, "unused", posts=spark.createDataFrame(rows, COLUMNS))
    corpus.__dict__["vocab"] = vocab
    return corpus


def test_lexicon_impact_equals_scoring_with_a_shorter_lexicon(spark, vocab):
    corpus = corpus_of(spark, vocab)
    lexicon = spark.createDataFrame([(10 * i + k, g.name, p) for i, g in enumerate(vocab.groups) for k, p in enumerate(g.phrases)], "pattern_id long, group_name string, phrase string")
    scored = corpus.scored
    found = {r.phrase: r for r in T.lexicon_impact(T.score_without_phrase(T.matched_phrases(corpus.prepared, vocab), scored, vocab), lexicon, vocab).collect()}
    assert len(found) == lexicon.count()
    before = {r.post_id: r for r in scored.collect()}
    for phrase in ("act now", "verify your wallet", "giveaway", "passive income", "pasif gelir"):
        shorter = dataclasses.replace(vocab, groups=tuple(dataclasses.replace(g, phrases=tuple(p for p in g.phrases if p != phrase)) for g in vocab.groups))
        after = {r.post_id: r for r in corpus_of(spark, shorter).scored.select("post_id", "risk_score", "risk_band").collect()}
        hit = [i for i, r in before.items() if phrase in r.original_text.lower()]
        high, suspicious = [i for i in hit if before[i].risk_band == "High"], [i for i in hit if before[i].risk_band != "Low"]
        drop = sum(before[i].risk_score - after[i].risk_score for i in hit) / max(len(hit), 1)
        wanted = (len(hit), len(high), len(suspicious), sum(after[i].risk_band != "High" for i in high), sum(after[i].risk_band == "Low" for i in suspicious), pytest.approx(drop, abs=1e-12))
        assert tuple(found[phrase])[3:] == wanted, phrase
    assert found["act now"].matching_posts == 6 and found["pasif gelir"].matching_posts == 0
    assert any(r.mean_score_drop > 0 for r in found.values())


def test_lure_floors(spark, vocab):
    corpus = corpus_of(spark, vocab)
    found = {r.post_id: r.floor for r in corpus.features.select("post_id", T.lure_floor(vocab).alias("floor")).collect()}
    # By post: wallet; engagement with calls to action; mobilisation with urgency; one prize phrase twice; fomo; loss with urgency; one weak lure; two groups; none.
    assert [found[i] for i in range(12)] == [0.72, 0.72, 0.66, 0.72, 0.50, 0.72, 0.0, 0.50, 0.0, 0.0, 0.50, 0.72]


def test_held_out_narratives_are_never_trained_on(spark, small_dir):
    vocab = cached_vocabulary(spark, small_dir)
    rows = [(i, f"kw:n{i % 97}|x", i % 2, "win prize money claim now today" if i % 2 else "lake walk with friends on sunday") for i in range(800)]
    labelled = spark.createDataFrame(rows, "post_id long, narrative_signature string, label int, normalized_text string")
    held = labelled.where(F.md5("narrative_signature").rlike("^[012]"))
    found = check_holdout(labelled, vocab).orderBy("threshold").collect()
    positives = held.where("label = 1").count()
    assert [(r.threshold, r.positives, r.negatives, r.negatives_reached) for r in found] == [(t, positives, held.count() - positives, 0) for t in (0.7, 0.8, 0.9)]
    assert found[0].positives_reached == positives >= found[1].positives_reached >= found[2].positives_reached
    # A word that only held-out posts hold teaches the model nothing.
    marked = labelled.withColumn("normalized_text", F.when(F.md5("narrative_signature").rlike("^[012]"), F.concat(F.lit("zebra "), F.col("label"))).otherwise(F.col("normalized_text")))
    assert {r.positives_reached for r in check_holdout(marked, vocab).collect()} == {0}
    few = check_holdout(labelled.limit(60), vocab).first()
    assert (few.positives_reached, few.negatives_reached) == (None, None)
