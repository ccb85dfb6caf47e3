"""Texts are worked through once, and only the columns that a job needs are stored and joined."""

from lurelens.operators.content import featurize
from lurelens.operators.textmodel import add_feature_ids, train_weights
from lurelens.operators.tuning import matched_phrases
from lurelens.plans.corpus import SCORING_COLUMNS, Corpus, text_partitions
from lurelens.plans.inference_jobs import score_table_rows_job
from lurelens.plans.training import build_context
from lurelens.sources.stores import load_context
from lurelens.sources.tables import materialize, new_work_dir


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_training_builds_each_feature_list_once(spark, vocab):
    posts = spark.createDataFrame([(1, "buy this coin today"), (0, "the park is green"), (0, "")], "label int, n string").repartition(2)
    weights = train_weights(add_feature_ids(posts, "n", vocab), 1)
    assert optimized(weights).count("crc32(") == 1
    assert weights.where("pos_docs > 0 and neg_docs = 0").count() > 0 and weights.where("feature_id is null").count() == 0


def test_phrases_are_matched_once(spark, vocab):
    posts = spark.createDataFrame([(1, "Act now: passive income"), (2, "nothing here"), (3, None)], "post_id long, original_text string").repartition(2)
    found = matched_phrases(posts, vocab)
    assert optimized(found).count("zip_with(") == 1
    phrases = [p for g in vocab.groups for p in g.phrases]
    assert sorted((r.post_id, phrases[r.place]) for r in found.collect()) == [(1, "act now"), (1, "passive income")]


def test_jobs_store_only_what_they_read(spark, small_dir):
    stored = Corpus(spark, small_dir, signals=False, extra=("original_text",)).features_stored
    assert stored.columns == [*SCORING_COLUMNS, "original_text", "example_text"]


def test_only_texts_with_lures_are_stored_to_search_them(spark, vocab):
    # Made-up posts, half of them without any lure.
    posts = spark.createDataFrame([(i, "act now" if i % 2 else "a quiet day") for i in range(6)], "post_id long, original_text string")
    corpus = Corpus(spark, "unused", posts=posts, texts=False, extra=("lure_text",))
    corpus.__dict__["vocab"] = vocab
    assert {(r.post_id % 2, r.lure_text) for r in corpus.features_stored.collect()} == {(0, None), (1, "act now")}


def test_a_saved_context_needs_no_signals(spark, small_dir, monkeypatch):
    stored = []
    monkeypatch.setattr("lurelens.plans.corpus.materialize", lambda df, name="stage": stored.append((name, df.columns)) or materialize(df, name))
    path = new_work_dir(spark, "context")
    build_context(spark, small_dir, path)
    assert "main_emotion" not in dict(stored)["features"] and "word_count" not in dict(stored)["features"]
    context = load_context(spark, path)
    assert context.clusters.where("cluster_example_text <> ''").count() > 0
    assert context.authors.where("author_url_nunique_full > author_url_nunique").count() > 0


def test_upload_rows_are_scored_by_all_cores(spark, small_dir):
    scored = score_table_rows_job(spark, small_dir)
    assert scored.rdd.getNumPartitions() == text_partitions(spark)


def test_tokens_and_lures_are_counted_in_one_pass(spark, vocab):
    # A post made up for the test.
    posts = spark.createDataFrame([(1, "Act  now, ACT NOW! reactnow", "coin")], "post_id long, original_text string, english_keywords string")
    found = featurize(posts, vocab, sentiment_col=None).select("text_signature", "keyword_signature", "repetition_ratio", "urgency_bait_count")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "zip_with(" not in plan
    assert tuple(found.first()) == ("act|now|reactnow", "coin", 1 - 3 / 5, 1)
