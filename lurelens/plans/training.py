"""Text-model training and the saved scoring context built from a corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.config import NLP_ALPHA, NLP_HASH_DIM
from lurelens.functions.lexicon import Vocabulary
from lurelens.operators import textmodel as M
from lurelens.plans.corpus import Corpus
from lurelens.sources import stores
from lurelens.sources.tables import materialize, stable_work_dir


def train_text_model(corpus: Corpus) -> tuple[DataFrame | None, dict]:
    """Pseudo-label, balance and train; returns (weights or None, metadata)."""
    labelled = materialize(M.pseudo_labels(corpus.scored_view, corpus.vocab).select("post_id", "label"), "labelled")
    return fit_text_model(labelled, corpus.vocab, corpus.features_stored.select("post_id", "normalized_text"))


def fit_text_model(labelled: DataFrame, vocab: Vocabulary, texts: DataFrame | None = None) -> tuple[DataFrame | None, dict]:
    """Balance and train on labelled posts; returns (weights or None, metadata).

    ``texts`` holds their post_id and normalized_text if ``labelled`` has none, so that only texts of the sample move.
    """
    sample, plan = M.balanced_sample(labelled.select("post_id", "label", *(["normalized_text"] if texts is None else [])))
    meta = {
        "model_version": M.MODEL_NAME,
        "hash_dim": NLP_HASH_DIM,
        "positive_candidates": plan.positives,
        "negative_candidates": plan.negatives,
        "train_docs_per_class": plan.per_class,
        "trained": plan.trained,
        "alpha": NLP_ALPHA,
        "scale": 1.0,
    }
    if not plan.trained:
        meta.update({"positive_doc_features": 0, "negative_doc_features": 0})
        return None, meta
    if texts is not None:
        sample = texts.join(F.broadcast(sample), "post_id")  # at most NLP_MAX_DOCS_PER_CLASS posts of each class
    training = M.add_feature_ids(sample, "normalized_text", vocab)
    # Stored, so that the n-grams of the sample are found once.
    weights = materialize(M.train_weights(training, plan.per_class), "text-model-weights")
    positive, negative = weights.agg(F.sum("pos_docs"), F.sum("neg_docs")).first()
    meta.update({"positive_doc_features": positive or 0, "negative_doc_features": negative or 0})
    return weights, meta


def code_version() -> str:
    """Digest of the library's source, so a saved context is rebuilt after any change
    to the scoring code."""
    import hashlib
    import pathlib

    root = pathlib.Path(__file__).resolve().parent.parent
    h = hashlib.sha1()
    for f in sorted(root.rglob("*.py")):
        h.update(str(f.relative_to(root)).encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:16]


def _fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Identifies the inputs of a context: code version, paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    parts = [code_version()]
    for name in ("posts", "lure_lexicon", "term_lists"):
        p = jvm.org.apache.hadoop.fs.Path(os.path.join(data_dir, f"{name}.parquet"))
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        s = fs.getContentSummary(p)
        st = fs.getFileStatus(p)
        parts.append(f"{p.toString()}:{s.getLength()}:{st.getModificationTime()}")
    return "|".join(parts)


def build_context(spark: SparkSession, data_dir: str, path: str) -> None:
    corpus = Corpus(spark, data_dir, signals=False, extra=(*M.LABEL_COLUMNS, "normalized_text", "example_text"), totals=True)
    corpus.store_features()
    stores.save_context(corpus.author_profiles, corpus.coordination, path)
    weights, meta = train_text_model(corpus)
    stores.save_model(spark, weights, meta, path)
    stores.mark_complete(spark, path)


def ensure_context(spark: SparkSession, data_dir: str) -> stores.ScoringContext:
    """Load the scoring context built from ``data_dir``'s corpus, building and saving
    it first when no complete copy exists in the shared folder."""
    path = stable_work_dir(spark, "context", _fingerprint(spark, data_dir))
    if not stores.is_complete(spark, path):
        build_context(spark, data_dir, path)
    return stores.load_context(spark, path)


def check_holdout(labelled: DataFrame, vocab: Vocabulary, thresholds: tuple[float, ...] = (0.70, 0.80, 0.90)) -> DataFrame:
    """Train on some of the labelled posts and count how many of the others reach each threshold.

    Whole narratives are held out, about three in sixteen, chosen by their digest, so
    that no copy of a training post is among the unseen ones. The reached counts are null
    if either class has too few posts to train on.
    """
    held = F.substring(F.md5("narrative_signature"), 1, 1).isin("0", "1", "2")
    weights, meta = fit_text_model(labelled.where(~held), vocab)
    unseen = labelled.where(held).select("post_id", "label", "normalized_text")
    score = F.lit(None).cast("double")
    if weights is not None:
        unseen = M.add_feature_ids(unseen, "normalized_text", vocab)
        score = M.text_model_score(F.col("feature_ids"), M.weight_vector(weights), meta["scale"])
    positive, negative = F.col("label") == 1, F.col("label") == 0
    reached = [F.struct(F.lit(t).alias("threshold"), *[F.count_if(c & (F.col("score") >= t)).alias(n) for c, n in ((positive, "positives_reached"), (negative, "negatives_reached"))]) for t in thresholds]
    counts = unseen.select("label", score.alias("score")).agg(F.count_if(positive).alias("positives"), F.count_if(negative).alias("negatives"), F.array(*reached).alias("reached"))
    rows = counts.select("positives", "negatives", F.explode("reached").alias("r"))
    return rows.select("r.threshold", "positives", "negatives", *[F.when(F.lit(weights is not None), F.col(f"r.{c}")).alias(c) for c in ("positives_reached", "negatives_reached")])
