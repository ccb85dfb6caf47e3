"""Per-post jobs: cleaning, profiling, sampling and the text feature families.

Every job takes ``(spark, data_dir)`` and returns a DataFrame with one row per
distinct ``post_id`` (or one summary row), computed from the whole posts table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurelens.config import PREVIEW_DEFAULT
from lurelens.functions.text import platform_domain as platform_domain_col
from lurelens.functions.text import text_preview as text_preview_col
from lurelens.functions.unicode_fold import unicode_trim
from lurelens.plans.corpus import Corpus
from lurelens.sources import posts as P
from lurelens.sources.tables import new_work_dir, read_table


def prepare_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned scoring input (one row per post_id) and return it."""
    out = new_work_dir(spark, "prepared_posts")
    Corpus(spark, data_dir).prepared.select(*P.PREPARED_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dataset_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dataset_profile(read_table(spark, data_dir, "posts"))


def sample_posts_job(spark: SparkSession, data_dir: str, n: int = 200000, seed: int = 42) -> DataFrame:
    return P.sample_posts(read_table(spark, data_dir, "posts"), n=n, seed=seed)


def platform_domain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = P.conform_raw_posts(read_table(spark, data_dir, "posts"))
    return raw.select("post_id", "url", platform_domain_col(F.col("url")).alias("platform_domain")).dropDuplicates(["post_id"])


def text_preview_job(spark: SparkSession, data_dir: str, limit: int = PREVIEW_DEFAULT) -> DataFrame:
    raw = P.conform_raw_posts(read_table(spark, data_dir, "posts"))
    return raw.select("post_id", text_preview_col(F.col("original_text"), limit).alias("preview")).dropDuplicates(["post_id"])


def _features(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return Corpus(spark, data_dir).features.select("post_id", *cols)


def fold_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, "folded_text")


def normalize_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, "normalized_text")


def keyword_signature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, "keyword_signature")


def text_signature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, "text_signature", "has_meaningful_text")


def narrative_signature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, "narrative_signature", "signature_term_count", "is_weak")


def token_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, "word_count", "unique_word_count", "repetition_ratio", "max_token_share",
                     "call_to_action_count")


def text_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, "char_len", "stripped_char_len", "empty_text", "short_text", "uppercase_ratio",
                     "digit_ratio", "punctuation_count", "punctuation_density", "repeated_char_run", "sentiment_abs")


def link_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, "url_count", "hashtag_count", "mention_count", "link_signal_density",
                     "url_only_or_link_only")


def lexicon_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, "group_counts", "scam_signal_count", "scam_signal_groups")


def content_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content risk with the nine signals' inputs, per post."""
    return _features(spark, data_dir, "content_risk", "stripped_char_len", "word_count", "link_signal_density",
                     "uppercase_ratio", "punctuation_density", "sentiment_abs", "call_to_action_count",
                     "scam_signal_count", "scam_signal_groups", "empty_text", "repeated_char_run")


def content_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, "content_reason_codes")


def empty_text_anomalies_job(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Platform and language pairs with the most empty (blank after trimming) posts."""
    prepared = Corpus(spark, data_dir).prepared
    empty = prepared.filter(unicode_trim(F.col("original_text")) == "")
    counts = empty.groupBy("platform_domain", "language").agg(F.count(F.lit(1)).alias("empty_posts"))
    order = [F.col("empty_posts").desc(), F.col("platform_domain").asc(), F.col("language").asc()]
    topk = counts.orderBy(*order).limit(top)
    return topk.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "platform_domain", "language", "empty_posts")
