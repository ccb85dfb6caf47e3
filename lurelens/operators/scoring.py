"""Corpus scoring: attach author and narrative profiles to posts, blend the three
components into a final risk score, band it and merge reason codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.config import (
    AUTHOR_WEIGHT,
    CONTENT_WEIGHT,
    COORDINATION_WEIGHT,
    HIGH_THRESHOLD,
    LOW_CONTENT_RISK,
    LOW_OVERALL_RISK,
    MAX_REASONS,
    REVIEW_THRESHOLD,
)
from lurelens.operators.content import apply_floor, clip01
from lurelens.operators.joins import join_profile

AUTHOR_PROFILE_COLUMNS = (
    "author_hash", "author_post_count_sample", "author_post_count_full", "author_volume_risk", "author_burst_risk",
    "author_repeat_risk", "author_low_theme_diversity_risk", "author_risk", "author_reason_codes",
)
CLUSTER_PROFILE_COLUMNS = (
    "narrative_signature", "cluster_size", "cluster_author_nunique", "cluster_platform_nunique",
    "cluster_language_nunique", "cluster_window_hours", "cluster_confidence_score", "cluster_content_similarity",
    "cluster_example_text", "coordination_risk", "coordination_reason_codes",
)


def attach_profiles(features: DataFrame, authors: DataFrame, clusters: DataFrame) -> DataFrame:
    """Left-join posts to author and kept-cluster profiles; missing risks become 0,
    missing counts 0, and the availability flags are set."""
    a = authors.select(*AUTHOR_PROFILE_COLUMNS)
    c = clusters.select(*CLUSTER_PROFILE_COLUMNS)
    df = join_profile(features, a, "author_hash", spread_by="post_id")
    df = join_profile(df, c, "narrative_signature", spread_by="post_id")
    zero = {k: F.coalesce(F.col(k), F.lit(0.0)) for k in (
        "author_risk", "author_volume_risk", "author_burst_risk", "author_repeat_risk",
        "author_low_theme_diversity_risk", "coordination_risk", "cluster_confidence_score",
        "cluster_content_similarity")}
    counts = {k: F.coalesce(F.col(k), F.lit(0)).cast("long") for k in (
        "author_post_count_sample", "author_post_count_full", "cluster_size", "cluster_author_nunique",
        "cluster_platform_nunique", "cluster_language_nunique")}
    arrays = {k: F.coalesce(F.col(k), F.array().cast("array<string>")) for k in
              ("author_reason_codes", "coordination_reason_codes")}
    df = df.withColumns({**zero, **counts, **arrays})
    return df.withColumns({
        "author_available": (F.col("author_hash") != "")
        & ((F.col("author_post_count_sample") >= 3) | (F.col("author_post_count_full") >= 5)),
        "coordination_available": F.col("coordination_risk") > 0,
    })


def combined_score(content: Column, author: Column, coord: Column, author_on: Column, coord_on: Column) -> Column:
    """Weighted mean over available components, clipped, then the three final floors."""
    num = F.lit(CONTENT_WEIGHT) * content
    den = F.lit(CONTENT_WEIGHT)
    num = num + F.when(author_on, F.lit(AUTHOR_WEIGHT) * author).otherwise(0.0)
    den = den + F.when(author_on, F.lit(AUTHOR_WEIGHT)).otherwise(0.0)
    num = num + F.when(coord_on, F.lit(COORDINATION_WEIGHT) * coord).otherwise(0.0)
    den = den + F.when(coord_on, F.lit(COORDINATION_WEIGHT)).otherwise(0.0)
    score = clip01(num / den)
    score = apply_floor(score, 0.68, coord >= 0.80)
    score = apply_floor(score, 0.66, (coord >= 0.65) & (content >= 0.35))
    score = apply_floor(score, 0.66, (author >= 0.80) & ((content >= 0.35) | (coord >= 0.35)))
    return clip01(score)


def combine_scores(df: DataFrame) -> DataFrame:
    """Add ``risk_score`` from content, author and coordination risk."""
    return df.withColumn("risk_score", combined_score(
        F.col("content_risk"), F.col("author_risk"), F.col("coordination_risk"),
        F.col("author_available"), F.col("coordination_available")))


def band(score: Column) -> Column:
    return (F.when(score >= HIGH_THRESHOLD, F.lit("High")).when(score >= REVIEW_THRESHOLD, F.lit("Review"))
            .otherwise(F.lit("Low")))


def label(score: Column) -> Column:
    return F.when(score >= HIGH_THRESHOLD, F.lit("Manipulative")).otherwise(F.lit("Organic"))


def risk_bands(df: DataFrame, score_col: str = "risk_score") -> DataFrame:
    s = F.col(score_col)
    return df.withColumns({"risk_band": band(s), "label": label(s), "organic_score": 1.0 - s})


def merged_reasons(content: Column, author: Column, coord: Column, score: Column | None) -> Column:
    """Concatenate, append LOW_OVERALL_RISK (score < 0.35 without LOW_CONTENT_RISK),
    drop repeats keeping first occurrences, keep the first eight."""
    all_codes = F.concat(content, author, coord)
    if score is not None:
        low = F.when((score < 0.35) & ~F.array_contains(all_codes, LOW_CONTENT_RISK),
                     F.array(F.lit(LOW_OVERALL_RISK))).otherwise(F.array().cast("array<string>"))
        all_codes = F.concat(all_codes, low)
    return F.slice(F.array_distinct(all_codes), 1, MAX_REASONS)


def merge_reasons(df: DataFrame) -> DataFrame:
    return df.withColumn("reason_codes", merged_reasons(
        F.col("content_reason_codes"), F.col("author_reason_codes"), F.col("coordination_reason_codes"),
        F.col("risk_score")))


def score_posts(features: DataFrame, authors: DataFrame, clusters: DataFrame) -> DataFrame:
    """Featurized and content-scored posts in; final score, band, label and reasons out."""
    df = attach_profiles(features, authors, clusters)
    df = combine_scores(df)
    df = risk_bands(df)
    return merge_reasons(df)
