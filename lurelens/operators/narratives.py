"""Narrative clusters (posts sharing a non-weak narrative signature) and their
coordination risk, confidence and reasons."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.config import (
    CLUSTER_MAX_HOURS,
    CLUSTER_MIN_AUTHORS,
    CLUSTER_MIN_SIZE,
    CLUSTER_MIN_TERMS,
    CONFIDENCE_WEIGHTS,
    COORD_WEIGHTS,
)
from lurelens.functions.unicode_fold import unicode_trim
from lurelens.operators.content import clip01

EXAMPLE_CHARS = 220


def example_text(text: Column) -> Column:
    """The opening of a post, as clusters show it."""
    return F.substring(unicode_trim(F.coalesce(text, F.lit(""))), 1, EXAMPLE_CHARS)


def cluster_columns(features: DataFrame) -> DataFrame:
    """The columns of featurized posts that clusters are made from."""
    example = F.col("example_text") if "example_text" in features.columns else example_text(F.col("original_text"))
    return features.select("post_id", "narrative_signature", "is_weak", "signature_term_count", "author_hash", "platform_domain",
                           "language", "primary_theme", "date_ts", example.alias("example_text"))


def narrative_clusters(features: DataFrame) -> DataFrame:
    """One row per non-weak narrative signature: size, distinct authors (non-blank),
    platforms, languages and themes, first and last time, span in hours, term
    count and the trimmed text of the post with the smallest post_id.

    Counts, min, max and min_by aggregate partially, so a hot narrative is reduced
    on the map side before its single shuffle.

    Weak signatures are aggregated too and dropped afterwards by an aggregated
    flag. Filtering first (or on the grouping key) would be pushed below the
    feature projections and recompute the whole text pipeline inside the filter.
    """
    example = F.col("example_text") if "example_text" in features.columns else example_text(F.col("original_text"))
    agg = features.groupBy("narrative_signature").agg(
        F.max(F.col("is_weak").cast("int")).alias("_weak"),
        F.count(F.lit(1)).alias("cluster_size"),
        F.countDistinct(F.when(unicode_trim(F.col("author_hash")) != "", F.col("author_hash")))
        .alias("cluster_author_nunique"),
        F.countDistinct("platform_domain").alias("cluster_platform_nunique"),
        F.countDistinct("language").alias("cluster_language_nunique"),
        F.countDistinct("primary_theme").alias("cluster_theme_nunique"),
        F.min("date_ts").alias("cluster_first_seen"),
        F.max("date_ts").alias("cluster_last_seen"),
        F.max("signature_term_count").alias("signature_term_count"),
        F.min_by(example, "post_id").alias("cluster_example_text"),
    )
    agg = agg.filter(F.col("_weak") == 0)
    hours = F.coalesce((F.unix_micros("cluster_last_seen") - F.unix_micros("cluster_first_seen")) / 3.6e9, F.lit(0.0))
    return agg.select(
        "narrative_signature", "cluster_size", "cluster_author_nunique", "cluster_platform_nunique",
        "cluster_language_nunique", "cluster_theme_nunique", "cluster_first_seen", "cluster_last_seen",
        hours.alias("cluster_window_hours"), F.col("signature_term_count").cast("int"),
        F.coalesce("cluster_example_text", F.lit("")).alias("cluster_example_text"),
    )


def size_bound(clusters: DataFrame) -> DataFrame:
    """One row: p = max(P95 of cluster size over all clusters, 4)."""
    return clusters.agg(F.greatest(F.coalesce(F.percentile(F.col("cluster_size").cast("double"), 0.95), F.lit(0.0)),
                                   F.lit(float(CLUSTER_MIN_SIZE))).alias("_p"))


def _w(x) -> Column:
    return F.lit(float(x))


def looks_coordinated(posts: str, authors: str, terms: str, hours: Column) -> Column:
    """The gate for coordination: enough posts, authors and terms within a short time."""
    return ((F.col(posts) >= CLUSTER_MIN_SIZE) & (F.col(authors) >= CLUSTER_MIN_AUTHORS)
            & (F.col(terms) >= CLUSTER_MIN_TERMS) & (hours <= CLUSTER_MAX_HOURS))


def coordinated_clusters(posts: DataFrame) -> DataFrame:
    """``coordination_risk`` of all narratives of stored posts.

    Most narratives have too few posts to be coordinated. They are only counted, which the
    size bound needs; authors, places and times are gathered for the others alone.
    """
    sizes = (posts.groupBy("narrative_signature").agg(F.max(F.col("is_weak").cast("int")).alias("_weak"), F.count(F.lit(1)).alias("cluster_size"))
             .filter(F.col("_weak") == 0))
    large = sizes.filter(F.col("cluster_size") >= CLUSTER_MIN_SIZE).select("narrative_signature")
    return coordination_risk(narrative_clusters(posts.join(large, "narrative_signature", "left_semi")), size_bound(sizes))


def coordination_risk(clusters: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Clusters passing the gate (size, authors, terms, span) with coordination
    risk, confidence and reasons. ``bound`` is the ``size_bound`` of all clusters,
    if ``clusters`` are not all."""
    p = size_bound(clusters) if bound is None else bound
    gate = looks_coordinated("cluster_size", "cluster_author_nunique", "signature_term_count", F.col("cluster_window_hours"))
    kept = clusters.filter(gate).crossJoin(F.broadcast(p))  # one row
    log3 = math.log1p(2.0)
    size_risk = clip01((F.log1p(F.col("cluster_size").cast("double")) - log3) / (F.log1p(F.col("_p")) - log3))
    df = kept.withColumns({
        "coord_size_risk": size_risk,
        "coord_author_spread_risk": clip01((F.col("cluster_author_nunique") - 1.0) / 4.0),
        "coord_platform_spread_risk": clip01((F.col("cluster_platform_nunique") - 1.0) / 3.0),
        "coord_time_compactness_risk": clip01(24.0 / (F.col("cluster_window_hours") + 1.0)),
        "cluster_content_similarity": F.lit(1.0),
    })
    cw, fw = COORD_WEIGHTS, CONFIDENCE_WEIGHTS
    risk = clip01(_w(cw["size"]) * F.col("coord_size_risk") + _w(cw["author_spread"]) * F.col("coord_author_spread_risk")
                  + _w(cw["platform_spread"]) * F.col("coord_platform_spread_risk")
                  + _w(cw["compactness"]) * F.col("coord_time_compactness_risk"))
    richness = clip01((F.col("signature_term_count") - 1.0) / 5.0)
    conf = clip01(_w(fw["author_spread"]) * F.col("coord_author_spread_risk")
                  + _w(fw["compactness"]) * F.col("coord_time_compactness_risk")
                  + _w(fw["size"]) * F.col("coord_size_risk") + _w(fw["richness"]) * richness
                  + _w(fw["similarity"]) * F.col("cluster_content_similarity"))
    df = df.withColumns({"coordination_risk": risk, "cluster_confidence_score": conf}).drop("_p")
    df = df.filter(F.col("coordination_risk") > 0)
    return df.withColumn("coordination_reason_codes", coordination_reason_codes())


def coordination_reason_codes() -> Column:
    return F.array_compact(F.array(
        F.when(F.col("coordination_risk") >= 0.35, F.lit("COORDINATED_NARRATIVE_CLUSTER")),
        F.when(F.col("cluster_author_nunique") >= 3, F.lit("MULTI_AUTHOR_SAME_NARRATIVE")),
        F.when(F.col("cluster_platform_nunique") >= 2, F.lit("CROSS_PLATFORM_SPREAD")),
        F.when((F.col("cluster_window_hours") <= 72) & (F.col("cluster_size") >= 4), F.lit("SHORT_TIME_WINDOW_CLUSTER")),
    ))


def approx_cluster_authors(features: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Pre-screen for very large corpora: exact size and HyperLogLog++ estimate of
    distinct non-blank authors for narratives with 4+ posts. The sketch is a
    fixed-size buffer per narrative, so a hot narrative costs no more memory than
    a cold one; the estimate is capped at the exact size."""
    example = F.col("example_text") if "example_text" in features.columns else example_text(F.col("original_text"))
    agg = features.groupBy("narrative_signature").agg(
        F.max(F.col("is_weak").cast("int")).alias("_weak"),
        F.count(F.lit(1)).alias("cluster_size"),
        F.approx_count_distinct(F.when(unicode_trim(F.col("author_hash")) != "", F.col("author_hash")), rsd)
        .alias("_approx"),
    )
    return (agg.filter((F.col("_weak") == 0) & (F.col("cluster_size") >= CLUSTER_MIN_SIZE))
            .select("narrative_signature", "cluster_size",
                    F.least(F.col("_approx"), F.col("cluster_size")).cast("long").alias("approx_author_nunique")))
