"""Author profiles: whole-table totals, activity, posting rhythm, risk and reasons.

Grouping is by ``author_hash``. A single account can write a large share of all
posts, so every step is skew-safe: counts and distinct counts aggregate
partially before the shuffle, and posting gaps are computed in ranges of posts
sorted by author and time, with only the ends of ranges meeting per author.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurelens.config import AUTHOR_BURST_SECONDS, AUTHOR_FEW_POSTS, AUTHOR_FEW_POSTS_FACTOR, AUTHOR_SUB_WEIGHTS
from lurelens.operators.content import clip01
from lurelens.sources.tables import materialize

# Gaps are counted in ranges of 2^22 microseconds (four seconds) before they are looked at one by one.
GAP_RANGE_BITS = 22

# The same whole-table author counts in SQL over a ``posts`` view (for checks with
# another engine).
AUTHOR_TOTALS_SQL = """
SELECT author_hash,
       count(*) AS author_post_count_full,
       count(DISTINCT url) AS author_url_nunique_full,
       count(DISTINCT primary_theme) AS author_theme_nunique_full,
       count(DISTINCT language) AS author_language_nunique_full
FROM (SELECT DISTINCT post_id, author_hash, url, primary_theme, language FROM posts)
WHERE author_hash IS NOT NULL AND author_hash <> ''
GROUP BY author_hash
"""


def author_totals(raw_posts: DataFrame) -> DataFrame:
    """Whole-table counts per author over distinct posts: posts and distinct raw
    URLs, themes and languages (exact, case-sensitive values)."""
    rows = (raw_posts.select("post_id", "author_hash", "url", "primary_theme", "language")
            .filter(F.col("author_hash").isNotNull() & (F.col("author_hash") != ""))
            .dropDuplicates(["post_id"]))
    return rows.groupBy("author_hash").agg(
        F.count(F.lit(1)).alias("author_post_count_full"),
        F.countDistinct("url").alias("author_url_nunique_full"),
        F.countDistinct("primary_theme").alias("author_theme_nunique_full"),
        F.countDistinct("language").alias("author_language_nunique_full"),
    )


def author_activity(features: DataFrame) -> DataFrame:
    """Per author (non-empty hash): posts and distinct platforms, themes, languages,
    text and keyword signatures ('' counts as a value)."""
    return features.filter(F.col("author_hash") != "").groupBy("author_hash").agg(
        F.count(F.lit(1)).alias("author_post_count_sample"),
        F.countDistinct("platform_domain").alias("author_url_nunique"),
        F.countDistinct("primary_theme").alias("author_theme_nunique"),
        F.countDistinct("language").alias("author_language_nunique"),
        F.countDistinct("text_signature").alias("author_text_signature_nunique"),
        F.countDistinct("keyword_signature").alias("author_keyword_signature_nunique"),
    )


def author_gaps(posts: DataFrame) -> DataFrame:
    """Per author: median gap in seconds between consecutive dated posts (null
    with no gap) and the number of gaps of at most five minutes.

    Posts are sorted by author and time over all tasks, so a busy author's posts may lie
    in several ranges. Gaps inside a range are taken there, those between ranges from the
    first and last post of each.
    """
    authored = posts.filter(F.col("author_hash") != "").select("author_hash", "date_ts")
    times = authored.filter(F.col("date_ts").isNotNull()).select("author_hash", F.unix_micros("date_ts").alias("at"))
    ordered = times.repartitionByRange("author_hash", "at").sortWithinPartitions("author_hash", "at")
    # Stored, as it is read several times.
    found = materialize(ordered.mapInArrow(range_gaps, "author_hash string, gap long, at long, opens boolean"), "author-gaps")
    # A range of one post opens and ends with it.
    before = F.lag("at").over(Window.partitionBy("author_hash").orderBy("at", F.col("opens").desc()))
    between = found.where("gap is null").withColumn("gap", F.col("at") - before).where("opens and gap is not null")
    gaps = found.where("gap is not null").select("author_hash", "gap").unionByName(between.select("author_hash", "gap"))
    lengths = gaps.groupBy("author_hash", "gap").agg(F.count(F.lit(1)).alias("n"))
    return (authored.select("author_hash").distinct().join(gap_statistics(lengths), "author_hash", "left")
            .select("author_hash", "author_median_gap_seconds", F.coalesce("author_burst_pairs", F.lit(0)).alias("author_burst_pairs")))


def range_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gaps between an author's consecutive posts in a sorted range of (author_hash, at), then
    the first and the last post of the range, without a gap and with ``opens`` for the first."""
    first = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        authors, at = batch.column(0), batch.column(1)
        if last is None:
            first = (authors[0].as_py(), at[0].as_py())
        else:
            authors = pa.concat_arrays([pa.array([last[0]], authors.type), authors])
            at = pa.concat_arrays([pa.array([last[1]], at.type), at])
        last = (authors[-1].as_py(), at[-1].as_py())
        same = pc.equal(authors[1:], authors[:-1])
        gaps = pa.array(np.diff(at.to_numpy()), pa.int64()).filter(same)
        yield _gap_rows(authors[1:].filter(same).cast(pa.string()), gaps, pa.nulls(len(gaps), pa.int64()), pa.nulls(len(gaps), pa.bool_()))
    if last is not None:
        yield _gap_rows(pa.array([first[0], last[0]], pa.string()), pa.nulls(2, pa.int64()), pa.array([first[1], last[1]], pa.int64()), pa.array([True, False]))


def _gap_rows(*columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), ["author_hash", "gap", "at", "opens"])


def gap_statistics(lengths: DataFrame) -> DataFrame:
    """Per author, the exact median gap in seconds and the number of short gaps, from gaps
    counted as (author_hash, gap in microseconds, n).

    Gaps are counted by range of length first. Only the one or two ranges that hold the
    middle gaps are then looked into, so no task holds all the different gaps of an author.
    """
    author = Window.partitionBy("author_hash")
    middle = (F.col("upto") > F.expr("(total - 1) div 2")) & (F.col("upto") - F.col("n") <= F.expr("total div 2"))
    lengths = lengths.withColumn("range", F.shiftright("gap", GAP_RANGE_BITS))
    short = F.when(F.col("gap") <= AUTHOR_BURST_SECONDS * 1_000_000, F.col("n")).otherwise(0)
    ranges = lengths.groupBy("author_hash", "range").agg(F.sum("n").alias("n"), F.sum(short).alias("short"))
    ranges = ranges.withColumns({"upto": F.sum("n").over(author.orderBy("range")), "total": F.sum("n").over(author), "pairs": F.sum("short").over(author)})
    kept = ranges.where(middle).select("author_hash", "range", "total", "pairs", F.min(F.col("upto") - F.col("n")).over(author).alias("below"))
    inside = lengths.join(kept, ["author_hash", "range"]).withColumn("upto", F.col("below") + F.sum("n").over(author.orderBy("gap")))
    return inside.where(middle).groupBy("author_hash").agg((F.avg("gap") / 1e6).alias("author_median_gap_seconds"), F.max("pairs").alias("author_burst_pairs"))


def volume_bounds(activity: DataFrame, count_col: str = "author_post_count_sample") -> DataFrame:
    """One row: lo = max(P75, 1), hi = max(P95, lo + 1) of posts per author (exact,
    linear interpolation). Counts take few distinct values, so the exact
    percentile buffer stays small."""
    q = activity.agg(F.percentile(F.col(count_col).cast("double"), F.array(F.lit(0.75), F.lit(0.95))).alias("q"))
    lo = F.greatest(F.coalesce(F.col("q")[0], F.lit(0.0)), F.lit(1.0))
    return q.select(lo.alias("_lo"), F.greatest(F.coalesce(F.col("q")[1], F.lit(0.0)), lo + 1.0).alias("_hi"))


def author_risk(activity: DataFrame, gaps: DataFrame) -> DataFrame:
    """Volume, burst, repetition and low-diversity sub-risks and their blend."""
    bounds = volume_bounds(activity)
    n = F.greatest(F.col("author_post_count_sample"), F.lit(1)).cast("double")
    df = (activity.join(gaps, "author_hash", "left")
          .crossJoin(F.broadcast(bounds)))  # one row
    volume = clip01((F.col("author_post_count_sample").cast("double") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    burst = clip01(F.coalesce(F.col("author_burst_pairs"), F.lit(0)) / F.greatest(n - 1.0, F.lit(1.0)))
    repeat = clip01(F.greatest(1.0 - F.col("author_text_signature_nunique") / n,
                               1.0 - F.col("author_keyword_signature_nunique") / n))
    low_div = clip01(1.0 - F.col("author_theme_nunique") / n)
    df = df.withColumns({
        "author_volume_risk": volume,
        "author_burst_risk": burst,
        "author_repeat_risk": repeat,
        "author_low_theme_diversity_risk": low_div,
    })
    w = AUTHOR_SUB_WEIGHTS
    blend = clip01(F.lit(w["volume"]) * F.col("author_volume_risk") + F.lit(w["burst"]) * F.col("author_burst_risk")
                   + F.lit(w["repeat"]) * F.col("author_repeat_risk")
                   + F.lit(w["low_diversity"]) * F.col("author_low_theme_diversity_risk"))
    risk = F.when(F.col("author_post_count_sample") < AUTHOR_FEW_POSTS, blend * AUTHOR_FEW_POSTS_FACTOR).otherwise(blend)
    return df.withColumn("author_risk", risk).drop("_lo", "_hi")


def author_reason_codes() -> "F.Column":
    """Ordered author reason codes from the sub-risk columns."""
    codes = F.array_compact(F.array(
        F.when(F.col("author_volume_risk") >= 0.6, F.lit("HIGH_AUTHOR_VOLUME")),
        F.when(F.col("author_burst_risk") >= 0.4, F.lit("BURST_POSTING_WITHIN_5_MIN")),
        F.when(F.col("author_repeat_risk") >= 0.5, F.lit("AUTHOR_REPEATS_TEXT_OR_KEYWORDS")),
        F.when(F.col("author_low_theme_diversity_risk") >= 0.7, F.lit("LOW_AUTHOR_TOPIC_DIVERSITY")),
    ))
    return (F.when((F.size(codes) == 0) & (F.col("author_risk") >= 0.65), F.array(F.lit("HIGH_AUTHOR_RISK")))
            .otherwise(codes))


def author_profiles(activity: DataFrame, gaps: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Full author profile: activity, rhythm, whole-table totals, risks and reasons.

    Without ``totals`` the whole-table columns repeat the scored ones; an author
    missing from ``totals`` falls back to its scored counts.
    """
    prof = author_risk(activity, gaps)
    if totals is not None:
        prof = prof.join(totals, "author_hash", "left")
    else:
        prof = prof.withColumns({c + "_full": F.lit(None).cast("long") for c in
                                 ("author_url_nunique", "author_theme_nunique", "author_language_nunique")})
        prof = prof.withColumn("author_post_count_full", F.lit(None).cast("long"))
    prof = prof.withColumns({
        "author_post_count_full": F.coalesce("author_post_count_full", "author_post_count_sample"),
        "author_url_nunique_full": F.coalesce("author_url_nunique_full", "author_url_nunique"),
        "author_theme_nunique_full": F.coalesce("author_theme_nunique_full", "author_theme_nunique"),
        "author_language_nunique_full": F.coalesce("author_language_nunique_full", "author_language_nunique"),
    })
    return prof.withColumn("author_reason_codes", author_reason_codes())
