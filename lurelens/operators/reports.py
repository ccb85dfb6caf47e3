"""Report aggregations over scored posts: maps, shares, segments, leaderboards,
hourly series and bursts, funnels, breakdowns and score attributions.

All reports are grouped aggregations of the scored table (partial aggregation
before each shuffle). Corpus-wide statistics such as overall rates or hourly
means are one-row aggregates joined back by broadcast; top-k lists use
``orderBy().limit()`` (a bounded per-task top-k). Sort keys end with the group
keys so ties resolve the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelens.config import (
    BURST_MIN_POSTS,
    BURST_MIN_SCORE,
    CONFIDENT_CLUSTER_CONFIDENCE,
    CONFIDENT_CLUSTER_RISK,
    LANGUAGE_MIN_POSTS,
    PLATFORM_MIN_POSTS,
    PREVIEW_EXPORT,
    PREVIEW_TOP,
    SUPPORT_FLOOR_SHARE,
)
from lurelens.config import CONTENT_SIGNAL_WEIGHTS as CW
from lurelens.functions.lexicon import Vocabulary
from lurelens.functions.text import text_preview
from lurelens.functions.unicode_fold import unicode_trim
from lurelens.operators.content import content_floor_conditions, content_signals

def suspicious() -> Column:
    """Review or High band."""
    return F.col("risk_band").isin("Review", "High")


def high() -> Column:
    return F.col("risk_band") == "High"


def review() -> Column:
    return F.col("risk_band") == "Review"


def _rate(num: Column, den: Column) -> Column:
    return num / F.greatest(den, F.lit(1))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def _ranked(df: DataFrame, order: list[Column], top: int | None) -> DataFrame:
    if top is not None:
        df = df.orderBy(*order).limit(top)
        return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return df.orderBy(*order)


def _strong(vocab: Vocabulary) -> Column:
    if not vocab.strong_codes:
        return F.lit(False)
    return F.arrays_overlap(F.col("reason_codes"), F.array(*[F.lit(c) for c in vocab.strong_codes]))


def language_platform_map(scored: DataFrame, top: int | None = None) -> DataFrame:
    agg = scored.filter(suspicious()).groupBy("language", "platform_domain").agg(
        F.count(F.lit(1)).alias("suspicious_posts"), F.count_if(high()).alias("high_posts"),
        F.count_if(review()).alias("review_posts"), F.avg("risk_score").alias("avg_risk"),
        F.max("risk_score").alias("max_risk"))
    order = [F.col("suspicious_posts").desc(), F.col("avg_risk").desc(), F.col("language"), F.col("platform_domain")]
    return _ranked(agg, order, top)


def language_share(scored: DataFrame, top: int | None = None) -> DataFrame:
    agg = scored.groupBy("language").agg(
        F.count(F.lit(1)).alias("total_posts"), F.count_if(high()).alias("manipulative_posts"),
        F.count_if(review()).alias("review_posts"), F.count_if(suspicious()).alias("review_high_posts"),
        F.avg("risk_score").alias("avg_risk"))
    agg = agg.withColumns({"manipulative_rate": _rate(F.col("manipulative_posts"), F.col("total_posts")),
                           "review_high_rate": _rate(F.col("review_high_posts"), F.col("total_posts"))})
    order = [F.col("manipulative_posts").desc(), F.col("manipulative_rate").desc(), F.col("language")]
    return _ranked(agg, order, top)


def risk_segments(scored: DataFrame, top: int | None = None) -> DataFrame:
    agg = scored.filter(suspicious()).groupBy("language", "platform_domain", "primary_theme").agg(
        F.count(F.lit(1)).alias("suspicious_posts"), F.count_if(high()).alias("high_posts"),
        F.count_if(review()).alias("review_posts"), F.avg("risk_score").alias("avg_risk"),
        F.countDistinct("author_hash").alias("unique_authors"),
        F.countDistinct("narrative_signature").alias("narratives"))
    order = [F.col("suspicious_posts").desc(), F.col("avg_risk").desc(), F.col("language"), F.col("platform_domain"),
             F.col("primary_theme")]
    return _ranked(agg, order, top)


def top_authors(scored: DataFrame, top: int = 100) -> DataFrame:
    rows = scored.filter(unicode_trim(F.col("author_hash")) != "")
    agg = rows.groupBy("author_hash").agg(
        F.count(F.lit(1)).alias("sample_posts"), F.count_if(high()).alias("high_posts"),
        F.count_if(review()).alias("review_posts"), F.avg("risk_score").alias("avg_risk"),
        F.max("risk_score").alias("max_risk"), F.max("author_risk").alias("author_risk"),
        F.max("author_volume_risk").alias("author_volume_risk"), F.max("author_burst_risk").alias("author_burst_risk"),
        F.max("author_repeat_risk").alias("author_repeat_risk"),
        F.max("author_low_theme_diversity_risk").alias("author_low_theme_diversity_risk"),
        F.max("author_post_count_full").alias("author_post_count_full"),
        F.countDistinct("platform_domain").alias("platform_nunique"),
        F.countDistinct("primary_theme").alias("theme_nunique"), F.countDistinct("language").alias("language_nunique"),
        F.min_by("original_text", "post_id").alias("_example"))
    agg = agg.withColumns({
        "review_high_posts": F.col("high_posts") + F.col("review_posts"),
        "example_text": F.substring(unicode_trim(F.col("_example")), 1, PREVIEW_TOP),
    }).drop("_example")
    agg = agg.withColumn("review_high_share", _rate(F.col("review_high_posts"), F.col("sample_posts")))
    order = [F.col("author_risk").desc(), F.col("high_posts").desc(), F.col("review_high_posts").desc(),
             F.col("avg_risk").desc(), F.col("author_hash")]
    return _ranked(agg, order, top)


def corpus_rates(scored: DataFrame) -> DataFrame:
    """One row: rows, suspicious and High shares, and the platform support floor."""
    return scored.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(suspicious()).alias("_susp"),
                      F.count_if(high()).alias("_high")).select(
        "_rows", (F.col("_susp") / F.greatest(F.col("_rows"), F.lit(1))).alias("_susp_share"),
        (F.col("_high") / F.greatest(F.col("_rows"), F.lit(1))).alias("_high_share"))


def platform_index(scored: DataFrame, top: int | None = None) -> DataFrame:
    agg = scored.groupBy("platform_domain").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(high()).alias("high_posts"), F.count_if(review()).alias("review_posts"),
        F.avg("risk_score").alias("avg_risk"), F.max("risk_score").alias("max_risk"))
    agg = agg.crossJoin(F.broadcast(corpus_rates(scored)))  # one row
    floor = F.greatest(F.lit(PLATFORM_MIN_POSTS), F.floor(F.col("_rows") * SUPPORT_FLOOR_SHARE))
    agg = agg.withColumns({
        "review_high_posts": F.col("high_posts") + F.col("review_posts"),
        "review_high_rate": _rate(F.col("high_posts") + F.col("review_posts"), F.col("posts")),
        "high_rate": _rate(F.col("high_posts"), F.col("posts")),
    }).withColumns({
        "platform_normalized_risk_index": F.col("review_high_rate") / F.greatest(F.col("_susp_share"), F.lit(1e-12)),
        "platform_high_risk_index": F.col("high_rate") / F.greatest(F.col("_high_share"), F.lit(1e-12)),
        "sufficient_sample": F.col("posts") >= floor,
    }).drop("_rows", "_susp_share", "_high_share")
    order = [F.col("sufficient_sample").desc(), F.col("platform_normalized_risk_index").desc(),
             F.col("review_high_posts").desc(), F.col("platform_domain")]
    return _ranked(agg, order, top)


def hourly_risk(scored: DataFrame) -> DataFrame:
    """Per UTC hour of posting (undated posts left out)."""
    agg = scored.filter(F.col("date_ts").isNotNull()).groupBy(utc_hour(F.col("date_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(suspicious()).alias("suspicious_posts"),
        F.count_if(high()).alias("high_posts"), F.avg("risk_score").alias("avg_risk"))
    return agg.withColumn("suspicious_share", _rate(F.col("suspicious_posts"), F.col("posts"))).orderBy("hour")


def burst_windows(hourly: DataFrame) -> DataFrame:
    """Population z-scores of the hourly suspicious and High shares (0 when the
    deviation is at most 1e-12); Campaign Burst needs a score of 2+ and 100+ posts."""
    h = hourly.withColumn("high_share", _rate(F.col("high_posts"), F.col("posts")))
    stats = h.agg(F.avg("suspicious_share").alias("_ms"), F.stddev_pop("suspicious_share").alias("_ss"),
                  F.avg("high_share").alias("_mh"), F.stddev_pop("high_share").alias("_sh"))
    h = h.crossJoin(F.broadcast(stats))  # one row

    def z(col, m, s):
        return F.when(F.coalesce(F.col(s), F.lit(0.0)) <= 1e-12, F.lit(0.0)).otherwise((F.col(col) - F.col(m)) / F.col(s))

    h = h.withColumns({"suspicious_share_zscore": z("suspicious_share", "_ms", "_ss"),
                       "high_share_zscore": z("high_share", "_mh", "_sh")})
    h = h.withColumn("burst_score", F.greatest("suspicious_share_zscore", "high_share_zscore"))
    h = h.withColumn("burst_label", F.when((F.col("burst_score") >= BURST_MIN_SCORE) & (F.col("posts") >= BURST_MIN_POSTS),
                                           F.lit("Campaign Burst")).otherwise(F.lit("Normal")))
    return h.drop("_ms", "_ss", "_mh", "_sh").orderBy("hour")


def band_distribution(scored: DataFrame, score_col: str = "risk_band") -> DataFrame:
    agg = scored.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(score_col) == b).alias(b) for b in
                                                      ("Low", "Review", "High")])
    return agg.select(F.inline(F.array(*[F.struct(F.lit(b).alias("risk_band"), F.col(b).alias("posts"),
                                                  _rate(F.col(b), F.col("_n")).alias("share"))
                                         for b in ("Low", "Review", "High")])))


def risk_funnel(scored: DataFrame, vocab: Vocabulary) -> DataFrame:
    strong = _strong(vocab)
    nonempty = ~F.array_contains("reason_codes", "EMPTY_TEXT")
    stages = [("all_posts", F.lit(True)), ("review_or_high", suspicious()), ("high", high()),
              ("high_strong_reason", high() & strong), ("high_strong_reason_non_empty", high() & strong & nonempty)]
    agg = scored.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(c).alias(n) for n, c in stages])
    return agg.select(F.inline(F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(n).alias("stage"),
                                                  F.col(n).alias("posts"), _rate(F.col(n), F.col("_n")).alias("share"))
                                         for i, (n, _) in enumerate(stages)])))


def reason_breakdown(scored: DataFrame, codes_col: str = "reason_codes", where: Column | None | str = "high",
                     exclude: tuple[str, ...] = (), top: int | None = None) -> DataFrame:
    """How many rows carry each reason code, most frequent first."""
    where = high() if isinstance(where, str) else where
    rows = scored if where is None else scored.filter(where)
    ex = rows.select(F.explode(codes_col).alias("reason_code"))
    if exclude:
        ex = ex.filter(~F.col("reason_code").isin(*exclude))
    agg = ex.groupBy("reason_code").agg(F.count(F.lit(1)).alias("posts"))
    return _ranked(agg, [F.col("posts").desc(), F.col("reason_code")], top)


def trigger_breakdown(scored: DataFrame, vocab: Vocabulary, where: Column | None | str = "suspicious") -> DataFrame:
    where = suspicious() if isinstance(where, str) else where
    rows = scored if where is None else scored.filter(where)
    groups = vocab.trigger_groups
    agg = rows.agg(*[F.count_if(F.col(f"{g.name}_count") > 0).alias(g.name) for g in groups]) if groups else None
    if agg is None:
        return scored.sparkSession.createDataFrame([], "trigger string, reason_code string, posts long")
    return agg.select(F.inline(F.array(*[F.struct(F.lit(g.name).alias("trigger"), F.lit(g.reason_code).alias("reason_code"),
                                                  F.col(g.name).alias("posts")) for g in groups])))


def evidence_quality(scored: DataFrame, vocab: Vocabulary) -> DataFrame:
    trig = [F.lit(g.reason_code) for g in vocab.trigger_groups]
    has_trigger = F.arrays_overlap("reason_codes", F.array(*trig)) if trig else F.lit(False)
    checks = [
        ("non_empty", ~F.array_contains("reason_codes", "EMPTY_TEXT")),
        ("strong_reason", _strong(vocab)),
        ("content_ge_065", F.col("content_risk") >= 0.65),
        ("author_ge_065", F.col("author_risk") >= 0.65),
        ("coordination_ge_065", F.col("coordination_risk") >= 0.65),
        ("psychological_trigger", has_trigger),
    ]
    agg = scored.filter(high()).agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c.cast("double")).alias(n) for n, c in checks])
    return agg.select(F.inline(F.array(*[F.struct(F.lit(n).alias("check"), F.coalesce(F.col(n), F.lit(0.0)).alias("share_of_high"),
                                                  F.col("_n").alias("high_posts")) for n, _ in checks])))


def score_histogram(scored: DataFrame, bins: int = 40, score_col: str = "risk_score") -> DataFrame:
    """Equal bins on [0, 1]; the last bin is closed. Empty bins are included."""
    b = F.least(F.floor(F.col(score_col) * bins), F.lit(bins - 1)).cast("int")
    counts = scored.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("posts"))
    all_bins = scored.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.col("bin") / bins).alias("bin_start"), ((F.col("bin") + 1) / bins).alias("bin_end"),
                    F.coalesce("posts", F.lit(0)).alias("posts")).orderBy("bin"))


def risk_heatmap(scored: DataFrame, top: int = 12) -> DataFrame:
    """Suspicious posts for each pair of the top languages and top platforms, zeros included:
    one row (language, platform_domain, suspicious_posts) per pair, both ranked by suspicious posts."""
    counts = scored.filter(suspicious()).groupBy("language", "platform_domain").agg(F.count(F.lit(1)).alias("n"))

    def leading(column: str) -> DataFrame:
        return counts.groupBy(column).agg(F.sum("n").alias("_n")).orderBy(F.col("_n").desc(), column).limit(top).select(column)

    grid = leading("language").crossJoin(leading("platform_domain"))  # at most ``top`` rows each
    pairs = counts.select(F.col("language").alias("_l"), F.col("platform_domain").alias("_p"), "n")
    return (grid.join(pairs, F.col("language").eqNullSafe(F.col("_l")) & F.col("platform_domain").eqNullSafe(F.col("_p")), "left")
            .select("language", "platform_domain", F.coalesce("n", F.lit(0)).alias("suspicious_posts")).orderBy("language", "platform_domain"))


def _contribution_table(df: DataFrame, items: list[tuple[str, str, str, Column]]) -> DataFrame:
    """For (family, feature, type, value) items: active rows (> 1e-9) and share, means
    over all, suspicious and High rows (0 if none) and the total."""
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(suspicious()).alias("_ns"), F.count_if(high()).alias("_nh")]
    for i, (_, _, _, v) in enumerate(items):
        aggs += [F.count_if(v > 1e-9).alias(f"a{i}"), F.sum(v).alias(f"t{i}"),
                 F.sum(F.when(suspicious(), v).otherwise(0.0)).alias(f"s{i}"),
                 F.sum(F.when(high(), v).otherwise(0.0)).alias(f"h{i}")]
    agg = df.agg(*aggs)

    def mean(col, n):
        return F.when(F.col(n) > 0, F.col(col) / F.col(n)).otherwise(F.lit(0.0))

    rows = [F.struct(F.lit(fam).alias("family"), F.lit(feat).alias("feature"), F.lit(typ).alias("contribution_type"),
                     F.col(f"a{i}").alias("active_rows"), _rate(F.col(f"a{i}"), F.col("_n")).alias("active_share"),
                     mean(f"t{i}", "_n").alias("mean_contribution_all"),
                     mean(f"s{i}", "_ns").alias("mean_contribution_review_high"),
                     mean(f"h{i}", "_nh").alias("mean_contribution_high"),
                     F.coalesce(F.col(f"t{i}"), F.lit(0.0)).alias("total_contribution"))
            for i, (fam, feat, typ, _) in enumerate(items)]
    out = agg.select(F.inline(F.array(*rows)))
    return out.orderBy(F.col("mean_contribution_high").desc(), F.col("mean_contribution_review_high").desc(),
                       F.col("total_contribution").desc(), F.col("feature"))


def content_contribution_items(scored: DataFrame) -> list[tuple[str, str, str, Column]]:
    """Per-row parts of content risk: nine weighted signals, then the lift of each
    of the six floors over the running score. They add up to the score before its
    final clip to [0, 1]."""
    sig = content_signals(scored)
    items = []
    running = None
    for name in ("short", "long", "repetition", "link", "caps", "punct", "sentiment", "cta", "scam"):
        v = F.lit(float(CW[name])) * sig[name]
        items.append(("content", name, "weighted_signal", v))
        running = v if running is None else running + v
    for name, floor, cond in content_floor_conditions(scored.columns, sig):
        lifted = F.greatest(running, F.when(cond, F.lit(float(floor))))
        items.append(("content", name, "floor_lift", lifted - running))
        running = lifted
    return items


def content_contributions(scored: DataFrame) -> DataFrame:
    """Content risk attributed to its nine signals and six floor lifts, with means
    over all, suspicious and High posts."""
    return _contribution_table(scored, content_contribution_items(scored))


def _component_parts(scored: DataFrame):
    from lurelens.config import AUTHOR_WEIGHT, CONTENT_WEIGHT, COORDINATION_WEIGHT
    a_on, c_on = F.col("author_available"), F.col("coordination_available")
    den = (F.lit(CONTENT_WEIGHT) + F.when(a_on, F.lit(AUTHOR_WEIGHT)).otherwise(0.0)
           + F.when(c_on, F.lit(COORDINATION_WEIGHT)).otherwise(0.0))
    parts = [
        ("content", F.lit(CONTENT_WEIGHT) * F.col("content_risk") / den),
        ("author", F.when(a_on, F.lit(AUTHOR_WEIGHT) * F.col("author_risk")).otherwise(0.0) / den),
        ("coordination", F.when(c_on, F.lit(COORDINATION_WEIGHT) * F.col("coordination_risk")).otherwise(0.0) / den),
    ]
    running = F.least(F.greatest(parts[0][1] + parts[1][1] + parts[2][1], F.lit(0.0)), F.lit(1.0))
    coord, content, author = F.col("coordination_risk"), F.col("content_risk"), F.col("author_risk")
    floors = [("coordination_floor_068", 0.68, coord >= 0.80),
              ("coordination_content_floor_066", 0.66, (coord >= 0.65) & (content >= 0.35)),
              ("author_floor_066", 0.66, (author >= 0.80) & ((content >= 0.35) | (coord >= 0.35)))]
    lifts = []
    for name, f, cond in floors:
        lifted = F.greatest(running, F.when(cond, F.lit(f)))
        lifts.append((name, lifted - running))
        running = lifted
    return parts, lifts


def component_contributions(scored: DataFrame) -> DataFrame:
    parts, lifts = _component_parts(scored)
    items = [("component", n, "weighted_component", v) for n, v in parts]
    items += [("final_floor", n, "floor_lift", v) for n, v in lifts]
    return _contribution_table(scored, items)


def components_by_band(scored: DataFrame) -> DataFrame:
    _, lifts = _component_parts(scored)
    lift = lifts[0][1] + lifts[1][1] + lifts[2][1]
    return scored.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("content_risk").alias("mean_content_risk"),
        F.avg("author_risk").alias("mean_author_risk"), F.avg("coordination_risk").alias("mean_coordination_risk"),
        F.avg(lift).alias("mean_floor_lift")).orderBy("risk_band")


EXPORT_COLUMNS = (
    "post_id", "risk_score", "risk_band", "organic_score", "label", "reason_codes", "content_risk", "author_risk",
    "coordination_risk", "language", "platform_domain", "primary_theme", "author_hash", "date_ts",
    "narrative_signature", "cluster_size", "cluster_author_nunique", "cluster_platform_nunique",
    "cluster_window_hours", "signature_term_count", "cluster_confidence_score", "cluster_content_similarity",
    "stripped_char_len", "english_keywords",
)


def export_view(scored: DataFrame, preview: int = PREVIEW_EXPORT) -> DataFrame:
    """Fixed export columns with reasons joined by ';' and a text preview."""
    cols = [F.array_join(F.col(c), ";").alias(c) if c == "reason_codes" else F.col(c) for c in EXPORT_COLUMNS]
    return scored.select(*cols, text_preview(F.col("original_text"), preview).alias("original_text_preview"))


def top_risk_posts(scored: DataFrame, top: int = 20, min_chars: int | None = None) -> DataFrame:
    rows = scored if min_chars is None else scored.filter(F.col("stripped_char_len") >= min_chars)
    order = [F.col("risk_score").desc()]
    if min_chars is not None:
        order += [F.col("coordination_risk").desc(), F.col("author_risk").desc()]
    order.append(F.col("post_id"))
    topk = rows.orderBy(*order).limit(top)
    return topk.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "post_id", "risk_score",
                       "risk_band", "content_risk", "author_risk", "coordination_risk", "language", "platform_domain",
                       F.array_join("reason_codes", ";").alias("reason_codes"),
                       text_preview(F.col("original_text"), PREVIEW_TOP).alias("text_preview"))


def showcase_examples(scored: DataFrame, vocab: Vocabulary, top: int = 10, texts: DataFrame | None = None) -> DataFrame:
    """Well-evidenced posts, at most one per (narrative, platform, language), chosen by risk.

    ``texts`` holds post_id and original_text if ``scored`` has no texts, so that only those of the examples move.
    """
    priority = F.greatest(F.col("risk_score"), F.col("coordination_risk"))
    window_ok = (F.col("coordination_risk") < 0.55) | (F.coalesce(F.col("cluster_window_hours"), F.lit(float("inf"))) <= 72)
    cand = scored.filter((F.col("stripped_char_len") >= 35) & ~F.col("is_weak")
                         & ~F.array_contains("reason_codes", "EMPTY_TEXT") & _strong(vocab)
                         & F.col("has_meaningful_text") & (priority >= 0.55) & window_ok)
    w = Window.partitionBy("narrative_signature", "platform_domain", "language").orderBy(priority.desc(), F.col("post_id"))
    best = cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
    order = [F.col("risk_score").desc(), F.col("post_id")]
    chosen = best.orderBy(*order).limit(top)
    if texts is not None:
        chosen = texts.join(F.broadcast(chosen), "post_id")
    return export_view(chosen).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("risk_score").desc(), F.col("post_id"))).cast("int"))


def case_studies(scored: DataFrame, coordination: DataFrame) -> DataFrame:
    """Best financial, coordinated and psychological example post (each optional)."""
    usable = scored.filter((F.col("stripped_char_len").between(35, 500)) & F.col("has_meaningful_text"))
    fin_codes = ("FINANCIAL_OR_CRYPTO_BAIT", "TRADING_BOT_BAIT", "MARKET_MANIPULATION_BAIT")
    fin = (usable.filter(F.arrays_overlap("reason_codes", F.array(*[F.lit(c) for c in fin_codes])))
           .orderBy(F.col("risk_score").desc(), F.col("content_risk").desc(), F.col("post_id")).limit(1)
           .withColumn("case", F.lit("financial")))
    best_cluster = (coordination.filter(F.col("cluster_confidence_score") >= CONFIDENT_CLUSTER_CONFIDENCE)
                    .orderBy(F.col("cluster_confidence_score").desc(), F.col("coordination_risk").desc(),
                             F.col("cluster_size").desc(), F.col("narrative_signature")).limit(1)
                    .select("narrative_signature"))
    coord = (scored.join(best_cluster, "narrative_signature", "left_semi")
             .orderBy(F.greatest("risk_score", "coordination_risk").desc(), F.col("post_id")).limit(1)
             .withColumn("case", F.lit("coordinated")))
    rank = (F.when(F.array_contains("reason_codes", "FOMO_TRIGGER"), 1)
            .when(F.array_contains("reason_codes", "LOSS_AVERSION_TRIGGER"), 2)
            .when(F.array_contains("reason_codes", "AUTHORITY_IMPERSONATION"), 3)
            .when(F.array_contains("reason_codes", "SOCIAL_PROOF_TRIGGER"), 4))
    psych = (usable.withColumn("_rank", rank).filter(F.col("_rank").isNotNull())
             .join(fin.select("narrative_signature"), "narrative_signature", "left_anti")
             .orderBy("_rank", F.col("risk_score").desc(), F.col("content_risk").desc(), F.col("post_id")).limit(1)
             .drop("_rank").withColumn("case", F.lit("psychological")))
    cols = ["case"] + list(export_view(scored).columns)
    return (export_view(fin).withColumn("case", F.lit("financial"))
            .unionByName(export_view(coord).withColumn("case", F.lit("coordinated")))
            .unionByName(export_view(psych).withColumn("case", F.lit("psychological"))).select(*cols))


def leaderboards(scored: DataFrame, top_languages: int = 15, top: int = 12) -> DataFrame:
    """Top languages (with a support floor), language-platform pairs, platforms
    (sufficient sample) and authors, as one table with a ``board`` column."""
    rates = corpus_rates(scored)
    langs = language_share(scored).crossJoin(F.broadcast(rates.select("_rows")))
    langs = langs.filter(F.col("total_posts") >= F.greatest(F.lit(LANGUAGE_MIN_POSTS),
                                                            F.floor(F.col("_rows") * SUPPORT_FLOOR_SHARE)))
    langs = _ranked(langs, [F.col("manipulative_posts").desc(), F.col("manipulative_rate").desc(), F.col("language")],
                    top_languages).select(F.lit("language").alias("board"), "rank", F.col("language").alias("key"),
                                          F.col("total_posts").alias("posts"), F.col("manipulative_rate").alias("metric"))
    pairs = language_platform_map(scored, top).select(
        F.lit("language_platform").alias("board"), "rank", F.concat_ws(" | ", "language", "platform_domain").alias("key"),
        F.col("suspicious_posts").alias("posts"), F.col("avg_risk").alias("metric"))
    plats = platform_index(scored).filter(F.col("sufficient_sample"))
    plats = _ranked(plats, [F.col("platform_normalized_risk_index").desc(), F.col("review_high_posts").desc(),
                            F.col("platform_domain")], top).select(
        F.lit("platform").alias("board"), "rank", F.col("platform_domain").alias("key"), "posts",
        F.col("platform_normalized_risk_index").alias("metric"))
    auth = (scored.filter(unicode_trim(F.col("author_hash")) != "").groupBy("author_hash")
            .agg(F.max("author_risk").alias("author_risk"), F.count(F.lit(1)).alias("posts")))
    auth = _ranked(auth, [F.col("author_risk").desc(), F.col("posts").desc(), F.col("author_hash")], top).select(
        F.lit("author").alias("board"), "rank", F.col("author_hash").alias("key"), "posts",
        F.col("author_risk").alias("metric"))
    return langs.unionByName(pairs).unionByName(plats).unionByName(auth)


def confident_clusters(coordination: DataFrame) -> DataFrame:
    return coordination.filter((F.col("coordination_risk") >= CONFIDENT_CLUSTER_RISK)
                               & (F.col("cluster_confidence_score") >= CONFIDENT_CLUSTER_CONFIDENCE))
