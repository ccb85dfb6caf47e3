"""Corpus report jobs and the full corpus scoring run."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.config import NLP_HASH_DIM
from lurelens.operators import reports as R
from lurelens.plans.corpus import Corpus
from lurelens.plans.training import train_text_model
from lurelens.sources import stores
from lurelens.sources.exports import round_trip_csv
from lurelens.sources.tables import new_work_dir

SCORE_COLUMNS = ("post_id", "content_risk", "author_risk", "coordination_risk", "author_available",
                 "coordination_available", "risk_score", "risk_band", "label", "organic_score", "reason_codes")

# What exports show of a post beside its scores.
EXPORTED = ("original_text", "english_keywords", "stripped_char_len")


def _counted(spark: SparkSession, data_dir: str) -> Corpus:
    """The corpus for reports that only count posts, so that little is stored."""
    return Corpus(spark, data_dir, texts=False, signals=False)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored posts without texts for a report that reads them once."""
    return _counted(spark, data_dir).scored_view


def _scored_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored posts without texts, materialised, for a report that reads them several times."""
    return _counted(spark, data_dir).scored


def score_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select(*SCORE_COLUMNS)


def combine_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select("post_id", "content_risk", "author_risk", "coordination_risk",
                                           "author_available", "coordination_available", "risk_score")


def risk_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select("post_id", "risk_score", "risk_band", "label", "organic_score")


def merge_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select("post_id", "content_reason_codes", "author_reason_codes",
                                           "coordination_reason_codes", "reason_codes")


def filter_by_reason_job(spark: SparkSession, data_dir: str, codes: tuple[str, ...] | None = None) -> DataFrame:
    """Scored posts carrying any of ``codes`` (default: the strong lure codes)."""
    corpus = Corpus(spark, data_dir, signals=False, extra=EXPORTED)
    codes = codes or corpus.vocab.strong_codes
    return R.export_view(corpus.scored_view.filter(F.arrays_overlap("reason_codes", F.array(*[F.lit(c) for c in codes]))))


def export_scored_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored export (fixed columns, 350-character preview, highest risk first) as CSV."""
    view = R.export_view(Corpus(spark, data_dir, signals=False, extra=EXPORTED).scored_view).orderBy(F.col("risk_score").desc(), F.col("post_id"))
    return round_trip_csv(view, new_work_dir(spark, "scored_export"))


def language_platform_map_job(spark, data_dir):
    return R.language_platform_map(_scored(spark, data_dir))


def language_share_job(spark, data_dir):
    return R.language_share(_scored(spark, data_dir))


def risk_segments_job(spark, data_dir):
    return R.risk_segments(_scored(spark, data_dir))


def top_authors_job(spark, data_dir):
    return R.top_authors(Corpus(spark, data_dir, signals=False, extra=("original_text",)).scored_view)


def platform_index_job(spark, data_dir):
    return R.platform_index(_scored_stored(spark, data_dir))


def hourly_risk_job(spark, data_dir):
    return R.hourly_risk(_scored(spark, data_dir))


def burst_windows_job(spark, data_dir):
    return R.burst_windows(R.hourly_risk(_scored_stored(spark, data_dir)))


def band_distribution_job(spark, data_dir):
    return R.band_distribution(_scored(spark, data_dir))


def risk_funnel_job(spark, data_dir):
    c = _counted(spark, data_dir)
    return R.risk_funnel(c.scored, c.vocab)


def reason_breakdown_job(spark, data_dir):
    return R.reason_breakdown(_scored(spark, data_dir))


def trigger_breakdown_job(spark, data_dir):
    c = Corpus(spark, data_dir, texts=False)
    return R.trigger_breakdown(c.scored, c.vocab)


def evidence_quality_job(spark, data_dir):
    c = _counted(spark, data_dir)
    return R.evidence_quality(c.scored, c.vocab)


def score_histogram_job(spark, data_dir):
    return R.score_histogram(_scored(spark, data_dir), 40)


def risk_heatmap_job(spark, data_dir):
    return R.risk_heatmap(_scored_stored(spark, data_dir))


def content_contributions_job(spark, data_dir):
    return R.content_contributions(Corpus(spark, data_dir, texts=False).scored_view)


def component_contributions_job(spark, data_dir):
    return R.component_contributions(_scored(spark, data_dir))


def components_by_band_job(spark, data_dir):
    return R.components_by_band(_scored(spark, data_dir))


def showcase_examples_job(spark, data_dir):
    c = Corpus(spark, data_dir, signals=False, extra=(*EXPORTED, "has_meaningful_text"))
    texts = ("original_text", "english_keywords")
    return R.showcase_examples(c.scored_view.drop(*texts), c.vocab, texts=c.features_stored.select("post_id", *texts))


def case_studies_job(spark, data_dir):
    c = Corpus(spark, data_dir)
    return R.case_studies(c.scored, c.coordination)


def top_risk_posts_job(spark, data_dir):
    s = Corpus(spark, data_dir).scored
    return (R.top_risk_posts(s).withColumn("variant", F.lit("top_score"))
            .unionByName(R.top_risk_posts(s, min_chars=20).withColumn("variant", F.lit("min_20_chars"))))


def leaderboards_job(spark, data_dir):
    return R.leaderboards(_scored_stored(spark, data_dir))


def _summary_row(corpus: Corpus, hourly: DataFrame, bursts: DataFrame) -> DataFrame:
    """One row: band counts and shares, burst count and the top ten of the main reports."""
    s = corpus.scored
    counts = s.agg(F.count(F.lit(1)).alias("sample_count"), F.count_if(R.suspicious()).alias("suspicious_count"),
                   F.count_if(R.high()).alias("high_risk_count"), F.count_if(R.review()).alias("review_count"))
    counts = counts.withColumns({"suspicious_share": F.col("suspicious_count") / F.greatest("sample_count", F.lit(1)),
                                 "high_risk_share": F.col("high_risk_count") / F.greatest("sample_count", F.lit(1))})

    def top10(df, name):
        return df.limit(10).agg(F.collect_list(F.struct(*df.columns)).alias(name))

    campaign = bursts.filter(F.col("burst_label") == "Campaign Burst")
    parts = [
        counts,
        campaign.agg(F.count(F.lit(1)).alias("temporal_burst_count")),
        top10(R.language_platform_map(s, 10), "top_language_platform"),
        top10(R.language_share(s, 10), "top_language_manipulative"),
        top10(R.risk_segments(s, 10), "top_segments"),
        top10(corpus.coordination.orderBy(F.col("cluster_confidence_score").desc(), F.col("coordination_risk").desc(),
                                          F.col("cluster_size").desc(), "narrative_signature")
              .select("narrative_signature", "coordination_risk", "cluster_confidence_score", "cluster_size",
                      "cluster_author_nunique", "cluster_platform_nunique", "cluster_window_hours"), "top_clusters"),
        top10(R.top_authors(s, 10).select("rank", "author_hash", "author_risk", "sample_posts", "high_posts", "avg_risk"),
              "top_authors"),
        top10(R.platform_index(s, 10), "top_platform_normalized"),
        top10(campaign.orderBy(F.col("burst_score").desc(), "hour"), "top_temporal_bursts"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)  # every part is a single row
    return out


def run_summary_job(spark, data_dir):
    c = Corpus(spark, data_dir, signals=False, extra=("original_text",))
    hourly = R.hourly_risk(c.scored)
    return _summary_row(c, hourly, R.burst_windows(hourly))


def evidence_scorecard(corpus: Corpus, scenarios_passed: DataFrame | None) -> DataFrame:
    """Ten headline metrics as (metric, value, detail) rows."""
    s = corpus.scored
    strong = R._strong(corpus.vocab)
    nonempty = ~F.array_contains("reason_codes", "EMPTY_TEXT")
    a = s.agg(F.count(F.lit(1)).alias("rows"), F.count_if(R.suspicious()).alias("susp"), F.count_if(R.high()).alias("high"),
              F.count_if(R.high() & nonempty).alias("high_ne"), F.count_if(R.high() & strong).alias("high_strong"),
              F.count_if(R.high() & strong & nonempty).alias("high_both"))
    plat = (R.platform_index(s).filter(F.col("sufficient_sample"))
            .orderBy(F.col("platform_normalized_risk_index").desc(), "platform_domain").limit(1)
            .agg(F.max("platform_normalized_risk_index").alias("pidx"), F.max("platform_domain").alias("pname")))
    seg = R.risk_segments(s, 1).agg(F.max("suspicious_posts").alias("seg"),
                                    F.max(F.concat_ws(" | ", "language", "platform_domain", "primary_theme")).alias("segname"))
    conf = R.confident_clusters(corpus.coordination).agg(F.count(F.lit(1)).alias("conf"))
    row = a.crossJoin(plat).crossJoin(seg).crossJoin(conf)  # single rows
    if scenarios_passed is not None:
        row = row.crossJoin(scenarios_passed.agg(F.count_if("passed").alias("scen_ok"), F.count(F.lit(1)).alias("scen_n")))
    else:
        row = row.withColumns({"scen_ok": F.lit(None).cast("long"), "scen_n": F.lit(None).cast("long")})

    def share(n, d):
        return F.col(n) / F.greatest(F.col(d), F.lit(1))

    metrics = [
        ("rows_scored", F.col("rows").cast("double"), F.lit(None).cast("string")),
        ("review_or_high_posts", F.col("susp").cast("double"), F.format_number(share("susp", "rows") * 100, 3)),
        ("high_posts", F.col("high").cast("double"), F.format_number(share("high", "rows") * 100, 3)),
        ("high_non_empty_share", share("high_ne", "high"), F.lit(None).cast("string")),
        ("high_strong_reason_share", share("high_strong", "high"), F.lit(None).cast("string")),
        ("high_strong_and_non_empty", F.col("high_both").cast("double"), F.lit(None).cast("string")),
        ("top_platform_risk_index", F.col("pidx"), F.col("pname")),
        ("largest_suspicious_segment", F.col("seg").cast("double"), F.col("segname")),
        ("confident_clusters", F.col("conf").cast("double"), F.lit(None).cast("string")),
        ("scenarios_passed", F.col("scen_ok").cast("double"), F.col("scen_n").cast("string")),
    ]
    return row.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value"), d.alias("detail"))
                                         for m, v, d in metrics])))


def evidence_scorecard_job(spark, data_dir):
    from lurelens.plans.inference_jobs import scenario_check_job
    return evidence_scorecard(_counted(spark, data_dir), scenario_check_job(spark, data_dir))


def corpus_scoring_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score the whole posts table, build and save author and cluster profiles, train
    and save the text model, and write every report. Returns a manifest of
    (artifact, rows, path)."""
    from lurelens.plans.inference_jobs import scenario_results

    corpus = Corpus(spark, data_dir)
    out = output_dir or new_work_dir(spark, "corpus_run")
    corpus.store_features()
    stores.save_context(corpus.author_profiles, corpus.coordination, out)
    weights, meta = train_text_model(corpus)
    stores.save_model(spark, weights, meta, out)
    s, v = corpus.scored, corpus.vocab
    hourly = R.hourly_risk(s)
    reports = {
        "scored_export": R.export_view(s),
        "presentation_examples": R.showcase_examples(s, v),
        "risk_map_language_platform": R.language_platform_map(s),
        "language_manipulative_share": R.language_share(s),
        "top_risk_segments": R.risk_segments(s),
        "top_coordination_clusters": corpus.coordination.orderBy(
            F.col("cluster_confidence_score").desc(), F.col("coordination_risk").desc(), F.col("cluster_size").desc(),
            "narrative_signature").limit(100).drop("coordination_reason_codes"),
        "top_risk_authors": R.top_authors(s),
        "platform_normalized_risk": R.platform_index(s),
        "time_spikes": hourly,
        "temporal_burst_windows": R.burst_windows(hourly),
        "case_studies": R.case_studies(s, corpus.coordination),
        "risk_funnel": R.risk_funnel(s, v),
        "reason_breakdown": R.reason_breakdown(s),
        "trigger_breakdown": R.trigger_breakdown(s, v),
        "evidence_quality": R.evidence_quality(s, v),
        "score_histogram": R.score_histogram(s, 40),
        "risk_heatmap": R.risk_heatmap(s),
        "feature_contribution_summary": R.content_contributions(s),
        "component_contribution_summary": R.component_contributions(s),
        "components_by_band": R.components_by_band(s),
        "band_distribution": R.band_distribution(s),
        "leaderboards": R.leaderboards(s),
        "top_risk_posts": R.top_risk_posts(s),
        "evidence_scorecard": evidence_scorecard(corpus, scenario_results(spark, data_dir, stores.load_context(spark, out))),
    }
    manifest = []
    for name, df in reports.items():
        path = f"{out}/reports/{name}"
        df.write.mode("overwrite").parquet(path)
        manifest.append((name, spark.read.parquet(path).count(), path))
    summary = _summary_row(corpus, hourly, R.burst_windows(hourly))
    summary.select(F.to_json(F.struct(*summary.columns)).alias("json")).coalesce(1).write.mode("overwrite").text(
        f"{out}/run_summary")
    manifest.append(("run_summary", 1, f"{out}/run_summary"))
    meta_json = json.dumps({**meta, "hash_dim": NLP_HASH_DIM}, sort_keys=True)
    manifest.append(("nlp_text_model_metadata", 1, meta_json))
    return spark.createDataFrame(manifest, "artifact string, rows long, path string")
