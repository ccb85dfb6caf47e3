"""A full run over a small data folder: what it saves, and the jobs that build on it."""

import json
import statistics
from collections import Counter, defaultdict

import pytest

from lurelens.plans import inference_jobs as I
from lurelens.plans import post_jobs, report_jobs
from lurelens.plans.corpus import cached_vocabulary
from lurelens.sources import stores


@pytest.fixture(scope="module")
def run(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("run"))
    manifest = {x.artifact: (x.rows, x.path) for x in report_jobs.corpus_scoring_run(spark, small_dir, out).collect()}
    return out, manifest, [x.asDict() for x in spark.read.parquet(f"{out}/reports/scored_export").collect()]


def test_every_report_is_written_and_counts_the_same_posts(spark, small_dir, run):
    out, manifest, posts = run
    assert len(manifest) == 26 and len(posts) == len({x.post_id for x in spark.read.parquet(f"{small_dir}/posts.parquet").select("post_id").collect()})
    bands = Counter(p["risk_band"] for p in posts)
    reports = {name: spark.read.parquet(path).collect() for name, (_, path) in manifest.items() if path.startswith(f"{out}/reports")}
    assert all(len(reports[name]) == manifest[name][0] for name in reports)
    assert {x.risk_band: x.posts for x in reports["band_distribution"]} == {b: bands[b] for b in ("Low", "Review", "High")}
    assert sum(x.posts for x in reports["score_histogram"]) == sum(x.posts for x in reports["platform_normalized_risk"]) == len(posts)
    summary = json.loads(spark.read.text(f"{out}/run_summary").first()[0])
    assert (summary["sample_count"], summary["high_risk_count"], summary["review_count"]) == (len(posts), bands["High"], bands["Review"])
    score = {x.metric: x.value for x in reports["evidence_scorecard"]}
    full = [p for p in posts if p["risk_band"] == "High" and "EMPTY_TEXT" not in p["reason_codes"].split(";")]
    assert len(score) == 10 and score["high_posts"] == bands["High"] and score["high_non_empty_share"] == pytest.approx(len(full) / bands["High"])
    assert summary["top_segments"][0]["suspicious_posts"] == score["largest_suspicious_segment"]


def test_model_store_never_keeps_an_older_model(spark, tmp_path):
    path = str(tmp_path)
    assert stores.load_model(spark, path) is None
    stores.save_model(spark, spark.createDataFrame([(3, 0.5), (7, -1.0)], "feature_id long, weight double"), {"trained": True, "scale": 1.5, "hash_dim": 16}, path)
    model = stores.load_model(spark, path)
    assert model.trained and model.scale == 1.5 and model.weights.tolist() == [0, 0, 0, 0.5, 0, 0, 0, -1.0] + [0] * 8
    stores.save_model(spark, None, {"trained": False}, path)
    assert not stores.load_model(spark, path).trained and spark.read.parquet(f"{path}/model_weights").count() == 0


def test_posts_by_reason_and_without_text(spark, small_dir, run):
    _, _, posts = run
    strong = set(cached_vocabulary(spark, small_dir).strong_codes)
    assert {x.post_id for x in report_jobs.filter_by_reason_job(spark, small_dir).collect()} == {p["post_id"] for p in posts if strong & set(p["reason_codes"].split(";"))}
    exported = {x.post_id: (x.reason_codes, x.original_text_preview) for x in report_jobs.export_scored_posts_job(spark, small_dir).collect()}
    assert exported == {p["post_id"]: (p["reason_codes"], p["original_text_preview"]) for p in posts} and any(text == "" for _, text in exported.values())
    empty = Counter((p["platform_domain"], p["language"]) for p in posts if p["stripped_char_len"] == 0)
    found = post_jobs.empty_text_anomalies_job(spark, small_dir).orderBy("rank").collect()
    assert [(x.platform_domain, x.language, x.empty_posts) for x in found] == [(*k, n) for k, n in sorted(empty.items(), key=lambda x: (-x[1], x[0]))[:10]]


def test_scenarios_and_upload_summaries(spark, small_dir):
    for x in I.scenario_check_job(spark, small_dir).collect():
        assert x.passed == ((x.risk_band == "Low") == (x.expected_behavior == "Low"))
    files = defaultdict(list)
    for x in I.score_csv_uploads_job(spark, small_dir).collect():
        files[x.file_id].append(x)
    labels = {(x.file_id, x.source_row): x.label for x in I.export_submission_job(spark, small_dir).collect()}
    for x in I.batch_summary_job(spark, small_dir).collect():
        rows = files.pop(x.file_id)
        scores, reasons = [r.risk_score for r in rows], Counter(c for r in rows for c in r.top_reasons.split(";") if c)
        assert (x.rows, x.high_count, x.manipulative_count, x.text_only_count) == (
            len(rows), sum(r.risk_band == "High" for r in rows), sum(r.label == "Manipulative" for r in rows), sum(r.evidence_level == "text_only" for r in rows))
        assert (x.mean_score, x.median_score, x.max_score) == (pytest.approx(statistics.mean(scores)), pytest.approx(statistics.median(scores)), max(scores))
        assert [(r.code, r.posts) for r in x.top_reasons] == sorted(reasons.items(), key=lambda r: (-r[1], r[0]))[:len(x.top_reasons)]
        assert all(labels[r.file_id, r.source_row] == pytest.approx(r.risk_score, abs=1e-4) for r in rows if r.source_column == "text")
    assert not files
