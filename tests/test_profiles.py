"""Author and narrative profiles against brute-force versions and known values."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lurelens.operators.authors import author_gaps, author_risk
from lurelens.operators.narratives import coordinated_clusters, coordination_risk, narrative_clusters


def test_author_gaps_match_pandas(spark):
    rng = np.random.default_rng(7)
    rows = []
    base = pd.Timestamp("2024-11-20T00:00:00")
    for a in range(6):
        n = int(rng.integers(1, 40))
        offs = np.sort(rng.integers(0, 3 * 3600, n))
        for k, o in enumerate(offs):
            ts = None if (a == 5 or k % 7 == 3) else (base + pd.Timedelta(seconds=int(o))).to_pydatetime()
            rows.append((f"author{a}", ts))
    rows.append(("", base.to_pydatetime()))
    df = spark.createDataFrame(rows, "author_hash string, date_ts timestamp")
    got = {r.author_hash: r for r in author_gaps(df).collect()}
    pdf = pd.DataFrame(rows, columns=["a", "t"])
    pdf = pdf[pdf.a != ""]
    for a, g in pdf.groupby("a"):
        t = g.t.dropna().sort_values()
        gaps = t.diff().dt.total_seconds().dropna()
        exp_med = float(gaps.median()) if len(gaps) else None
        assert got[a].author_burst_pairs == int((gaps <= 300).sum())
        if exp_med is None:
            assert got[a].author_median_gap_seconds is None
        else:
            assert abs(got[a].author_median_gap_seconds - exp_med) < 1e-9
    assert "" not in got and len(got) == 6


def test_author_gaps_cross_minute_boundaries(spark):
    rows = [("a", "2024-11-20 10:00:59"), ("a", "2024-11-20 10:01:00"), ("a", "2024-11-20 10:10:00"),
            ("a", "2024-11-20 10:10:00")]
    df = spark.createDataFrame(rows, "author_hash string, d string").select("author_hash", F.to_timestamp("d").alias("date_ts"))
    r = author_gaps(df).first()
    assert r.author_burst_pairs == 2  # 1 s and 0 s; 540 s is not a burst
    assert r.author_median_gap_seconds == 1.0


def test_author_gaps_of_authors_spread_over_many_tasks(spark):
    times = {"busy": [7 * i * i for i in range(60)] + [0, 0], "calm": [5, 1000], "once": [3]}
    df = spark.createDataFrame([(a, t) for a, ts in times.items() for t in ts], "author_hash string, t long").selectExpr("author_hash", "timestamp_seconds(t) date_ts")
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.author_hash: (r.author_median_gap_seconds, r.author_burst_pairs) for r in author_gaps(df).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    gaps = np.diff(sorted(times["busy"]))
    assert got == {"busy": (float(np.median(gaps)), int((gaps <= 300).sum())), "calm": (995.0, 0), "once": (None, 0)}


def test_author_risk_blend(spark):
    activity = spark.createDataFrame(
        [("a", 10, 1, 2, 1, 1, 1), ("b", 1, 1, 1, 1, 1, 1), ("c", 2, 1, 1, 1, 2, 2), ("d", 3, 2, 3, 1, 3, 3)],
        "author_hash string, author_post_count_sample long, author_url_nunique long, author_theme_nunique long, "
        "author_language_nunique long, author_text_signature_nunique long, author_keyword_signature_nunique long")
    gaps = spark.createDataFrame([("a", 10.0, 9), ("b", None, 0), ("c", 500.0, 0), ("d", 100.0, 2)],
                                 "author_hash string, author_median_gap_seconds double, author_burst_pairs long")
    got = {r.author_hash: r for r in author_risk(activity, gaps).collect()}
    counts = np.array([10, 1, 2, 3], dtype=float)
    lo = max(np.percentile(counts, 75), 1.0)
    hi = max(np.percentile(counts, 95), lo + 1.0)
    vol = min(max((10 - lo) / (hi - lo), 0), 1)
    exp_a = min(max(0.35 * vol + 0.25 * 1.0 + 0.25 * 0.9 + 0.15 * 0.8, 0), 1)
    assert abs(got["a"].author_risk - exp_a) < 1e-12
    assert abs(got["c"].author_risk - 0.6 * min(max(0.35 * 0 + 0.25 * 0 + 0.25 * 0 + 0.15 * 0.5, 0), 1)) < 1e-12
    for r in got.values():
        assert 0 <= r.author_risk <= 1


def _cluster_rows(size, authors, platforms, terms, hours):
    sig = "kw:" + "|".join(f"t{i}" for i in range(terms))
    rows = []
    for i in range(size):
        minutes = 0 if i == 0 else (hours * 60 if i == size - 1 else 0)
        rows.append((len(rows), sig, f"a{i % authors}", f"p{i % platforms}.example", "en", "news",
                     pd.Timestamp("2024-11-20") + pd.Timedelta(minutes=minutes), terms, False, f"text {i}"))
    return rows


def test_coordination_golden_values(spark):
    # Known cluster figures with the size bound p = 4.
    cases = [(8, 8, 1, 3, 0.323056, 0.850000, 0.940000), (6, 6, 1, 2, 70.734444, 0.783457, 0.753642),
             (4, 3, 2, 3, 71.817778, 0.657959, 0.597397), (4, 3, 3, 2, 48.678333, 0.723311, 0.615777)]
    for size, authors, platforms, terms, hours, risk, conf in cases:
        rows = _cluster_rows(size, authors, platforms, terms, hours)
        rows += [(1000 + i, f"kw:solo{i}|x", "z", "q.example", "en", "news", None, 2, False, "s") for i in range(30)]
        df = spark.createDataFrame([(r[0], r[1], r[2], r[3], r[4], r[5], r[6].to_pydatetime() if r[6] is not None else None,
                                     r[7], r[8], r[9]) for r in rows],
                                   "post_id long, narrative_signature string, author_hash string, platform_domain string, "
                                   "language string, primary_theme string, date_ts timestamp, signature_term_count int, "
                                   "is_weak boolean, original_text string")
        out = coordination_risk(narrative_clusters(df)).collect()
        assert len(out) == 1
        assert abs(out[0].coordination_risk - risk) < 1e-5, (size, out[0].coordination_risk, risk)
        assert abs(out[0].cluster_confidence_score - conf) < 1e-5


def test_narrative_clusters_example_and_authors(spark):
    rows = [(3, "kw:a|b", " ", "p.example", None, "  third  "), (1, "kw:a|b", "x", "p.example", None, "  first text  "),
            (2, "kw:a|b", "X", "q.example", None, "second")]
    df = spark.createDataFrame(rows, "post_id long, narrative_signature string, author_hash string, platform_domain string, "
                                     "date_ts timestamp, original_text string") \
        .withColumns({"language": F.lit("en"), "primary_theme": F.lit("t"), "signature_term_count": F.lit(2),
                      "is_weak": F.lit(False)})
    r = narrative_clusters(df).first()
    assert r.cluster_size == 3 and r.cluster_author_nunique == 2 and r.cluster_platform_nunique == 2
    assert r.cluster_example_text == "first text" and r.cluster_window_hours == 0.0
    assert r.cluster_first_seen is None
    assert math.isclose(r.cluster_window_hours, 0.0)


def test_approx_cluster_authors_close_to_exact(spark, vocab):
    from lurelens.operators.narratives import approx_cluster_authors

    rows = []
    for k, authors in enumerate([3, 40, 400, 2500]):
        for i in range(authors * 2):
            rows.append((len(rows), f"kw:n{k}|x", f"a{i % authors}", "p", "en", "t", None, 2, False, "txt"))
    df = spark.createDataFrame(rows, "post_id long, narrative_signature string, author_hash string, platform_domain string, "
                                     "language string, primary_theme string, date_ts timestamp, "
                                     "signature_term_count int, is_weak boolean, original_text string")
    exact = {r.narrative_signature: r.cluster_author_nunique for r in narrative_clusters(df).collect()}
    for r in approx_cluster_authors(df).collect():
        e = exact[r.narrative_signature]
        assert e * 0.95 - 1 <= r.approx_author_nunique <= e * 1.05 + 1
        assert r.approx_author_nunique <= r.cluster_size


def test_coordinated_clusters_equal_those_of_all_clusters(spark):
    rows = []
    for name, size, weak in (("a", 9, False), ("b", 5, False), ("c", 4, True), ("d", 3, False), ("e", 1, False)):
        rows += [(len(rows) + i, f"kw:{name}|x|y", f"author{i}", f"p{i % 2}.example", "en", "news", (pd.Timestamp("2024-11-20") + pd.Timedelta(hours=i)).to_pydatetime(), 3, weak, f"text {i}") for i in range(size)]
    df = spark.createDataFrame(rows, "post_id long, narrative_signature string, author_hash string, platform_domain string, language string, primary_theme string, "
                                     "date_ts timestamp, signature_term_count int, is_weak boolean, original_text string")
    found = sorted(coordinated_clusters(df).collect())
    assert found == sorted(coordination_risk(narrative_clusters(df)).collect())
    assert [x.narrative_signature for x in found] == ["kw:a|x|y", "kw:b|x|y"]
