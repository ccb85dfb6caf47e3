"""Report aggregations, checked against hand-worked tables and numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lurelens.operators import reports as R
from lurelens.operators.reports import band_distribution, burst_windows, score_histogram


def test_burst_windows_match_numpy(spark):
    rows = [(f"2024-11-20 {h:02d}:00:00", p, s, hi) for h, (p, s, hi) in
            enumerate([(120, 10, 4), (130, 12, 5), (110, 60, 40), (140, 11, 3), (50, 20, 10)])]
    df = spark.createDataFrame(rows, "h string, posts long, suspicious_posts long, high_posts long") \
        .select(F.to_timestamp("h").alias("hour"), "posts", "suspicious_posts", "high_posts") \
        .withColumn("suspicious_share", F.col("suspicious_posts") / F.col("posts"))
    got = burst_windows(df).collect()
    s = np.array([r[2] / r[1] for r in rows])
    h = np.array([r[3] / r[1] for r in rows])
    zs, zh = (s - s.mean()) / s.std(), (h - h.mean()) / h.std()
    for i, r in enumerate(got):
        assert r.burst_score == pytest.approx(max(zs[i], zh[i]))
        expected = "Campaign Burst" if max(zs[i], zh[i]) >= 2 and rows[i][1] >= 100 else "Normal"
        assert r.burst_label == expected


def test_histogram_and_bands(spark):
    df = spark.createDataFrame([(0.0, "Low"), (0.5, "Review"), (1.0, "High"), (0.999, "High")], "risk_score double, risk_band string")
    hist = {r.bin: r.posts for r in score_histogram(df, 40).collect()}
    assert len(hist) == 40 and hist[0] == 1 and hist[20] == 1 and hist[39] == 2 and sum(hist.values()) == 4
    bands = {r.risk_band: (r.posts, r.share) for r in band_distribution(df).collect()}
    assert bands == {"Low": (1, 0.25), "Review": (1, 0.25), "High": (2, 0.5)}
    empty = band_distribution(df.filter("false")).collect()
    assert [r.posts for r in empty] == [0, 0, 0]


@pytest.fixture(scope="module")
def six_posts(spark):
    # Made-up scored posts: (language, platform, theme, author, hour, band, score, reasons).
    rows = [("en", "a.example", "ads", "u1", 1, "High", 0.9, ["SPAM", "LINK"]),
            ("en", "a.example", "ads", "u1", 1, "Review", 0.5, ["SPAM"]),
            ("de", "b.example", "ads", "u2", 1, "High", 0.8, ["LINK"]),
            ("de", "a.example", "life", "u3", 2, "High", 1.0, ["EMPTY_TEXT"]),
            ("fr", "b.example", "life", "", 2, "Low", 0.1, ["LOW"]),
            ("fr", "b.example", "life", "u3", None, "Low", 0.3, [])]
    df = spark.createDataFrame(rows, "language string, platform_domain string, primary_theme string, author_hash string, h int, risk_band string, risk_score double, reason_codes array<string>")
    return df.withColumn("date_ts", F.timestamp_seconds(F.col("h") * 3600 + 1799)).withColumn("narrative_signature", F.col("primary_theme"))


def test_language_platform_map_orders_ties_by_average_risk(six_posts):
    got = [(r.language, r.platform_domain, r.suspicious_posts, r.high_posts, r.review_posts, r.max_risk) for r in R.language_platform_map(six_posts).collect()]
    assert got == [("en", "a.example", 2, 1, 1, 0.9), ("de", "a.example", 1, 1, 0, 1.0), ("de", "b.example", 1, 1, 0, 0.8)]
    assert [r["rank"] for r in R.language_platform_map(six_posts, 2).collect()] == [1, 2]


def test_risk_segments(six_posts):
    first = R.risk_segments(six_posts).first()
    assert (first.language, first.platform_domain, first.primary_theme, first.suspicious_posts, first.unique_authors) == ("en", "a.example", "ads", 2, 1)
    assert first.avg_risk == pytest.approx(0.7)


def test_hourly_risk_leaves_out_undated_posts(six_posts):
    got = [(r.posts, r.suspicious_posts, r.high_posts, r.suspicious_share) for r in R.hourly_risk(six_posts).collect()]
    assert got == [(3, 3, 2, 1.0), (2, 1, 1, 0.5)]


def test_reason_breakdown_counts_every_code(six_posts):
    assert [tuple(r) for r in R.reason_breakdown(six_posts).collect()] == [("LINK", 2), ("EMPTY_TEXT", 1), ("SPAM", 1)]
    assert ("SPAM", 2) in [tuple(r) for r in R.reason_breakdown(six_posts, where=None).collect()]
    assert [r.reason_code for r in R.reason_breakdown(six_posts, exclude=("LINK",), top=1).collect()] == ["EMPTY_TEXT"]


def test_risk_heatmap_fills_pairs_without_posts(six_posts):
    got = {(r.language, r.platform_domain): r.suspicious_posts for r in R.risk_heatmap(six_posts).collect()}
    assert got == {("en", "a.example"): 2, ("en", "b.example"): 0, ("de", "a.example"): 1, ("de", "b.example"): 1}
