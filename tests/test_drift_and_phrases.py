"""Feed drift, campaign phrases and exact median gaps against plain Python versions."""

import datetime as dt
import math
import random
import re
import statistics

import pytest

from lurelens.operators.authors import author_gaps
from lurelens.operators.drift import MEASURES, feed_drift, value_counts

MEASURED = ", ".join(f"{m} int" for m in MEASURES)


def test_drift_is_the_largest_gap_between_shares(spark):
    r = random.Random(3)
    posts = [tuple(r.choice([0, 1, 2, 3, 8, 50]) for _ in MEASURES) for _ in range(90)]
    feed = [(dt.date(2024, 11, 1 + r.randint(0, 2)), *(r.choice([0, 2, 4, 7, 60]) for _ in MEASURES)) for _ in range(40)] + [(dt.date(2024, 12, 1), *[1000] * len(MEASURES))]
    corpus = value_counts(spark.createDataFrame(posts, MEASURED))
    by_day = value_counts(spark.createDataFrame(feed, "day date, " + MEASURED), "day")
    found = {(row.day, row.measure): row for row in feed_drift(by_day, corpus).collect()}
    assert len(found) == len({row[0] for row in feed}) * len(MEASURES)
    for (day, measure), row in found.items():
        k = MEASURES.index(measure)
        old, new = [p[k] for p in posts], [m[k + 1] for m in feed if m[0] == day]
        apart = max(abs(sum(x <= v for x in new) / len(new) - sum(x <= v for x in old) / len(old)) for v in {*old, *new})
        assert row.messages == len(new)
        assert (row.feed_mean, row.corpus_mean, row.distance) == pytest.approx((statistics.mean(new), statistics.mean(old), apart), abs=1e-9)
    assert found[dt.date(2024, 12, 1), "word_count"].distance == 1.0
    alone = feed_drift(by_day, corpus.limit(0)).first()
    assert (alone.corpus_mean, alone.distance) == (None, None) and alone.messages > 0
    assert feed_drift(by_day.limit(0), corpus).count() == 0


def made_up_posts():
    """Made-up campaigns that share phrases, one of them with a third of all posts, among ordinary posts."""
    r, rows = random.Random(5), []
    texts = ["Golden tickets for ALL members, join today", "gölden tickets, for all!", "verify your wallet: golden tickets https://a.example", "a quiet day", "", None, "golden", "x y x y x"]
    for n in range(9):
        for k in range(60 if n == 0 else r.randint(2, 12)):
            hour = k % 20 if n % 3 else k * 40
            when = (dt.datetime(2024, 11, 10) + dt.timedelta(hours=hour)).isoformat() + "Z"
            rows.append((len(rows), r.choice(texts), f"topic {n},campaign {n}", 0.1, None, "t", "en", "a.example", f"u{r.randint(0, 9)}", when))
    return rows + rows[:20]


def test_median_gap_is_exact_over_all_ranges(spark):
    r, times = random.Random(8), {}
    for a in range(60):
        step = r.choice([1, 1000, 2 ** 18, 10 ** 6, 2 ** 36, 10 ** 12])  # microseconds
        t, times[f"a{a}"] = 1_600_000_000_000_000, []
        for _ in range(r.choice([1, 2, 3, 4, 50, 301])):
            times[f"a{a}"].append(t)
            t += r.choice([0, step, r.randint(0, 3 * step)])
    rows = [(a, t) for a, ts in times.items() for t in ts] + [("undated", None), ("", 5)]
    r.shuffle(rows)
    posts = spark.createDataFrame(rows, "author_hash string, t long").selectExpr("author_hash", "timestamp_micros(t) date_ts")
    found = {g.author_hash: (g.author_median_gap_seconds, g.author_burst_pairs) for g in author_gaps(posts).collect()}
    gaps = {a: [y - x for x, y in zip(ts, ts[1:])] for a, ts in times.items()} | {"undated": []}
    assert found == {a: (pytest.approx(statistics.median(g) / 1e6, rel=1e-12) if g else None, sum(x <= 300_000_000 for x in g)) for a, g in gaps.items()}
