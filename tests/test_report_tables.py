"""Reports, profiles and labels against plain Python over a random table of scored posts."""

import datetime as dt
import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from lurelens.operators import reports as R
from lurelens.operators.authors import author_activity, author_reason_codes, author_totals
from lurelens.operators.textmodel import balanced_sample, pseudo_labels
from lurelens.sources.posts import dataset_profile, read_posts

SCHEMA = ("post_id long, language string, platform_domain string, primary_theme string, author_hash string, date_ts timestamp, narrative_signature string, signature_term_count int, "
          "is_weak boolean, has_meaningful_text boolean, stripped_char_len int, original_text string, english_keywords string, text_signature string, keyword_signature string, "
          "risk_score double, risk_band string, label string, organic_score double, content_risk double, author_risk double, coordination_risk double, author_available boolean, "
          "coordination_available boolean, reason_codes array<string>, author_volume_risk double, author_burst_risk double, author_repeat_risk double, "
          "author_low_theme_diversity_risk double, author_post_count_full long, cluster_size long, cluster_author_nunique long, cluster_platform_nunique long, "
          "cluster_window_hours double, cluster_confidence_score double, cluster_content_similarity double, urgency_bait_count int, fomo_trigger_count int, "
          "loss_aversion_trigger_count int, social_proof_trigger_count int, authority_impersonation_count int")
CODES = ["EMPTY_TEXT", "LOW_CONTENT_RISK", "FINANCIAL_OR_CRYPTO_BAIT", "FOMO_TRIGGER", "AUTHORITY_IMPERSONATION", "ENGAGEMENT_OR_LINK_BAIT", "PUNCTUATION_BURST"]


def made_up_scores(n=1500):
    r, rows = random.Random(11), []
    for i in range(n):
        c, a, k = (round(r.random() ** 0.7, 2) for _ in range(3))
        a_on, k_on = r.random() < 0.7, r.random() < 0.4
        k = k if k_on else 0.0
        score = (0.35 * c + 0.3 * a * a_on + 0.35 * k * k_on) / (0.35 + 0.3 * a_on + 0.35 * k_on)
        score = max(score, 0.68 if k >= 0.8 else 0, 0.66 if k >= 0.65 and c >= 0.35 else 0, 0.66 if a >= 0.8 and (c >= 0.35 or k >= 0.35) else 0)
        band = "High" if score >= 0.65 else "Review" if score >= 0.45 else "Low"
        author = r.choice(["", " ", "busy", "busy", *(f"u{j}" for j in range(60))])
        size = r.randint(0, 600)
        rows.append(dict(
            post_id=i, language=r.choice(["en"] * 5 + ["tr", "de"]), platform_domain=r.choice(["a"] * 9 + ["b"] * 3 + [f"p{r.randint(0, 9)}"]), primary_theme=r.choice("xyz"), author_hash=author,
            date_ts=dt.datetime(2024, 11, 20), narrative_signature=f"kw:n{r.randint(0, 80)}|x", signature_term_count=2, is_weak=r.random() < 0.2, has_meaningful_text=r.random() < 0.9,
            stripped_char_len=size, original_text="w" * size, english_keywords="", text_signature=r.choice("abc"), keyword_signature=r.choice("de"), risk_score=score, risk_band=band,
            label="Manipulative" if band == "High" else "Organic", organic_score=1 - score, content_risk=c, author_risk=a, coordination_risk=k, author_available=a_on, coordination_available=k_on,
            reason_codes=r.sample(CODES, r.randint(1, 3)), author_volume_risk=0.1, author_burst_risk=0.2, author_repeat_risk=0.3, author_low_theme_diversity_risk=0.4, author_post_count_full=3,
            cluster_size=4, cluster_author_nunique=3, cluster_platform_nunique=2, cluster_window_hours=r.choice([None, 5.0, 90.0]), cluster_confidence_score=0.5, cluster_content_similarity=1.0,
            urgency_bait_count=r.randint(0, 1), fomo_trigger_count=r.randint(0, 2), loss_aversion_trigger_count=0, social_proof_trigger_count=r.randint(0, 1), authority_impersonation_count=0))
    return rows


ROWS = made_up_scores()


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("scored") / "posts")
    spark.createDataFrame([tuple(r.values()) for r in ROWS], SCHEMA).repartition(4).write.parquet(path)
    return spark.read.parquet(path)


def grouped(*keys, rows=ROWS):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys)].append(r)
    return groups


def bands(rows):
    c = Counter(r["risk_band"] for r in rows)
    return c["High"], c["Review"]


def mean(rows, column="risk_score"):
    return pytest.approx(sum(r[column] for r in rows) / len(rows))


def test_language_share(scored):
    wanted = []
    for (language,), g in grouped("language").items():
        high, review = bands(g)
        wanted.append((-high, -high / len(g), language, (len(g), high, review, high + review, mean(g), pytest.approx(high / len(g)), pytest.approx((high + review) / len(g)))))
    assert [(x[0], tuple(x)[1:8]) for x in R.language_share(scored).collect()] == [(w[2], w[3]) for w in sorted(wanted, key=lambda w: w[:3])]


def test_triggers_and_reasons(scored, vocab):
    found = {x.trigger: x.posts for x in R.trigger_breakdown(scored, vocab).collect()}
    assert found == {g.name: sum(r[f"{g.name}_count"] > 0 and r["risk_band"] != "Low" for r in ROWS) for g in vocab.trigger_groups} and 0 in found.values()


def test_labels_and_balanced_sample(scored, vocab):
    strong, wanted = set(vocab.strong_codes), {}
    for r in ROWS:
        codes = set(r["reason_codes"])
        if r["stripped_char_len"] >= 35 and r["has_meaningful_text"]:
            if r["risk_score"] >= 0.65 and codes & strong and "EMPTY_TEXT" not in codes:
                wanted[r["post_id"]] = 1
            elif r["risk_score"] <= 0.2 and "LOW_CONTENT_RISK" in codes and not codes & strong:
                wanted[r["post_id"]] = 0
    labelled = pseudo_labels(scored, vocab)
    assert {x.post_id: x.label for x in labelled.collect()} == wanted
    least = min(Counter(wanted.values()).values())
    sample, plan = balanced_sample(labelled, seed=5, max_per_class=least - 1, min_per_class=2)
    order = sorted(wanted, key=lambda i: hashlib.md5(f"5:{i}".encode()).hexdigest())
    assert {x.post_id for x in sample.collect()} == {i for c in (0, 1) for i in [i for i in order if wanted[i] == c][:least - 1]} and plan.trained
    nothing, plan = balanced_sample(labelled, min_per_class=least + 1)
    assert not plan.trained and nothing.count() == 0


def test_author_counts_and_reasons(scored, spark):
    found = {x[0]: tuple(x)[1:] for x in author_activity(scored).collect()}
    columns = ("platform_domain", "primary_theme", "language", "text_signature", "keyword_signature")
    assert found == {a: (len(g), *(len({r[c] for r in g}) for c in columns)) for (a,), g in grouped("author_hash").items() if a}
    raw = [(1, "a", "U", None, "en"), (1, "a", "U", None, "en"), (2, "a", "u", "t", "EN"), (3, None, "u", "t", "en"), (4, "", "u", "t", "en"), (5, " ", None, "t", "en")]
    totals = author_totals(spark.createDataFrame(raw, "post_id long, author_hash string, url string, primary_theme string, language string"))
    assert {tuple(x) for x in totals.collect()} == {("a", 2, 2, 1, 2), (" ", 1, 0, 1, 1)}
    risks = [(0.6, 0.4, 0.5, 0.7, 0.1), (0.59, 0.39, 0.49, 0.69, 0.65), (0.59, 0.39, 0.49, 0.69, 0.64), (0.1, 0.9, 0.1, 0.1, 0.9)]
    codes = spark.createDataFrame(risks, "author_volume_risk double, author_burst_risk double, author_repeat_risk double, author_low_theme_diversity_risk double, author_risk double")
    assert [x[0] for x in codes.select(author_reason_codes()).collect()] == [
        ["HIGH_AUTHOR_VOLUME", "BURST_POSTING_WITHIN_5_MIN", "AUTHOR_REPEATS_TEXT_OR_KEYWORDS", "LOW_AUTHOR_TOPIC_DIVERSITY"], ["HIGH_AUTHOR_RISK"], [], ["BURST_POSTING_WITHIN_5_MIN"]]


def test_reading_and_profiling_posts(spark, tmp_path):
    folder = str(tmp_path)
    rows = spark.createDataFrame([("2024-11-20T02:00:00+03:00", 1), ("N/A", 1), ("2024-11-21", 2), (None, 3)], "date string, post_id long")
    rows.write.parquet(os.path.join(folder, "posts.parquet"))
    posts = read_posts(spark, folder)
    assert posts.columns[0] == "post_id" and posts.count() == 4 and posts.where("url is null and sentiment is null").count() == 4
    x = dataset_profile(posts).selectExpr("row_count", "string(min_date)", "string(max_date)").first()
    assert tuple(x) == (4, "2024-11-19 23:00:00", "2024-11-21 00:00:00")
