"""Corpus scoring on a small made-up corpus with hand-worked expectations."""

import pytest
from pyspark.sql import functions as F

from lurelens.plans.corpus import Corpus

SPAM = "BUY NOW!!! BUY NOW!!! #deal #promo https://promo.example.com/x"
KW = "buy, free, promo, deal"
COLUMNS = ("post_id long, original_text string, english_keywords string, sentiment double, main_emotion string, "
           "primary_theme string, language string, url string, author_hash string, date string")


def ten_row_corpus():
    # Made-up posts: one civic notice, a four-account spam campaign, a birthday greeting
    # posted by four accounts, and an empty post with no metadata.
    rows = [(1, "The community centre opens the new library wing on Saturday morning for all residents.",
             "library, community, residents", 0.2, "Joy", "local", "en", "forum.example", "civic1", "2024-11-24T10:00:00Z")]
    hosts = ["a.example", "b.example", "c.example", "a.example"]
    for i in range(4):
        rows.append((2 + i, SPAM, KW, 0.95, "Joy", "ads", "en", hosts[i], f"spam{i}", f"2024-11-24T10:0{i + 1}:00Z"))
    for i in range(4):
        rows.append((6 + i, "Happy birthday to my dear friend, have a wonderful day!", "happy birthday, birthday, happy",
                     0.4, "Joy", "life", "en", f"h{i}.example", f"fam{i}", f"2024-11-24T11:0{i}:00Z"))
    rows.append((10, "", "", 0.0, None, None, "en", "", "", ""))
    return rows


@pytest.fixture(scope="module")
def scored(spark, vocab):
    posts = spark.createDataFrame(ten_row_corpus() + [ten_row_corpus()[1]], COLUMNS)  # one delivered twice
    corpus = Corpus(spark, "unused", posts=posts)
    corpus.__dict__["vocab"] = vocab
    return {r.post_id: r for r in corpus.scored.collect()}


def test_one_row_per_post(scored):
    assert sorted(scored) == list(range(1, 11))


def test_scores_in_range(scored):
    for r in scored.values():
        assert 0.0 <= r.risk_score <= 1.0
        assert r.risk_band in ("Low", "Review", "High")
        assert len(r.reason_codes) <= 8


def test_spam_campaign(scored):
    for pid in range(2, 6):
        r = scored[pid]
        assert r.content_risk == pytest.approx(0.82)
        assert r.coordination_risk == pytest.approx(0.8625)
        assert r.cluster_confidence_score == pytest.approx(0.8725)
        assert r.risk_score == pytest.approx(0.84125)
        assert r.label == "Manipulative"
        assert "COORDINATED_NARRATIVE_CLUSTER" in r.reason_codes


def test_birthday_cluster_is_not_coordination(scored):
    for pid in range(6, 10):
        assert scored[pid].coordination_risk == 0.0


def test_civic_and_empty(scored):
    assert scored[1].label == "Organic"
    assert scored[10].risk_score == pytest.approx(0.92)
    assert scored[10].reason_codes[0] == "EMPTY_TEXT"
    assert "LOW_OVERALL_RISK" in scored[1].reason_codes or "LOW_CONTENT_RISK" in scored[1].reason_codes


def test_reasons_are_distinct_and_ordered(scored):
    for r in scored.values():
        assert len(set(r.reason_codes)) == len(r.reason_codes)
        head = [c for c in r.reason_codes if c in r.content_reason_codes]
        assert head == [c for c in r.content_reason_codes if c in r.reason_codes][:len(head)]


def test_content_parts_add_up(spark, vocab):
    from lurelens.operators.reports import content_contribution_items

    posts = spark.createDataFrame(ten_row_corpus(), COLUMNS)
    corpus = Corpus(spark, "unused", posts=posts)
    corpus.__dict__["vocab"] = vocab
    s = corpus.scored
    items = content_contribution_items(s)
    total = items[0][3]
    for _, _, _, v in items[1:]:
        total = total + v
    for r in s.select("content_risk", F.least(F.greatest(total, F.lit(0.0)), F.lit(1.0)).alias("t")).collect():
        assert r.t == pytest.approx(r.content_risk, abs=1e-12)
