"""Post features from ``featurize`` against brute-force Python versions."""

import re
from collections import Counter

from pyspark.sql import functions as F

from lurelens.config import LINK_PATTERN
from lurelens.operators.content import featurize, score_content
from tests.test_text_functions import py_fold, py_normalize, py_trim

# Made-up posts covering odd shapes: empty, emoji, links, tags, runs, Turkish, capitals, long repeats.
POSTS = [
    (1, "", "", 0.0),
    (2, "🚀🔥💰", "crypto, crypto;  CRYPTO |wallet", 0.3),
    (3, "BUY NOW!!! BUY NOW!!! #deal #promo https://promo.example.com/x @friend", "buy, free, promo, deal", 0.95),
    (4, "sooooo good", "thanks", -0.2),
    (5, "Hemen katıl, pasif gelir ile kazanç! tıkla", "gelir/kazanç\tfırsat", None),
    (6, "The city council approved the new bus schedule, which starts on Monday morning.", "council, bus, city", 0.1),
    (7, "word " * 300 + "other words here", "a;bb;ccc;dddd;ccc;eeee;ffff;gggg;hhhh;iiii;jjjj", 1.5),
    (8, "account will be closed within 24 hours, verify your wallet; support team", "", float("nan")),
    (9, "happy birthday happy birthday", "happy birthday, birthday, happy", 0.4),
    (10, "aAaaa bbbbb", "x", 0.0),
]


def top_k(tokens, k):
    counts = Counter(tokens)
    first = {}
    for i, t in enumerate(tokens):
        first.setdefault(t, i)
    best = sorted(counts, key=lambda t: (-counts[t], first[t]))[:k]
    return "|".join(sorted(best))


def py_features(text, keywords, vocab):
    text = text or ""
    folded = py_fold(text)
    norm = py_normalize(folded)
    words = [t.lower() for t in re.findall(r"[A-Za-z0-9_$#@']+", folded)]
    ctoks = [t for t in re.findall(r"[A-Za-z0-9_']+", norm) if len(t) >= 3 and t not in vocab.stop_terms]
    kw_pieces = []
    for piece in re.split(r"[,;|/\n\t]+", py_fold(keywords)):
        p = re.sub(r" +", " ", re.sub(r"[^A-Za-z0-9_$#@' ]", " ", piece)).strip(" ")
        if len(p) >= 3 and p not in vocab.stop_terms:
            kw_pieces.append(p)
    counts = Counter(words)
    n = len(words)
    out = {
        "folded_text": folded,
        "normalized_text": norm,
        "word_count": n,
        "unique_word_count": len(counts),
        "repetition_ratio": (1 - len(counts) / n) if n else 0.0,
        "max_token_share": (max(counts.values()) / n) if n else 0.0,
        "call_to_action_count": sum(1 for w in words if w.strip("#@$") in vocab.action_terms),
        "text_signature": top_k(ctoks, 10),
        "keyword_signature": top_k(kw_pieces, 8),
        "url_count": len(re.findall("(?i)" + LINK_PATTERN, text)),
        "hashtag_count": len(re.findall(r"#\w+", text)),
        "mention_count": len(re.findall(r"@\w+", text)),
        "char_len": len(text),
        "stripped_char_len": len(py_trim(text)),
        "repeated_char_run": bool(re.search(r"([A-Za-z0-9])\1{4}", text)),
    }
    lex = {}
    for g in vocab.groups:
        c = 0
        for p in g.phrases:
            pat = r"(?<![A-Za-z0-9_])" + r"\s+".join(map(re.escape, p.split())) + r"(?![A-Za-z0-9_])"
            c += 1 if re.search(pat, folded, re.I) else 0
        if c:
            lex[g.name] = c
    out["group_counts"] = lex
    out["scam_signal_count"] = sum(lex.values())
    out["scam_signal_groups"] = len(lex)
    return out


def _features(spark, vocab):
    df = spark.createDataFrame(POSTS, "post_id long, original_text string, english_keywords string, sentiment double")
    return score_content(featurize(df, vocab), vocab)


def test_featurize_matches_python(spark, vocab):
    rows = {r.post_id: r.asDict() for r in _features(spark, vocab).collect()}
    for pid, text, kw, _ in POSTS:
        exp = py_features(text, kw, vocab)
        got = rows[pid]
        for k, v in exp.items():
            if isinstance(v, float):
                assert abs(got[k] - v) < 1e-12, (pid, k, got[k], v)
            else:
                assert got[k] == v, (pid, k, got[k], v)


def test_signatures_and_weakness(spark, vocab):
    rows = {r.post_id: r for r in _features(spark, vocab).collect()}
    assert rows[1].narrative_signature == "" and rows[1].is_weak
    assert rows[9].narrative_signature == "kw:birthday|happy|happy birthday" and rows[9].is_weak
    assert rows[6].narrative_signature == "kw:bus|city|council" and not rows[6].is_weak
    assert rows[6].signature_term_count == 3
    assert rows[2].keyword_signature == "crypto|wallet"


def test_content_risk_bounds_and_reasons(spark, vocab):
    rows = {r.post_id: r for r in _features(spark, vocab).collect()}
    for r in rows.values():
        assert 0.0 <= r.content_risk <= 1.0
    assert rows[1].content_risk == 0.92 and rows[1].content_reason_codes[0] == "EMPTY_TEXT"
    assert rows[3].content_risk == 0.82
    assert "REPEATED_CHARACTER_RUN" in rows[4].content_reason_codes and rows[4].content_risk >= 0.55
    assert "REPEATED_CHARACTER_RUN" in rows[10].content_reason_codes
    assert rows[8].content_risk == 0.72
    assert rows[6].content_reason_codes == ["LOW_CONTENT_RISK"]
    assert "VERY_LONG_TEXT" in rows[7].content_reason_codes
    assert rows[7].sentiment_abs == 1.0 and rows[8].sentiment_abs == 0.0


def test_plain_text_content_risk(spark, vocab):
    # A plain 15-word text with one word used twice.
    text = "the quick brown fox jumps over lazy dogs while birds sing songs quiet fox river"
    df = spark.createDataFrame([(1, text, "", 0.0)], "post_id long, original_text string, english_keywords string, sentiment double")
    r = score_content(featurize(df, vocab), vocab).first()
    assert r.word_count == 15
    assert abs(r.content_risk - 0.2 * (1 / 15)) < 1e-12  # only the repetition signal is active
