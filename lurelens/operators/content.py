"""Per-post text features, narrative signatures, content risk and content reasons.

``featurize`` is a chain of narrow projections (no shuffle). Intermediate values
(folded text, token counts) are materialised as columns of an
earlier projection so later expressions read them instead of recomputing them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.config import CONTENT_SIGNAL_WEIGHTS as W
from lurelens.config import LOW_CONTENT_RISK, REPEATED_CHARACTER_RUN
from lurelens.functions.lexicon import Vocabulary, in_list
from lurelens.functions.text import (
    RAW_HASHTAG,
    RAW_MENTION,
    count_links,
    normalize_folded,
    spaces_for,
)
from lurelens.functions.literals import array_literal
from lurelens.functions.tokens import count_tokens
from lurelens.functions.unicode_fold import fold_text, unicode_trim

KEYWORD_SPLIT = r"[,;|/\n\t]+"
# ASCII characters that neither belong to a keyword nor part two of them.
NO_KEYWORD_CHARS = "".join(c for c in map(chr, range(128)) if not re.fullmatch(r"[A-Za-z0-9_$#@',;|/\n\t]", c))

TEXT_FEATURE_COLUMNS = (
    "char_len", "stripped_char_len", "empty_text", "short_text", "uppercase_ratio", "digit_ratio",
    "punctuation_count", "punctuation_density", "repeated_char_run", "sentiment_abs",
)
TOKEN_STAT_COLUMNS = ("word_count", "unique_word_count", "repetition_ratio", "max_token_share",
                      "call_to_action_count")
LINK_FEATURE_COLUMNS = ("url_count", "hashtag_count", "mention_count", "link_signal_density",
                        "url_only_or_link_only")


def clip01(c: Column) -> Column:
    """Limit to [0, 1]. ``greatest`` skips nulls, so a null input gives 0."""
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def apply_floor(score: Column, floor: float, cond: Column) -> Column:
    """max(score, floor) where ``cond`` holds; the score is referenced once, so
    chains of floors do not duplicate the expression tree."""
    return F.greatest(score, F.when(cond, F.lit(float(floor))))


def _dbl(x) -> Column:
    return F.lit(float(x))


def _keyword_pieces(folded_keywords: Column, vocab: Vocabulary) -> Column:
    pieces = F.split(spaces_for(folded_keywords, NO_KEYWORD_CHARS), KEYWORD_SPLIT)
    cleaned = F.transform(pieces, lambda p: F.btrim(p))
    return F.filter(cleaned, lambda p: (F.length(p) >= 3) & ~in_list(p, vocab.stop_terms))


def signature_terms(signature: Column) -> Column:
    """Terms of a narrative signature: lower-cased, prefix dropped, split at '|', trimmed, non-empty."""
    body = F.regexp_replace(F.lower(signature), r"^[^:]*:", "")
    parts = F.transform(F.split(body, r"\|"), lambda p: unicode_trim(p))
    return F.filter(parts, lambda p: p != "")


def weak_flag(terms: Column, vocab: Vocabulary) -> Column:
    return (F.size(terms) == 0) | F.forall(terms, lambda t: in_list(t, vocab.weak_terms))


_STAGE_CACHE: dict = {}


def _cache_key(*parts):
    from pyspark import SparkContext

    return (id(SparkContext._active_spark_context),) + parts


def _featurize_stages(vocab: Vocabulary, text_col: str, keywords_col: str, sentiment_col: str | None) -> list:
    """Column lists of the featurization stages. They depend only on the
    vocabulary and column names, so they are built once per session and reused by
    every job (building them is thousands of calls into the JVM)."""
    key = _cache_key("featurize", vocab, text_col, keywords_col, sentiment_col)
    if key in _STAGE_CACHE:
        return _STAGE_CACHE[key]
    text = F.coalesce(F.col(text_col), F.lit(""))
    sentiment = F.lit(0.0) if sentiment_col is None else F.col(sentiment_col).cast("double")
    sentiment = F.when(sentiment.isNull() | F.isnan(sentiment), F.lit(0.0)).otherwise(sentiment)
    s1 = [
        fold_text(text).alias("folded_text"),
        fold_text(F.col(keywords_col)).alias("_kw_folded"),
        F.length(text).alias("char_len"),
        F.length(unicode_trim(text)).alias("stripped_char_len"),
        text.rlike(r"([A-Za-z0-9])\1{4}").alias("repeated_char_run"),
        F.least(F.abs(sentiment), F.lit(1.0)).alias("sentiment_abs"),
        count_links(text).alias("url_count"),
        F.regexp_count(text, F.lit(RAW_HASHTAG)).alias("hashtag_count"),
        F.regexp_count(text, F.lit(RAW_MENTION)).alias("mention_count"),
    ]
    s2 = [
        normalize_folded(F.col("folded_text")).alias("normalized_text"),
        _keyword_pieces(F.col("_kw_folded"), vocab).alias("_kw_pieces"),
    ]
    s3 = [count_tokens(text, F.col("folded_text"), F.col("normalized_text"), F.col("_kw_pieces"), vocab).alias("_counts")]
    lures = F.col("_counts.lures")
    groups = {g: F.element_at(lures, i + 1) for i, g in enumerate(vocab.group_names)}
    words, different, marks = F.col("_counts.words"), F.col("_counts.different"), F.col("_counts.marks")
    char_len = F.col("char_len")
    scam_total = F.aggregate(lures, F.lit(0), lambda a, x: a + x)
    scam_groups = F.size(F.filter(lures, lambda x: x > 0))
    group_map = F.map_filter(F.map_from_arrays(array_literal(list(vocab.group_names)), lures),
                             lambda k, v: v > 0) if vocab.group_names else F.create_map().cast("map<string,int>")
    s4 = [
        (F.col("stripped_char_len") == 0).alias("empty_text"),
        F.col("stripped_char_len").between(1, 3).alias("short_text"),
        (F.col("_counts.upper") / F.greatest(F.col("_counts.letters"), F.lit(1))).alias("uppercase_ratio"),
        (F.col("_counts.digits") / F.greatest(char_len, F.lit(1))).alias("digit_ratio"),
        marks.alias("punctuation_count"),
        (marks / F.greatest(char_len, F.lit(1))).alias("punctuation_density"),
        words.alias("word_count"),
        different.alias("unique_word_count"),
        F.col("_counts.actions").alias("call_to_action_count"),
        F.when(words > 0, 1.0 - different / words).otherwise(0.0).alias("repetition_ratio"),
        F.when(words > 0, F.col("_counts.most") / words).otherwise(0.0).alias("max_token_share"),
        ((2 * F.col("url_count") + F.col("hashtag_count") + F.col("mention_count"))
         / F.greatest(words, F.lit(1))).alias("link_signal_density"),
        *[groups[g].alias(f"{g}_count") for g in vocab.group_names],
        scam_total.cast("int").alias("scam_signal_count"),
        scam_groups.cast("int").alias("scam_signal_groups"),
        group_map.alias("group_counts"),
        F.col("_counts.terms").alias("text_signature"),
        F.col("_counts.keywords").alias("keyword_signature"),
    ]
    narrative = (F.when(F.col("keyword_signature") != "", F.concat(F.lit("kw:"), F.col("keyword_signature")))
                 .when(F.col("text_signature") != "", F.concat(F.lit("tx:"), F.col("text_signature")))
                 .otherwise(F.lit("")))
    s5 = [
        (F.col("text_signature") != "").alias("has_meaningful_text"),
        (~F.col("empty_text") & ((F.col("url_count") + F.col("hashtag_count") + F.col("mention_count")) > 0)
         & (F.col("normalized_text") == "")).alias("url_only_or_link_only"),
        narrative.alias("narrative_signature"),
    ]
    s6 = [signature_terms(F.col("narrative_signature")).alias("_terms")]
    s7 = [F.size("_terms").cast("int").alias("signature_term_count"), weak_flag(F.col("_terms"), vocab).alias("is_weak")]
    stages = [s1, s2, s3, s4, s5, s6, s7]
    _STAGE_CACHE[key] = stages
    return stages


def featurize(posts: DataFrame, vocab: Vocabulary, text_col: str = "original_text",
              keywords_col: str = "english_keywords", sentiment_col: str | None = "sentiment") -> DataFrame:
    """Add folded and normalized text, text, token, link and lexicon features and signatures.

    Input needs ``text_col`` and ``keywords_col`` (null treated as ''). With
    ``sentiment_col=None`` sentiment is taken as 0. Helper columns (leading '_')
    of the input are dropped.
    """
    stages = _featurize_stages(vocab, text_col, keywords_col, sentiment_col)
    df = posts
    for k, cols in enumerate(stages):
        if k == 3:
            df = df.select(*[c for c in df.columns if not c.startswith("_")], *cols)
        elif k == 6:
            df = df.select(*[c for c in df.columns if c != "_terms"], *cols)
        else:
            df = df.select("*", *cols)
    return df


def content_signals(df: DataFrame | None = None) -> dict[str, Column]:
    """The nine weighted content signals, each in [0, 1]."""
    L = F.col("stripped_char_len").cast("double")
    words = F.col("word_count")
    rep = clip01(F.greatest(F.col("repetition_ratio"), F.col("max_token_share") - 0.15))
    return {
        "short": clip01((24.0 - L) / 24.0),
        "long": clip01((L - 700.0) / 1300.0),
        "repetition": F.when(words >= 3, rep).otherwise(_dbl(0)),
        "link": clip01(F.col("link_signal_density") * 5.0),
        "caps": clip01((F.col("uppercase_ratio") - 0.35) / 0.45),
        "punct": clip01(F.col("punctuation_density") * 18.0),
        "sentiment": F.pow(F.col("sentiment_abs"), F.lit(1.4)),
        "cta": clip01(F.col("call_to_action_count") / F.greatest(words, F.lit(1)) * 7.0),
        "scam": clip01(F.col("scam_signal_count") / 4.0),
    }


def _g(available, name: str) -> Column:
    col = f"{name}_count"
    return F.col(col) if col in available else F.lit(0)


def content_floor_conditions(available, sig: dict[str, Column]) -> list[tuple[str, float, Column]]:
    """The six ordered rule floors: (name, floor value, condition). ``available`` names
    the lexicon count columns present (a missing group counts as 0)."""
    df = set(available)

    def has(n):
        return _g(df, n) > 0

    cta = sig["cta"]
    fin, phish, eng, leak = has("financial_bait"), has("phishing_threat"), has("engagement_bait"), has("adult_or_leak_bait")
    health, debt, urg, fomo = has("health_miracle"), has("debt_relief"), has("urgency_bait"), has("fomo_trigger")
    loss, social, auth = has("loss_aversion_trigger"), has("social_proof_trigger"), has("authority_impersonation")
    wallet, bot, mkt, pol = has("wallet_verification"), has("trading_bot_bait"), has("market_manipulation"), has("political_mobilization")
    stacked = (sig["link"] >= 0.70) & (sig["punct"] >= 0.50) & (cta >= 0.70)
    lure = (phish | (_g(df, "prize_fee") >= 2) | (fin & (eng | (cta >= 0.35))) | (eng & (cta >= 0.50))
            | (leak & (eng | urg)) | (health & (cta >= 0.20)) | (debt & (cta >= 0.10)) | wallet | bot
            | (loss & urg) | (auth & (urg | loss | phish | wallet | (cta >= 0.20)))
            | (fomo & (fin | mkt | eng) & (urg | (cta >= 0.20))) | (mkt & (fin | eng | urg)))
    political = ((_g(df, "political_mobilization") >= 2) & (urg | (cta >= 0.20))) | (pol & (cta >= 0.35))
    review = ((F.col("scam_signal_groups") >= 2) | (eng & (cta >= 0.25)) | pol | (mkt & urg) | fomo | loss
              | social | auth)
    return [
        ("stacked_spam_floor", 0.82, stacked),
        ("high_risk_lure_floor", 0.72, lure),
        ("political_mobilization_floor", 0.66, political),
        ("review_lure_floor", 0.50, review),
        ("empty_text_floor", 0.92, F.col("empty_text")),
        ("repeated_char_floor", 0.55, F.col("repeated_char_run")),
    ]


def content_base(sig: dict[str, Column]) -> Column:
    total = None
    for name in ("short", "long", "repetition", "link", "caps", "punct", "sentiment", "cta", "scam"):
        term = _dbl(W[name]) * sig[name]
        total = term if total is None else total + term
    return total


def content_risk_column(available) -> Column:
    sig = content_signals(None)
    risk = content_base(sig)
    for _, floor, cond in content_floor_conditions(available, sig):
        risk = apply_floor(risk, floor, cond)
    return clip01(risk)


def content_reasons_column(available, vocab: Vocabulary) -> Column:
    """Ordered content reason codes; LOW_CONTENT_RISK when none applies."""
    L = F.col("stripped_char_len")
    words = F.col("word_count")
    items = [
        F.when(L == 0, F.lit("EMPTY_TEXT")).when(L <= 3, F.lit("SHORT_TEXT_LOW_EVIDENCE"))
        .when(L < 24, F.lit("VERY_SHORT_TEXT")),
        F.when(L > 700, F.lit("VERY_LONG_TEXT")),
        F.when((words >= 3) & ((F.col("repetition_ratio") >= 0.45) | (F.col("max_token_share") >= 0.35)),
               F.lit("HIGH_TOKEN_REPETITION")),
        F.when(F.col("link_signal_density") >= 0.22, F.lit("LINK_HASHTAG_MENTION_DENSE")),
        F.when(F.col("url_only_or_link_only"), F.lit("URL_ONLY_OR_LINK_ONLY")),
        F.when((F.col("uppercase_ratio") >= 0.55) & (words >= 5), F.lit("HIGH_UPPERCASE_RATIO")),
        F.when(F.col("punctuation_density") >= 0.04, F.lit("PUNCTUATION_BURST")),
        F.when(F.col("sentiment_abs") >= 0.85, F.lit("EXTREME_SENTIMENT")),
        F.when(F.col("call_to_action_count") >= 2, F.lit("CALL_TO_ACTION_LANGUAGE")),
    ]
    for g in vocab.groups:
        items.append(F.when(_g(set(available), g.name) > 0, F.lit(g.reason_code)))
    items.append(F.when(F.col("repeated_char_run"), F.lit(REPEATED_CHARACTER_RUN)))
    codes = F.array_compact(F.array(*items))
    return F.when(F.size(codes) == 0, F.array(F.lit(LOW_CONTENT_RISK))).otherwise(codes)


def score_content(features: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add ``content_risk`` and ``content_reason_codes`` to featurized posts."""
    available = tuple(sorted(f"{g}_count" for g in vocab.group_names))
    key = _cache_key("content", vocab, available)
    if key not in _STAGE_CACHE:
        _STAGE_CACHE[key] = [content_risk_column(available).alias("content_risk"),
                             content_reasons_column(available, vocab).alias("content_reason_codes")]
    return features.select("*", *_STAGE_CACHE[key])
