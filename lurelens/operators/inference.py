"""Scoring new texts against a saved context (author profiles, kept narrative
clusters and the text model).

Inference differs from corpus scoring on purpose: sentiment is taken as 0, the
text model may raise content risk (only where rule evidence exists), a component
without a profile match is null rather than 0, an author counts whenever it has
a profile, and scores are rounded to four places after banding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.config import (
    AUTHOR_NOT_SEEN,
    AUTHOR_WEIGHT,
    CONTENT_WEIGHT,
    COORDINATION_WEIGHT,
    MAX_REASONS,
    MODEL_VERSION,
    NARRATIVE_NOT_SEEN,
    NLP_SUPPORT_CODE,
    TEXT_ONLY_CODE,
)
from lurelens.functions.lexicon import Vocabulary
from lurelens.functions.text import parse_post_date, platform_domain
from lurelens.operators.content import apply_floor, clip01, featurize, score_content
from lurelens.operators.joins import join_profile
from lurelens.operators.scoring import band, label
from lurelens.operators.textmodel import text_scores
from lurelens.sources.stores import ScoringContext

METADATA_FIELDS = ("language", "url", "author_hash", "date", "english_keywords")


def _given(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def prepare_new_posts(rows: DataFrame) -> DataFrame:
    """Add the cleaned scoring columns to rows holding ``text`` and optional
    metadata columns (null or '' means not given)."""
    for f in METADATA_FIELDS:
        if f not in rows.columns:
            rows = rows.withColumn(f, F.lit(None).cast("string"))
    given = None
    for f in METADATA_FIELDS:
        g = _given(F.col(f))
        given = g if given is None else (given | g)
    return rows.withColumns({
        "original_text": F.coalesce(F.col("text"), F.lit("")),
        "in_keywords": F.coalesce(F.col("english_keywords"), F.lit("")),
        "in_language": F.lower(F.when(_given(F.col("language")), F.col("language")).otherwise(F.lit("unknown"))),
        "platform_domain": platform_domain(F.coalesce(F.col("url"), F.lit(""))),
        "in_author_key": F.coalesce(F.col("author_hash"), F.lit("")),
        "date_ts": parse_post_date(F.col("date")),
        "metadata_given": given,
        "in_author_given": _given(F.col("author_hash")),
        "in_keywords_given": _given(F.col("english_keywords")),
    })


def model_gate(df: DataFrame, model_raw: Column) -> DataFrame:
    """Open the gate on rule evidence; a model score of 0.90, 0.80 or 0.70 then
    floors content risk at 0.72, 0.66 or 0.50 and adds NLP_TEXT_MODEL_SUPPORT."""
    allowed = ((F.col("content_risk") >= 0.20) | (F.col("call_to_action_count") >= 1)
               | (F.col("link_signal_density") > 0) | (F.col("punctuation_density") >= 0.015)
               | (F.col("uppercase_ratio") >= 0.12) | (F.col("scam_signal_count") > 0))
    df = df.withColumns({
        "nlp_raw_text_risk": model_raw,
        "nlp_model_used": model_raw.isNotNull(),
        "nlp_support_allowed": allowed,
    })
    df = df.withColumn("nlp_text_risk", F.when(F.col("nlp_support_allowed"), F.col("nlp_raw_text_risk")))
    m = F.col("nlp_text_risk")
    floor = F.when(m >= 0.90, 0.72).when(m >= 0.80, 0.66).when(m >= 0.70, 0.50)
    support = F.when(m >= 0.70, F.array(F.lit(NLP_SUPPORT_CODE))).otherwise(F.array().cast("array<string>"))
    return df.withColumns({
        "content_risk": F.greatest(F.col("content_risk"), floor),
        "content_reason_codes": F.concat(F.col("content_reason_codes"), support),
    })


def score_new_posts(rows: DataFrame, context: ScoringContext, vocab: Vocabulary) -> DataFrame:
    """Score each row's ``text`` with its optional metadata against ``context``.

    Adds risk score, band, label, organic score, evidence level, model scores,
    the used component risks (null when not matched), top reasons and the
    psychological triggers present."""
    df = prepare_new_posts(rows)
    df = featurize(df, vocab, text_col="original_text",
                   keywords_col="in_keywords", sentiment_col=None)
    df = score_content(df, vocab)
    model = context.model
    if model is not None and model.trained:
        df = df.withColumn("_model", text_scores(F.col("normalized_text"), vocab, model.weights, model.scale, model.hash_dim))
        raw = F.col("_model.score")
    else:
        raw = F.lit(None).cast("double")
    df = model_gate(df, raw)

    if context.authors is not None:
        authors = context.authors.select(
            F.col("author_hash").alias("in_author_key"), F.col("author_risk").alias("_a_risk"),
            F.col("author_reason_codes").alias("_a_codes"), F.lit(True).alias("_a_found"))
        df = join_profile(df, authors, "in_author_key")
    else:
        df = df.withColumns({"_a_risk": F.lit(None).cast("double"), "_a_codes": F.lit(None).cast("array<string>"),
                             "_a_found": F.lit(None).cast("boolean")})
    if context.clusters is not None:
        clusters = context.clusters.select(
            "narrative_signature", F.col("coordination_risk").alias("_c_risk"),
            F.col("coordination_reason_codes").alias("_c_codes"))
        df = join_profile(df, clusters, "narrative_signature")
    else:
        df = df.withColumns({"_c_risk": F.lit(None).cast("double"), "_c_codes": F.lit(None).cast("array<string>")})

    author = F.when(F.col("_a_found").isNotNull(), F.col("_a_risk"))
    author_on = F.col("_a_found").isNotNull()
    coord = F.col("_c_risk")
    coord_on = coord.isNotNull() & (coord > 0)
    content = F.col("content_risk")
    num = F.lit(CONTENT_WEIGHT) * content
    den = F.lit(CONTENT_WEIGHT)
    num = num + F.when(author_on, F.lit(AUTHOR_WEIGHT) * author).otherwise(0.0)
    den = den + F.when(author_on, F.lit(AUTHOR_WEIGHT)).otherwise(0.0)
    num = num + F.when(coord_on, F.lit(COORDINATION_WEIGHT) * coord).otherwise(0.0)
    den = den + F.when(coord_on, F.lit(COORDINATION_WEIGHT)).otherwise(0.0)
    score = clip01(num / den)
    score = apply_floor(score, 0.68, coord_on & (coord >= 0.80))
    score = apply_floor(score, 0.66, coord_on & (coord >= 0.65) & (content >= 0.35))
    score = apply_floor(score, 0.66, author_on & (author >= 0.80) & ((content >= 0.35) | (F.coalesce(coord, F.lit(0.0)) >= 0.35)))

    empty = F.array().cast("array<string>")
    reasons = F.concat(
        F.col("content_reason_codes"),
        F.when(author_on, F.coalesce(F.col("_a_codes"), empty))
        .when(F.col("in_author_given"), F.array(F.lit(AUTHOR_NOT_SEEN))).otherwise(empty),
        F.when(coord_on, F.coalesce(F.col("_c_codes"), empty))
        .when(F.col("in_keywords_given"), F.array(F.lit(NARRATIVE_NOT_SEEN))).otherwise(empty),
        F.when(~author_on & ~coord_on & ~F.col("metadata_given"), F.array(F.lit(TEXT_ONLY_CODE))).otherwise(empty),
    )
    triggers = F.array_compact(F.array(*[
        F.when(F.col(f"{g.name}_count") > 0, F.lit(g.name)) for g in vocab.trigger_groups
    ])) if vocab.trigger_groups else empty
    df = df.withColumn("_score", score)
    return df.withColumns({
        "risk_score": F.round("_score", 4),
        "risk_band": band(F.col("_score")),
        "label": label(F.col("_score")),
        "organic_score": F.round(1.0 - F.col("_score"), 4),
        "evidence_level": F.when(coord_on, F.lit("coordination_supported"))
        .when(author_on | F.col("metadata_given"), F.lit("metadata_supported")).otherwise(F.lit("text_only")),
        "top_reasons": F.slice(F.array_distinct(reasons), 1, MAX_REASONS),
        "psychological_triggers": triggers,
        "author_risk": F.round(author, 4),
        "coordination_risk": F.round(coord, 4),
        "content_risk": F.round(content, 4),
        "nlp_text_risk": F.round("nlp_text_risk", 4),
        "nlp_raw_text_risk": F.round("nlp_raw_text_risk", 4),
        "author_known": author_on,
        "narrative_known": coord.isNotNull(),
        "model_version": F.lit(MODEL_VERSION),
    })


FLAT_PREDICTION_COLUMNS = (
    "original_text", "label", "risk_band", "risk_score", "organic_score", "evidence_level", "nlp_text_risk",
    "nlp_model_used", "top_reasons", "psychological_triggers", "content_risk", "author_risk", "coordination_risk",
    "nlp_raw_text_risk", "nlp_support_allowed", "narrative_signature", "char_len", "word_count",
    "link_signal_density", "call_to_action_count", "scam_signal_count", "model_version",
)


def flat_predictions(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Key columns then the flat prediction columns; lists joined with ';'."""
    cols = [F.col(k) for k in keys]
    for c in FLAT_PREDICTION_COLUMNS:
        if c in ("top_reasons", "psychological_triggers"):
            cols.append(F.array_join(F.col(c), ";").alias(c))
        else:
            cols.append(F.col(c))
    return scored.select(*cols)
