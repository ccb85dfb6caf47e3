"""What the lure lexicon does to scores: the floor that lures alone force, and each phrase's own effect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.functions.lexicon import Vocabulary, lexicon_match_flags
from lurelens.functions.unicode_fold import fold_text
from lurelens.operators.content import content_floor_conditions, content_risk_column, content_signals
from lurelens.operators.scoring import band, combined_score

LURE_FLOORS = ("high_risk_lure_floor", "political_mobilization_floor", "review_lure_floor")


def count_columns(vocab: Vocabulary) -> list[str]:
    return [f"{g}_count" for g in vocab.group_names]


def lure_floor(vocab: Vocabulary) -> Column:
    """The least content risk that a post's lure phrases and calls to action force."""
    floors = content_floor_conditions(count_columns(vocab), content_signals())
    return F.greatest(F.lit(0.0), *[F.when(condition, F.lit(floor)) for name, floor, condition in floors if name in LURE_FLOORS])


def matched_phrases(posts: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(post_id, place) for each phrase that a post holds; places number the phrases of all groups in order."""
    # The outer form, as Spark would otherwise match all phrases once more to see whether there are any.
    flags = posts.select("post_id", fold_text(F.col("original_text")).alias("folded")).select("post_id", lexicon_match_flags(F.col("folded"), vocab).alias("flags"))
    return flags.select("post_id", F.posexplode_outer("flags").alias("place", "found")).where("found = 1").select("post_id", "place")


def score_without_phrase(matches: DataFrame, scored: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``matches`` with each post's score and band, and those it would have if the lexicon lacked the phrase.

    Only posts that hold a phrase are scored again, once per phrase, all in one pass.
    """
    counts = count_columns(vocab)
    group = F.element_at(F.array(*[F.lit(c) for c, g in zip(counts, vocab.groups, strict=True) for _ in g.phrases]), F.col("place") + 1)
    rows = matches.join(scored, "post_id").withColumn("_group", group)
    left = {c: F.col(c) - (F.col("_group") == c).cast("int") for c in counts}
    rows = rows.withColumns({**left, "scam_signal_count": F.col("scam_signal_count") - 1}).withColumn(
        "scam_signal_groups", sum((F.col(c) > 0).cast("int") for c in counts))
    rows = rows.withColumn("content_risk", content_risk_column(counts))
    after = combined_score(F.col("content_risk"), F.col("author_risk"), F.col("coordination_risk"), F.col("author_available"), F.col("coordination_available"))
    return rows.withColumn("score_after", after).select("post_id", "place", "risk_score", "risk_band", "score_after", band(F.col("score_after")).alias("band_after"))


def lexicon_impact(matches: DataFrame, lexicon: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One row per lexicon phrase: the posts it matches by band, and how many would change band without it.

    ``matches`` comes from ``score_without_phrase``. Phrases that match nothing have zeros.
    """
    high, suspicious = F.col("risk_band") == "High", F.col("risk_band").isin("High", "Review")
    effect = matches.groupBy("place").agg(
        F.count("*").alias("matching_posts"), F.count_if(high).alias("high_posts"), F.count_if(suspicious).alias("suspicious_posts"),
        F.count_if(high & (F.col("band_after") != "High")).alias("leaving_high"), F.count_if(suspicious & (F.col("band_after") == "Low")).alias("becoming_low"),
        F.avg(F.col("risk_score") - F.col("score_after")).alias("mean_score_drop"))
    # Numbered as the vocabulary orders its phrases: group by group, each in order of id.
    order = {name: i for i, name in enumerate(vocab.group_names)}
    rows = sorted(lexicon.select("pattern_id", "group_name", "phrase").collect(), key=lambda r: (order[r["group_name"]], r["pattern_id"]))
    phrases = lexicon.sparkSession.createDataFrame([(i, *r) for i, r in enumerate(rows)], "place int, pattern_id long, group_name string, phrase string")
    figures = [c for c in effect.columns if c != "place"]
    return phrases.join(effect, "place", "left").na.fill(0, figures).select("pattern_id", "group_name", "phrase", *figures)
