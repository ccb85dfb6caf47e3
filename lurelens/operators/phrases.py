"""Phrases that coordinated campaigns share: candidates for new lures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.functions.lexicon import Vocabulary, lexicon_match_flags
from lurelens.functions.text import CONTENT_TOKEN


def post_phrases(posts: DataFrame, *keys: str) -> DataFrame:
    """(*keys, phrase): each run of one to three neighbouring words of a post's normalized_text, once per post."""
    def extend(phrases: str, by: int) -> Column:
        # The last phrases have no next word and stay as they are, shorter ones that the post holds anyway.
        following = F.slice("words", by + 1, F.greatest(F.size("words"), F.lit(1)))
        return F.zip_with(phrases, following, lambda phrase, word: F.concat_ws(" ", phrase, word))

    words = posts.select(*keys, F.regexp_extract_all("normalized_text", F.lit(CONTENT_TOKEN), F.lit(0)).alias("words"))
    pairs = words.withColumn("pairs", extend("words", 1))
    return pairs.withColumn("triples", extend("pairs", 2)).select(*keys, F.explode(F.array_distinct(F.concat("words", "pairs", "triples"))).alias("phrase"))


def campaign_phrases(coordinated: DataFrame, vocab: Vocabulary, min_narratives: int) -> DataFrame:
    """Phrases that coordinated posts of enough narratives hold and that no lure of the lexicon matches."""
    found = post_phrases(coordinated, "narrative_signature").groupBy("phrase").agg(
        F.countDistinct("narrative_signature").alias("narratives"), F.count(F.lit(1)).alias("coordinated_posts"))
    return found.where(F.col("narratives") >= min_narratives).where(~F.array_contains(lexicon_match_flags(F.col("phrase"), vocab), 1))


def weigh_phrases(phrases: DataFrame, ordinary: DataFrame, coordinated_total: int, ordinary_total: int) -> DataFrame:
    """``phrases`` with the ordinary posts that hold them, and the log ratio of both shares as weight.

    ``phrases`` should be a stored table: Spark then knows its size and, where that is
    small, drops all other phrases of ordinary posts before anything is shuffled.
    """
    usual = post_phrases(ordinary).join(phrases.select("phrase"), "phrase", "left_semi").groupBy("phrase").agg(F.count(F.lit(1)).alias("ordinary_posts"))

    def share(posts: str, total: int) -> Column:
        return F.log((F.col(posts) + 0.5) / (total + 1))

    return phrases.join(usual, "phrase", "left").na.fill(0, ["ordinary_posts"]).select(
        "phrase", "narratives", "coordinated_posts", "ordinary_posts",
        (share("coordinated_posts", coordinated_total) - share("ordinary_posts", ordinary_total)).alias("weight"))
