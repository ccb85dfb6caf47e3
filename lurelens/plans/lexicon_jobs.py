"""Jobs for tuning the lure lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.operators import campaigns as C
from lurelens.operators import phrases as P
from lurelens.operators import tuning as T
from lurelens.plans.corpus import Corpus
from lurelens.sources.tables import WorkTables, materialize, read_table


def lure_floors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post, the least content risk that its lure phrases and calls to action alone force."""
    corpus = Corpus(spark, data_dir)
    return corpus.features.select("post_id", T.lure_floor(corpus.vocab).alias("lure_floor"))


def lexicon_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lure phrase, the posts it matches and how many would change band without it."""
    corpus = Corpus(spark, data_dir, texts=False, extra=("lure_text",))
    # Posts without any lure are neither searched for single phrases nor scored.
    lured = corpus.features_stored.where("scam_signal_count > 0").select("post_id", F.col("lure_text").alias("original_text"))
    matches = T.score_without_phrase(T.matched_phrases(lured, corpus.vocab), corpus.scored_view.where("scam_signal_count > 0"), corpus.vocab)
    return T.lexicon_impact(matches, read_table(spark, data_dir, "lure_lexicon"), corpus.vocab)


def lexicon_candidates_job(spark: SparkSession, data_dir: str, min_narratives: int = 2) -> DataFrame:
    """Phrases that several coordinated campaigns share, other posts rarely use and the lexicon lacks."""
    return lexicon_candidates(Corpus(spark, data_dir), min_narratives)


def lexicon_candidates(corpus: Corpus, min_narratives: int = 2) -> DataFrame:
    """As ``lexicon_candidates_job``, over any corpus."""
    with WorkTables(corpus.spark, "phrases") as work:
        posts = work.store(corpus.features.select(*C.narrative_posts(corpus.features).columns, "normalized_text"))
        members = C.wave_posts(posts)
        in_waves = members.join(C.campaign_waves(posts, members), C.WAVE, "left_semi").select("post_id", F.lit(True).alias("in_wave"))
        kinds = work.store(posts.select("post_id", "narrative_signature", "normalized_text").join(in_waves, "post_id", "left"))
        coordinated, ordinary = kinds.where("in_wave"), kinds.where("in_wave is null")
        phrases = work.store(P.campaign_phrases(coordinated, corpus.vocab, min_narratives))
        return materialize(P.weigh_phrases(phrases, ordinary, coordinated.count(), ordinary.count()), "lexicon-candidates")
