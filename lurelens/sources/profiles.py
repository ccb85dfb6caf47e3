"""Profiles of authors and narratives that grow by the day.

Each addition, such as the posts of one day, is summed up in a table of its own that can
be merged with the others: counts add up, times have a least and a greatest, and distinct
partners and platforms are sketches. Adding a day therefore reads only that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.functions.unicode_fold import unicode_trim

# 2^14 registers keep counts within 1% as a rule; small counts are exact.
SKETCH_BITS = 14
SCHEMA = "kind string, name string, posts long, partners binary, platforms binary, first_seen timestamp, last_seen timestamp"


def merged(rows: DataFrame) -> DataFrame:
    """One row per profile from rows that sum up parts of its posts."""
    return rows.groupBy("kind", "name").agg(F.sum("posts").alias("posts"), F.hll_union_agg("partners").alias("partners"), F.hll_union_agg("platforms").alias("platforms"),
                                            F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def add_posts(features: DataFrame, path: str, part: str) -> None:
    """Sum up featurized posts as the part of this name; adding a part again replaces it.

    The partners of an author are its narratives that aren't weak, and those of such a
    narrative are its authors that aren't blank. Posts without an author count for their
    narrative alone.
    """
    strong = F.when(~F.col("is_weak"), F.col("narrative_signature"))
    known = F.when(unicode_trim(F.col("author_hash")) != "", F.col("author_hash"))
    sides = F.array(F.struct(F.lit("author").alias("kind"), F.when(F.col("author_hash") != "", F.col("author_hash")).alias("name"), strong.alias("partner")),
                    F.struct(F.lit("narrative").alias("kind"), strong.alias("name"), known.alias("partner")))
    rows = features.select("date_ts", "platform_domain", F.inline(sides)).where("name is not null")
    rows.groupBy("kind", "name").agg(
        F.count("*").alias("posts"), F.hll_sketch_agg("partner", SKETCH_BITS).alias("partners"), F.hll_sketch_agg("platform_domain", SKETCH_BITS).alias("platforms"),
        F.min("date_ts").alias("first_seen"), F.max("date_ts").alias("last_seen")).write.mode("overwrite").parquet(f"{path}/part={part}")


def compact(spark: SparkSession, path: str, onto: str) -> None:
    """Write all parts merged into one to a new folder ``onto``, to which further parts can be added."""
    merged(spark.read.schema(SCHEMA).parquet(path)).write.parquet(f"{onto}/part=merged")


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Profiles over all parts: kind, name, posts, partners, platforms, first_seen, last_seen."""
    count = {c: F.hll_sketch_estimate(c) for c in ("partners", "platforms")}
    return merged(spark.read.schema(SCHEMA).parquet(path)).withColumns(count)
