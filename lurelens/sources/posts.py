"""Post tables: cleaning into the scoring input, profiling and repeatable sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.functions.text import parse_post_date, platform_domain

# The default sample (n = 200000, seed 42) in SQL over a ``posts`` view (for checks
# with another engine).
SAMPLE_POSTS_SQL = """
SELECT post_id, original_text, english_keywords, sentiment, main_emotion, primary_theme, language, url,
       author_hash, date
FROM (SELECT DISTINCT * FROM posts)
ORDER BY md5('42:' || CAST(post_id AS VARCHAR))
LIMIT 200000
"""

RAW_POST_COLUMNS = ("post_id", "original_text", "english_keywords", "sentiment", "main_emotion",
                    "primary_theme", "language", "url", "author_hash", "date")
PREPARED_COLUMNS = ("post_id", "original_text", "english_keywords", "sentiment", "main_emotion",
                    "primary_theme", "language", "author_hash", "date_ts", "platform_domain")


def read_posts(spark, data_dir: str) -> DataFrame:
    """Scan ``<data_dir>/posts.parquet`` in the standard column order; Catalyst prunes
    the columns and pushes the filters of whatever job reads it into the scan."""
    from lurelens.sources.tables import read_table

    return conform_raw_posts(read_table(spark, data_dir, "posts"))


def conform_raw_posts(df: DataFrame) -> DataFrame:
    """Add any missing raw post column as null, in the standard order."""
    types = {"post_id": "bigint", "sentiment": "double"}
    cols = []
    for c in RAW_POST_COLUMNS:
        if c in df.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast(types.get(c, "string")).alias(c))
    return df.select(*cols)


def distinct_posts(raw: DataFrame) -> DataFrame:
    """One row per post_id. Delivered copies are identical rows, so any one is kept."""
    return raw.dropDuplicates(["post_id"])


def clean_posts(df: DataFrame) -> DataFrame:
    """Fill nulls, parse dates and derive the platform; keeps row count (no de-duplication)."""
    sentiment = F.col("sentiment").cast("double")
    return df.select(
        F.col("post_id"),
        F.coalesce(F.col("original_text"), F.lit("")).alias("original_text"),
        F.coalesce(F.col("english_keywords"), F.lit("")).alias("english_keywords"),
        F.when(sentiment.isNull() | F.isnan(sentiment), F.lit(0.0)).otherwise(sentiment).alias("sentiment"),
        F.col("main_emotion"),
        F.coalesce(F.col("primary_theme"), F.lit("unknown")).alias("primary_theme"),
        F.coalesce(F.lower(F.col("language")), F.lit("unknown")).alias("language"),
        F.coalesce(F.col("author_hash"), F.lit("")).alias("author_hash"),
        parse_post_date(F.col("date")).alias("date_ts"),
        platform_domain(F.col("url")).alias("platform_domain"),
    )


def prepare_posts(raw: DataFrame) -> DataFrame:
    """Scoring input: one cleaned row per post_id."""
    return clean_posts(distinct_posts(conform_raw_posts(raw)))


def dataset_profile(raw: DataFrame) -> DataFrame:
    """Row count (copies included) and earliest and latest parsable posting time."""
    ts = parse_post_date(F.col("date"))
    return raw.select(ts.alias("ts")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("ts").alias("min_date"),
        F.max("ts").alias("max_date"),
    )


def smallest_hash_cut(hashes: DataFrame, n: int, col: str = "_h") -> str | None:
    """The n-th smallest value of a 32-hex-digit hash column (None if empty).

    Only about n hashes ever reach one task: a distributed approximate quantile of
    the first 12 hex digits bounds the candidates, and the bound is widened until
    it holds at least n of them.
    """
    total = hashes.count()
    if total == 0:
        return None
    if total <= n:
        return hashes.agg(F.max(col)).first()[0]
    keyed = hashes.withColumn("_k", F.conv(F.substring(col, 1, 12), 16, 10).cast("long"))
    frac = min(1.0, n / total * 1.02 + 1e-4)
    while True:
        bound = keyed.agg(F.percentile_approx("_k", frac, 100000).alias("b")).first()["b"]
        candidates = keyed.filter(F.col("_k") <= bound)
        if frac >= 1.0 or candidates.count() >= n:
            break
        frac = min(1.0, frac * 1.5)
    return candidates.select(col).orderBy(col).limit(n).agg(F.max(col)).first()[0]


def sample_posts(raw: DataFrame, n: int = 200000, seed: int = 42) -> DataFrame:
    """Repeatable sample of at most ``n`` distinct posts: those with the smallest
    md5('<seed>:<post_id>') hex digest. The result does not depend on partitioning,
    and the sample for n is contained in the sample for any larger n."""
    raw = conform_raw_posts(raw)
    ids = raw.select("post_id").distinct().withColumn(
        "_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("post_id").cast("string"))))
    cut = smallest_hash_cut(ids.select("_h"), n)
    if cut is None:
        return distinct_posts(raw)
    chosen = ids.filter(F.col("_h") <= F.lit(cut)).select("post_id")
    return distinct_posts(raw).join(chosen, "post_id", "left_semi")
