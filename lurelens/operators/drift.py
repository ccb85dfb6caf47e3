"""How far new messages have moved away from the corpus, measure by measure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Whole-number text features that wording, lures and spam habits show in.
MEASURES = ("stripped_char_len", "word_count", "url_count", "hashtag_count", "mention_count", "punctuation_count", "call_to_action_count", "scam_signal_count")


def value_counts(features: DataFrame, *keys: str) -> DataFrame:
    """Rows per value of each measure, and per ``keys``: (*keys, measure, value, n)."""
    values = F.explode(F.create_map(*[c for m in MEASURES for c in (F.lit(m), F.col(m).cast("long"))])).alias("measure", "value")
    return features.select(*keys, values).groupBy(*keys, "measure", "value").agg(F.count(F.lit(1)).alias("n"))


def feed_drift(feed: DataFrame, corpus: DataFrame) -> DataFrame:
    """Per day and measure, how the day's messages differ from the corpus.

    ``feed`` and ``corpus`` hold the result of ``value_counts``, the feed's by day. The
    distance is the largest difference between the shares of messages and of posts at or
    below any value (Kolmogorov-Smirnov). It always shows at a value of the day or just
    below one, so only those are compared. Without any posts, corpus_mean and distance
    are null. Windows run over different values, of which there are at most as many as
    the longest text has characters.
    """
    by_value = Window.partitionBy("measure").orderBy("value")
    seen = feed.select("measure", "value").distinct()
    posts = (corpus.join(seen, ["measure", "value"], "full").withColumn("n", F.coalesce("n", F.lit(0)))
             .withColumns({"total": F.sum("n").over(Window.partitionBy("measure")), "upto": F.sum("n").over(by_value),
                           "sum": F.sum(F.col("value") * F.col("n")).over(Window.partitionBy("measure"))})
             .select("measure", "value", F.try_divide("sum", "total").alias("corpus_mean"), F.try_divide("upto", "total").alias("posts_upto"),
                     F.try_divide(F.col("upto") - F.col("n"), "total").alias("posts_below")))
    day = Window.partitionBy("day", "measure")
    days = feed.withColumns({"messages": F.sum("n").over(day), "upto": F.sum("n").over(day.orderBy("value"))})
    apart = F.greatest(F.abs(F.col("upto") / F.col("messages") - F.col("posts_upto")),
                       F.abs((F.col("upto") - F.col("n")) / F.col("messages") - F.col("posts_below")))
    return days.join(posts, ["measure", "value"]).groupBy("day", "measure").agg(
        F.max("messages").alias("messages"), (F.sum(F.col("value") * F.col("n")) / F.max("messages")).alias("feed_mean"),
        F.max("corpus_mean").alias("corpus_mean"), F.max(apart).alias("distance"))
