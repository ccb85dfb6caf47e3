"""Mix sources to target weights by hash thresholds.

Every document gets a hash; a source takes a whole number of passes over all its
documents plus one more pass over the documents below a hash threshold. The
threshold comes from histograms of words by source and hash bucket: the boundary
bucket is cut into finer buckets until it is a single hash, so no sort of the
documents is ever needed and the choice is the same on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurelens.llm.words import word_count
from lurelens.sources.tables import materialize, read_table

BUCKET_BITS = 16
HASH = "_mix_hash"
SOURCE = "_mix_source"


def source_targets(sized: DataFrame, weights: Sequence[float] = (1.0, 2.0, 3.0), max_repeats: int = 3) -> DataFrame:
    """Words each source should give: (_mix_source, source_size, target).

    Sources in code-point order, null last, take ``weights`` in turn. Together they
    share the size of the whole corpus; a source stops at ``max_repeats`` times its
    own size and what is left goes to the others by weight. One row per source is
    all that meets in one task here.
    """
    sizes = sized.groupBy(SOURCE).agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col(SOURCE).asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(max_repeats)
    s = sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("fills_at", F.col("cap") / F.col("weight"))
    order = Window.orderBy("fills_at", F.col(SOURCE).asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Filling the sources that fill first leaves this much for one unit of weight of the others;
    # its maximum is the level at which nothing is left over.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (s.withColumn("level", level)
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything)))
            .select(SOURCE, "source_size", "target"))


def mixing_plan(sized: DataFrame, weights: Sequence[float] = (1.0, 2.0, 3.0), max_repeats: int = 3) -> DataFrame:
    """One row per source: its target, whole passes, boundary hash and the share taken at the boundary.

    ``sized`` has _mix_source, _mix_hash and size; it is read once per bucket level.
    """
    goal = F.round("target").cast("long")
    plan = materialize(source_targets(sized, weights, max_repeats).where("source_size > 0")
                       .withColumn("passes", F.floor(goal / F.col("source_size")))
                       .withColumn("rest", goal - F.col("passes") * F.col("source_size"))
                       .withColumn("bucket", F.lit(0).cast("long")), "mix-plan")
    for bits in range(BUCKET_BITS, 65, BUCKET_BITS):
        outer = F.shiftright(HASH, 64 - bits + BUCKET_BITS) if bits > BUCKET_BITS else F.lit(0)
        rows = sized.select(F.col(SOURCE).alias("of"), outer.cast("long").alias("outer"), F.shiftright(HASH, 64 - bits).alias("inner"), "size")
        inside = plan.join(rows, plan[SOURCE].eqNullSafe(rows["of"]) & (plan["bucket"] == rows["outer"]))
        keys = [SOURCE, "source_size", "target", "passes", "rest"]
        sums = inside.groupBy(*keys, "inner").agg(F.sum("size").alias("bucket_size"))
        upto = F.sum("bucket_size").over(Window.partitionBy(SOURCE).orderBy("inner"))
        plan = materialize(sums.withColumn("upto", upto)
                           .where("upto > rest and upto - bucket_size <= rest")
                           .withColumn("rest", F.expr("rest - (upto - bucket_size)"))
                           .select(*keys, F.col("inner").alias("bucket"), "bucket_size"), "mix-plan")
    return plan.select(SOURCE, "source_size", "target", "passes", F.col("bucket").alias("boundary"),
                       (F.col("rest") / F.col("bucket_size")).alias("share"))


def mix_to_weights(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   weights: Sequence[float] = (1.0, 2.0, 3.0), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` with size, source_size, target and taken (the words the mix takes, repeats counted).

    A document is taken ``passes`` times, once more if its hash lies below the
    source's boundary, and in part (its first words) if it lies on it, so a source
    meets its target but for rounding. A null or empty text has size 0 and gives
    nothing; a null source is a source of its own; copies of a whole row share one
    hash and are treated alike. Input columns named like a result column are
    replaced. An empty table gives an empty result.
    """
    sized = (docs.withColumn(SOURCE, F.col(source_col))
             .withColumn(HASH, F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)))
             .withColumn("size", word_count(F.col(text_col))))
    plan = mixing_plan(materialize(sized.select(SOURCE, HASH, "size"), "mix-sizes"), weights, max_repeats)
    return apply_plan(sized.drop("source_size", "target", "taken"), plan)


def apply_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each document's source figures and taken words; drops the working columns."""
    p = plan.withColumnRenamed(SOURCE, "_mix_of")
    extra = (F.when(F.col(HASH) < F.col("boundary"), F.col("size"))
             .when(F.col(HASH) == F.col("boundary"), F.round(F.col("size") * F.col("share")).cast("long"))
             .otherwise(F.lit(0)))
    zero = F.lit(0).cast("long")
    return (sized.join(p, F.col(SOURCE).eqNullSafe(F.col("_mix_of")), "left")
            .withColumn("taken", F.coalesce(F.col("size") * F.col("passes") + extra, zero))
            .withColumn("source_size", F.coalesce("source_size", zero))
            .withColumn("target", F.coalesce("target", F.lit(0.0)))
            .drop("passes", "boundary", "share", "_mix_of", SOURCE, HASH))


def mix_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: doc_id, source, size, source_size, target, taken."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    narrow = materialize(docs.select("doc_id", "source", F.col("source").alias(SOURCE), F.xxhash64(F.lit(0), "doc_id", "text").alias(HASH),
                                     word_count(F.col("text")).alias("size")), "mix-sizes")
    return apply_plan(narrow, mixing_plan(narrow)).select("doc_id", "source", "size", "source_size", "target", "taken")
