"""Joins against profile tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_profile(left: DataFrame, right: DataFrame, on: str, spread_by: str | None = None) -> DataFrame:
    """Left join ``left`` to a one-row-per-key profile table.

    Spark broadcasts the profile if its size in bytes allows; otherwise the join is
    shuffled and adaptive execution splits hot keys (one busy author or narrative).

    Rows with an empty key have no profile. With ``spread_by``, a column that tells
    rows apart, they are dealt out by it instead of all meeting in one task.
    """
    if spread_by is None:
        return left.join(right, on, "left")
    nowhere = F.concat(F.lit("\0"), F.coalesce(F.col(spread_by).cast("string"), F.lit("")))
    key = F.when(F.coalesce(F.col(on), F.lit("")) == "", nowhere).otherwise(F.col(on))
    return (left.withColumn("_key", key).join(right.withColumnRenamed(on, "_profile_key"), F.col("_key") == F.col("_profile_key"), "left")
            .drop("_key", "_profile_key"))
