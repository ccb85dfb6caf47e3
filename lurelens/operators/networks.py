"""Networks of accounts that take part in the same coordinated waves.

Accounts that posted in exactly the same waves have the same links, so they are treated
as one kind, named after its smallest account. A viral wave of mostly one-time accounts
then holds few kinds, and its pairs of accounts are counted without being listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurelens.operators.campaigns import WAVE
from lurelens.operators.components import connected_components
from lurelens.sources.tables import WorkTables, materialize


def shared_waves(kinds: DataFrame, least: int) -> DataFrame:
    """(a, b, shared) for every two kinds, a < b, that share at least ``least`` waves, two or more.

    ``kinds`` has one row per kind and wave: kind, wave and accounts, the size of the
    wave. Each kind leaves out its ``least`` - 1 largest waves. Two kinds that share
    ``least`` waves still share one of the others, so they meet without ever pairing
    all kinds of the largest waves. What was left out is then counted for those that met.
    """
    turn = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("accounts"), "wave"))
    largest = kinds.withColumn("turn", turn).where(F.col("turn") < least).select("kind", "wave")
    rest = kinds.select("kind", "wave").join(largest, ["kind", "wave"], "left_anti")
    met = rest.toDF("a", "wave").join(rest.toDF("b", "wave"), "wave").where("a < b").groupBy("a", "b").agg(F.count("*").alias("n"))
    holds = kinds.select("kind", "wave")
    left_out = met.join(largest.toDF("a", "wave"), "a").select("a", "b", "wave").union(met.join(largest.toDF("b", "wave"), "b").select("a", "b", "wave")).distinct()
    more = left_out.join(holds.toDF("a", "wave"), ["a", "wave"]).join(holds.toDF("b", "wave"), ["b", "wave"]).groupBy("a", "b").agg(F.count("*").alias("more"))
    return met.join(more, ["a", "b"], "left").select("a", "b", (F.col("n") + F.coalesce("more", F.lit(0))).alias("shared")).where(F.col("shared") >= least)


def account_networks(members: DataFrame, waves: DataFrame, min_shared: int = 1) -> DataFrame:
    """One row per account that is linked to another: its network and how far both reach.

    ``members`` are posts with their wave (see ``campaigns.wave_posts``); only those of
    ``waves`` count, and those of blank accounts don't. Two accounts are linked if they
    posted in at least ``min_shared`` of the same waves. All accounts linked directly or
    through others are one network, named after its smallest account.
    """
    with WorkTables(members.sparkSession, "networks") as work:
        numbered = work.store(waves.select(*WAVE).withColumn("wave", F.monotonically_increasing_id()))
        posted = work.store(members.where("author is not null").join(numbered, WAVE).groupBy("author", "wave").agg(F.count("*").alias("posts")))
        # Two hashes of 64 bits and the number of waves tell different sets of waves apart.
        accounts = posted.groupBy("author").agg(F.count("*").alias("n_waves"), F.sum("posts").alias("posts"), F.bit_xor(F.xxhash64("wave")).alias("h1"),
                                                F.bit_xor(F.xxhash64("wave", F.lit(1))).alias("h2"))
        same = ["n_waves", "h1", "h2"]
        accounts = work.store(accounts)
        sets = accounts.groupBy(*same).agg(F.min("author").alias("kind"), F.count("*").alias("n"))
        accounts = accounts.join(sets, same).select("author", "kind", "n_waves", "posts")
        sets = work.store(sets.select("kind", "n", "n_waves"))
        sizes = posted.groupBy("wave").agg(F.count("*").alias("accounts"))
        kinds = work.store(posted.join(sets.select(F.col("kind").alias("author")), "author").join(sizes, "wave").select(F.col("author").alias("kind"), "wave", "accounts"))

        pairs = work.store(shared_waves(kinds, max(2, min_shared)))
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared")).join(sets.select(F.col("kind").alias("b"), "n"), "b")
        if min_shared <= 1:
            # Every wave adds its accounts; those met in several waves were then counted too often, as was the account itself.
            edges = kinds.withColumn("b", F.min("kind").over(Window.partitionBy("wave"))).select(F.col("kind").alias("a"), "b")
            again = both.groupBy(F.col("a").alias("kind")).agg(F.sum(F.col("n") * (F.col("shared") - 1)).alias("again"))
            reach = kinds.groupBy("kind").agg(F.sum("accounts").alias("met")).join(again, "kind", "left").join(sets, "kind")
            linked = F.col("met") - F.coalesce("again", F.lit(0)) - F.col("n") * (F.col("n_waves") - 1) - 1
        else:
            edges = pairs.select("a", "b")
            reach = sets.join(both.groupBy(F.col("a").alias("kind")).agg(F.sum("n").alias("met")), "kind", "left")
            linked = F.coalesce("met", F.lit(0)) + F.when(F.col("n_waves") >= min_shared, F.col("n") - 1).otherwise(0)
        reach = reach.select("kind", "n", linked.alias("linked_accounts")).where(F.col("linked_accounts") > 0)

        found = connected_components(edges, work.store)
        reach = work.store(reach.join(found.toDF("kind", "network_id"), "kind", "left").withColumn("network_id", F.coalesce("network_id", "kind")))
        networks = reach.groupBy("network_id").agg(F.sum("n").alias("network_accounts"))
        spread = kinds.join(reach, "kind").groupBy("network_id").agg(F.countDistinct("wave").alias("network_waves"))
        return materialize(accounts.join(reach.drop("n"), "kind").join(networks.join(spread, "network_id"), "network_id").select(
            F.col("author").alias("author_hash"), "network_id", "network_accounts", "network_waves", F.col("n_waves").alias("account_waves"),
            F.col("posts").alias("account_posts"), "linked_accounts"), "account-networks")
