"""Near-duplicate documents by an n-gram Jaccard join with vertical partitioning.

All n-grams have one global order, rare ones first. Two documents can only be similar
enough if they share an n-gram among the rarest of each, which yields the candidate
pairs. To verify them, the order is cut into fragments: the overlap of a pair is
counted in each fragment on its own and the partial counts are summed per pair.

Equal sets are one node. Nodes are first compared with one anchor per min-hash, which
joins most copies at a cost in proportion to their number. Then all rare n-grams are
examined, and those that still span several components yield the pairs that are left,
so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.llm.key_filter import KeyFilter, keep_possible
from lurelens.llm.shingles import mix, shingle_hashes
from lurelens.llm.words import text_slices
from lurelens.operators.components import connected_components
from lurelens.sources.tables import WorkTables, materialize, read_table

BUCKETS = 1 << 16
FRAGMENTS = 4
MIN_HASHES = 8
LOW_BITS = (1 << 48) - 1
GROUP_GRAMS = 2_000_000


def bucket_loads(docs: DataFrame, width: int) -> np.ndarray:
    """How many n-grams of all texts fall into each of BUCKETS hash buckets: the only counts that reach the driver."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        load = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch, "_text", 1_000_000):
                load += np.bincount((shingle_hashes(part["_text"].tolist(), width)[0] >> 48).astype(np.int64), minlength=BUCKETS)
        at = np.flatnonzero(load)
        yield pd.DataFrame({"bucket": at.astype(np.int32), "n": load[at]})

    load = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select("_text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        load[bucket] = n
    return load


class GramOrder:
    """The global order of n-grams and its fragments.

    The first 16 bits of an n-gram's hash are replaced by the place of its bucket when
    buckets are sorted by load, so n-grams that very many documents share come last.
    """

    def __init__(self, load: np.ndarray):
        order = np.argsort(load, kind="stable")
        self.place = np.empty(BUCKETS, np.uint64)
        self.place[order] = np.arange(BUCKETS, dtype=np.uint64)
        total = np.cumsum(load[order])
        self.total = int(total[-1])
        self.fragment = np.minimum(total * FRAGMENTS // max(1, total[-1]), FRAGMENTS - 1).astype(np.int32)

    def sets(self, texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(n-grams, first row of each text, set signature of each text): distinct n-grams of each text in global order."""
        h, owner = shingle_hashes(texts, width)
        key = self.place[(h >> 48).astype(np.int64)] << 48 | h & np.uint64(LOW_BITS)
        order = np.lexsort((key, owner))
        key, owner = key[order], owner[order]
        if len(key):
            new = np.r_[True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])]
            key, owner = key[new], owner[new]
        first = np.searchsorted(owner, np.arange(len(texts) + 1))
        total = np.r_[np.uint64(0), np.cumsum(mix(key), dtype=np.uint64)]
        return key, first, mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


def bitmaps(key: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    """A bitmap of each of the sets that follow each other in ``key``, in 64-bit words.

    Its length is a power of two, at least two bits per n-gram, so that long texts tell
    apart as well as short ones. Two lengths compare once the longer map is folded.
    """
    words = np.exp2(np.ceil(np.log2(np.maximum(n, 32) / 32))).astype(np.int64)
    start = np.cumsum(words) - words
    bits = np.zeros(words.sum() * 64, bool)
    bits[np.repeat(start * 64, n) + (key % np.repeat(words * 64, n).astype(np.uint64)).astype(np.int64)] = True
    return np.split(np.packbits(bits).view(np.int64), start[1:])


def set_sketches(docs: DataFrame, order: GramOrder, width: int, percent: int) -> DataFrame:
    """Per row: _id, node (signature of its set), n, a bitmap of the set, min-hashes and the rare n-grams, one of which any similar set shares."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch, "_text", 1_000_000):
                key, first, node = order.sets(part["_text"].tolist(), width)
                n = np.diff(first)
                rare = n + (n * -percent // 100) + (n > 0)
                keys, low = key.view(np.int64), np.zeros((len(n), MIN_HASHES), np.uint64)
                for i in range(MIN_HASHES if len(key) else 0):
                    low[n > 0, i] = np.minimum.reduceat(key * np.uint64(2 * i + 3) ^ key >> np.uint64(29 + i), first[:-1][n > 0]) + np.uint64(i)
                yield pd.DataFrame({"_id": part["_id"], "node": node, "n": n, "bits": bitmaps(key, n), "hashes": list(low.view(np.int64)),
                                    "rare": [keys[a:a + k] for a, k in zip(first, rare, strict=False)]})

    return docs.mapInPandas(sketch, f"_id {docs.schema['_id'].dataType.simpleString()}, node long, n long, bits array<long>, hashes array<long>, rare array<long>")


def gram_fragments(docs: DataFrame, order: GramOrder, width: int, nodes: DataFrame) -> DataFrame:
    """(node, fragment, grams) of the sets in ``nodes`` (node, _id), whose texts are read again, and of a few others."""
    wanted = KeyFilter(nodes.select(F.xxhash64("_id").alias("key")), "key")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch[wanted.may_hold(batch["key"].to_numpy())], "_text", 1_000_000):
                key, first, node = order.sets(part["_text"].tolist(), width)
                fragment = order.fragment[(key >> 48).astype(np.int64)]
                # Texts and fragments number the rows.
                row = np.repeat(np.arange(len(part)), np.diff(first)) * FRAGMENTS + fragment
                ends = np.searchsorted(row, np.arange(len(part) * FRAGMENTS + 1))
                keys = key.view(np.int64)
                yield pd.DataFrame({"node": np.repeat(node, FRAGMENTS), "fragment": np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(part)),
                                    "grams": [keys[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]})

    return docs.withColumn("key", F.xxhash64("_id")).mapInPandas(cut, "node long, fragment int, grams array<long>")


def possible_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, na, nb) whose bitmaps allow that they are similar.

    Bits in which two bitmaps differ are n-grams that only one set has. Where these
    alone are too many, the pair is out before any n-gram is sent.
    """
    def maps_of(end: str) -> DataFrame:
        own = sketches.select(F.col("node").alias(end), F.col("bits").alias(f"of_{end}"))
        return keep_possible(own, pairs.select(end), end).dropDuplicates([end])  # equal texts share a set

    def folded(bits: Column) -> Column:
        """``bits`` at the length of the shorter map."""
        return F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.aggregate(
            F.sequence(i, F.size(bits) - 1, length), F.lit(0).cast("long"), lambda all_bits, j: all_bits.bitwiseOR(F.get(bits, j))))

    length = F.least(F.size("of_a"), F.size("of_b"))
    differing = F.aggregate(F.zip_with(folded(F.col("of_a")), folded(F.col("of_b")), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, n: s + n)
    fit = differing * (100 + percent) <= (F.col("na") + F.col("nb")) * (100 - percent)
    return pairs.join(maps_of("a"), "a").join(maps_of("b"), "b").where(fit).select("a", "b", "na", "nb")


def verified(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar: partial overlaps by fragment, summed per pair."""
    left, right = (fragments.select(F.col("node").alias(end), "fragment", F.col("grams").alias(f"of_{end}")) for end in ("a", "b"))
    split = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))))
    partial = split.join(left, ["a", "fragment"]).join(right, ["b", "fragment"]).withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
    # A set whose document is stored twice comes twice, so each fragment counts once.
    once = partial.groupBy("a", "b", "na", "nb", "fragment").agg(F.max("common").alias("common"))
    common = once.groupBy("a", "b", "na", "nb").agg(F.sum("common").alias("common"))
    return common.where(F.col("common") * 100 >= (F.col("na") + F.col("nb") - F.col("common")) * percent).select("a", "b")


def anchor_pairs(keyed: DataFrame, fits: Callable) -> DataFrame:
    """Pairs (a, b, na, nb) of each node with one anchor, the most central set with the same key.

    ``keyed`` has key, node, n and component. Central is what shares keys with many
    others, such as the text that copies were made from. A node tries the anchor with
    which it shares most keys.
    """
    sizes = keyed.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    keyed = materialize(keyed.join(sizes, "key"), "anchor-keys")
    centre = keyed.groupBy("node").agg(F.sum("sets").alias("reach"))
    first = F.max(F.struct("reach", "node", "n", "component"))
    anchors = keyed.join(centre, "node").groupBy("key").agg(first.alias("first")).select("key", "first.node", "first.n", "first.component").toDF("key", "b", "nb", "cb")
    tries = keyed.join(anchors, "key").where((F.col("component") != F.col("cb")) & fits(F.col("n"), F.col("nb")))
    best = tries.groupBy(F.col("node").alias("a"), F.col("n").alias("na"), "b", "nb").count().groupBy("a", "na").agg(F.max_by(F.struct("b", "nb"), F.struct("count", "b")).alias("best"))
    return best.select("a", "na", "best.b", "best.nb")


def spread_keys(keyed: DataFrame) -> DataFrame:
    """Keys whose sets lie in more than one component; the others have nothing left to tell."""
    return keyed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")


def with_component(rows: DataFrame, parts: DataFrame) -> DataFrame:
    return rows.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))


def narrow(values: np.ndarray) -> np.ndarray:
    """The low 48 bits of 64-bit values, as rows of six bytes."""
    return values.view(np.uint8).reshape(-1, 8)[:, :6]


def spread_grams(sets: DataFrame, grams: int) -> DataFrame:
    """Low 48 bits (low) of the n-grams in ``rare`` whose sets lie in more than one ``component``.

    Most rare n-grams occur once, and all must be looked at, so they travel as packed
    arrays of twelve bytes each: n-gram and component. A batch sends at most two
    components of an n-gram, which keeps frequent ones small. ``grams``, about how many
    there are, sets the number of groups and so bounds what a task holds.
    """
    groups = max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), grams // GROUP_GRAMS)

    def ends(group: np.ndarray, key: np.ndarray, component: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows in order of group and key, and which of them begin and end a key."""
        order = np.lexsort((component, key, group))
        key = key[order]
        new = np.r_[True, key[1:] != key[:-1]][:len(key)]
        return order, new, np.r_[new[1:], True][:len(key)]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key = np.concatenate([np.zeros(0, np.int64), *batch["rare"]]) & LOW_BITS
            component = np.repeat(batch["component"].to_numpy(np.int64), batch["rare"].str.len().to_numpy(np.int64)) & LOW_BITS
            group = (mix(key.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
            order, new, last = ends(group, key, component)
            one = component[order]
            first = one[np.flatnonzero(new)][np.cumsum(new) - 1]
            order = order[new | last & (one != first)]
            packed = np.hstack([narrow(key[order]), narrow(component[order])])
            at = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0][:len(order)])
            yield pd.DataFrame({"group": group[order][at], "packed": [part.tobytes() for part in np.split(packed, at[1:])][:len(at)]})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        packed = np.frombuffer(b"".join(rows["packed"]), np.uint8).reshape(-1, 2, 6)
        both = np.zeros((len(packed), 2, 8), np.uint8)
        both[:, :, :6] = packed
        key, component = both.view(np.int64)[:, :, 0].T
        order, new, last = ends(np.zeros(len(key), np.int8), key, component)
        apart = component[order][new] != component[order][last]
        return pd.DataFrame({"low": key[order][new][apart]})

    return sets.select("component", "rare").mapInPandas(pack, "group long, packed binary").groupBy("group").applyInPandas(compare, "low long")


def unsettled_grams(sketches: DataFrame, parts: DataFrame, grams: int) -> DataFrame:
    """(key, node, n, place in the set) of the rare n-grams that span several components."""
    sets = with_component(sketches.where("n > 0").select("node", "rare"), parts)
    spread = materialize(spread_grams(sets, grams), "spread-grams")
    wanted = KeyFilter(spread.select(F.shiftleft("low", 16).alias("key")), "key")

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["rare"].str.len().to_numpy()
            key = np.concatenate([np.zeros(0, np.int64), *batch["rare"]])
            row, place = np.repeat(np.arange(len(batch)), size), np.arange(len(key)) - np.repeat(np.cumsum(size) - size, size)
            hit = wanted.may_hold(key << 16)
            row, place = row[hit], place[hit]
            yield pd.DataFrame({"key": key[hit], "node": batch["node"].to_numpy()[row], "n": batch["n"].to_numpy()[row], "place": place})

    found = sketches.where("n > 0").select("node", "n", "rare").mapInPandas(choose, "key long, node long, n long, place long")
    exact = found.withColumn("low", F.col("key").bitwiseAND(LOW_BITS)).join(spread, "low").drop("low")
    return materialize(exact.distinct(), "unsettled-grams")


def link_nodes(sketches: DataFrame, docs: DataFrame, order: GramOrder, width: int, percent: int) -> DataFrame:
    """(node, component) of all nodes that are similar to another node."""
    def fits(na: Column, nb: Column) -> Column:
        return F.least(na, nb) * 100 >= F.greatest(na, nb) * percent

    def join_similar(pairs: DataFrame) -> None:
        """Verify pairs and merge the components they link."""
        nonlocal parts
        with WorkTables(docs.sparkSession, "candidates") as work:
            pairs = work.store(possible_pairs(work.store(pairs), sketches.where("n > 0"), percent))
            if pairs.isEmpty():
                return
            ends = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
            fragments = work.store(gram_fragments(docs, order, width, ends.join(ids, "node")))
            found = materialize(verified(pairs, fragments, percent), "similar-sets")
        if not found.isEmpty():
            parts = materialize(connected_components(found.unionByName(parts.toDF("a", "b"))), "set-components")

    ids = sketches.where("n > 0").groupBy("node").agg(F.min("_id").alias("_id"))
    parts = sketches.sparkSession.createDataFrame([], "node long, component long")
    hashes = sketches.where("n > 0").select("node", "n", F.explode("hashes").alias("key")).distinct()
    join_similar(anchor_pairs(hashes.withColumn("component", F.col("node")), fits))
    rest = unsettled_grams(sketches, parts, order.total * (100 - percent) // 100)
    join_similar(anchor_pairs(with_component(rest, parts), fits))
    left = with_component(rest, parts)
    left = materialize(left.join(spread_keys(left), "key"), "unsettled-grams")
    other = left.select("key", *(F.col(c).alias(c + "_b") for c in ("node", "n", "place", "component")))
    # Sets that have ``need`` n-grams in common have one among the first size - need + 1 of each.
    need = F.ceil((F.col("n") + F.col("n_b")) * percent / (100 + percent))
    early = (F.col("place") <= F.col("n") - need) & (F.col("place_b") <= F.col("n_b") - need)
    apart = (F.col("node") < F.col("node_b")) & (F.col("component") != F.col("component_b"))
    join_similar(left.join(other, "key").where(apart & early & fits(F.col("n"), F.col("n_b")))
                 .select(F.col("node").alias("a"), F.col("n").alias("na"), F.col("node_b").alias("b"), F.col("n_b").alias("nb")).distinct())
    return parts


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents by the Jaccard similarity of their word shingles: id, n_shingles, component_id.

    Two documents link when their sets of ``width``-word shingles have a similarity of
    at least ``percent`` %; the component is the smallest id reachable by links. Words
    are runs of anything but ASCII white space, A-Z as a-z. A text of fewer words is
    one shingle; a null text, or one without words, has none and links with nothing.
    Rows that repeat an id get a row each, judged by their own text. Other columns are
    ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    order = GramOrder(bucket_loads(docs, width))
    with WorkTables(docs.sparkSession, "set-sketches") as work:
        sketches = work.store(set_sketches(docs, order, width, percent))
        parts = link_nodes(sketches, docs, order, width, percent)
        own = materialize(with_component(sketches.select("_id", "n", "node"), parts), "document-sets")
    smallest = own.where("n > 0").groupBy("component").agg(F.min("_id").alias("smallest"))
    return own.join(smallest, "component", "left").select(
        F.col("_id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("_id")).alias("component_id"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
