"""Approximate nearest neighbours: one small-world graph per shard, shard results merged."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurelens.llm.hnsw import Graph, build, fit_single, search
from lurelens.sources.tables import materialize, read_table

SHARD_SIZE = 8192
# A shard is copied once per block of queries, so blocks are as large as shards; each is searched in steps.
QUERY_BLOCK = SHARD_SIZE
QUERY_STEP = 1024
BEAM = 128

INDEX = "dims int, shard int, vectors binary, member_of array<int>, members array<long>, layers array<int>, nodes array<int>, links array<int>"


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) without null, empty or zero vectors and those with a null or non-finite component."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (rows.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where("id is not null and v is not null")
            .where(finite & F.exists("v", lambda x: x != 0)))


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """One row per shard: its different vectors, their ids and the graph as flat arrays.

    Equal vectors are one node with their k + 1 smallest ids; more of them can't be
    among the k nearest of any query.
    """
    same = Window.partitionBy("v").orderBy("id")
    nodes = vectors.distinct().withColumn("turn", F.row_number().over(same)).where(F.col("turn") <= k + 1).groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    nodes = materialize(nodes, "distinct-vectors")
    shards = max(1, -(-nodes.count() // SHARD_SIZE))

    def to_graph(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # In random order, as neighbours that are inserted together leave the graph without long links.
        rows = rows.assign(first=rows["ids"].str[0]).sort_values("first", kind="stable").sample(frac=1, random_state=0)
        x = np.stack(rows["v"].to_numpy())
        centre, scale = fit_single(x)
        graph = build(((x - centre) / scale).astype(np.float32))
        ids = rows["ids"].to_numpy()
        return pd.DataFrame([{
            "dims": key[0], "shard": key[1], "vectors": x.tobytes(), "member_of": np.repeat(np.arange(len(ids), dtype=np.int32), [len(i) for i in ids]), "members": np.concatenate(ids),
            "layers": np.array([a for n, e in zip(graph.nodes, graph.links, strict=True) for a in (len(n), e.shape[1])], np.int32),
            "nodes": np.concatenate(graph.nodes), "links": np.concatenate([e.ravel() for e in graph.links])}])

    keyed = nodes.select(F.size("v").alias("dims"), F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int").alias("shard"), "v", "ids")
    return materialize(keyed.groupBy("dims", "shard").applyInPandas(to_graph, INDEX), "vector-index")


def shard_answers(index: pd.Series, ids: np.ndarray, queries: np.ndarray, k: int, beam: int) -> pd.DataFrame:
    """The k nearest members that one shard has for each query, with exact distances."""
    x = np.frombuffer(index["vectors"]).reshape(-1, index["dims"])
    nodes, links, node_at, link_at = [], [], 0, 0
    for n, width in np.asarray(index["layers"]).reshape(-1, 2):
        nodes.append(np.asarray(index["nodes"])[node_at:node_at + n])
        links.append(np.asarray(index["links"])[link_at:link_at + n * width].reshape(n, width))
        node_at, link_at = node_at + n, link_at + n * width
    centre, scale = fit_single(x)
    near, asked = (((a - centre) / scale).astype(np.float32) for a in (x, queries))
    found = np.concatenate([search(near, Graph(nodes, links), asked[a:a + QUERY_STEP], beam) for a in range(0, len(asked), QUERY_STEP)])
    row, column = np.nonzero(found >= 0)
    node = found[row, column]
    score = np.concatenate([np.sqrt(((x[node[a:a + 65536]] - queries[row[a:a + 65536]]) ** 2).sum(1)) for a in range(0, len(node), 65536)])
    first = np.searchsorted(index["member_of"], np.arange(len(x) + 1))
    size = (first[1:] - first[:-1])[node]
    member = np.repeat(first[node] - np.cumsum(np.r_[0, size])[:-1], size) + np.arange(size.sum())
    hits = pd.DataFrame({"query_id": np.repeat(ids[row], size), "vec_id": np.asarray(index["members"])[member], "score": np.repeat(score, size)})
    hits = hits[hits["query_id"] != hits["vec_id"]].sort_values(["query_id", "score", "vec_id"])
    return hits[hits.groupby("query_id").cumcount() < k]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest vectors by Euclidean distance for each query: query_id, rank, vec_id, score.

    Every vector is indexed, in shards of about SHARD_SIZE; each shard is searched for
    every query, in blocks, and the answers are merged. Ties go to the smaller id and a
    row is never its own neighbour. Null, zero and non-finite vectors take no part, and
    vectors only meet others of the same length. Repeated rows count once. With fewer
    candidates than ``k``, all that are found are returned.
    """
    index = build_index(usable_vectors(vectors, id_col, vector_col), k)
    asked = materialize(usable_vectors(queries, id_col, vector_col).distinct(), "vector-queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    shards = index.select("dims", "shard").toDF("dims", "shard")

    def answer(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return shard_answers(left.iloc[0], right["id"].to_numpy(), np.stack(right["v"].to_numpy()), k, beam)

    by_block = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    by_shard = asked.withColumn("dims", F.size("v")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).join(shards, "dims")
    hits = (by_block.groupBy("dims", "shard", "block").cogroup(by_shard.groupBy("dims", "shard", "block"))
            .applyInPandas(answer, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
