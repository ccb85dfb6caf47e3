"""Ranked lexical search with range maxima over posting lists.

Documents are indexed in shards. A posting list holds, in document order, what a term
adds to each document's score, and a sparse table gives the place of the largest entry
of any stretch of it. The sum of these maxima over a query's terms bounds every document
of an interval, and is exact for a single one. Search therefore takes up the intervals of
highest bound first and splits each at the document where its strongest term weighs most;
once enough documents have scores that no interval can exceed, the rest is never looked at.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurelens.sources.tables import WorkTables, materialize, read_table

# Terms are runs of ASCII letters and digits and of anything beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))
MAX_BLOCK_CHARS = 4_000_000
SHARD_POSTINGS = 1 << 20
SLICE = 1 << 22
# Intervals split at a time.
WIDTH = 64


def count_terms(text: str) -> Counter[bytes]:
    """How often each term occurs in a text, which is cut between terms if it is long."""
    data, counts, start = text.encode().translate(TERM_BYTES), Counter(), 0
    while start < len(data):
        end = data.find(b" ", start + SLICE)
        end = len(data) if end < 0 else end
        counts.update(data[start:end].split())
        start = end
    return counts


@dataclass
class Shard:
    """Posting lists of some documents, one after the other in flat arrays."""

    ids: np.ndarray
    place: np.ndarray  # term * number of documents + document, ascending
    impact: np.ndarray
    best: np.ndarray  # best[k, i]: place of the largest of the 2^k impacts from i on

    @classmethod
    def build(cls, ids: np.ndarray, owner: np.ndarray, term: np.ndarray, impact: np.ndarray) -> Shard:
        place = term.astype(np.int64) * len(ids) + owner
        order = np.argsort(place, kind="stable")
        place, impact = place[order], impact[order]
        levels = [np.arange(len(place), dtype=np.int32)]
        longest = np.bincount(term).max(initial=1)
        while 1 << len(levels) <= longest:
            low = levels[-1]
            high = np.concatenate([low[1 << len(levels) - 1:], low[len(low) - (1 << len(levels) - 1):]])
            levels.append(np.where(impact[high] > impact[low], high, low))
        return cls(ids, place, impact, np.stack(levels))

    def bounds(self, terms: np.ndarray, repeats: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bound, split): the most any document of each interval can score, and where to split the interval."""
        base = terms * len(self.ids)
        a, b = np.searchsorted(self.place, base + start[:, None]), np.searchsorted(self.place, base + end[:, None])
        size = b - a
        level = np.frexp(np.maximum(size, 1))[1] - 1
        left = self.best[level, np.minimum(a, len(self.place) - 1)]
        right = self.best[level, np.maximum(b - (1 << level), 0)]
        top = np.where(self.impact[right] > self.impact[left], right, left)
        adds = np.where(size > 0, self.impact[top] * repeats, 0)
        strongest = top[np.arange(len(start)), adds.argmax(1)]
        return adds.sum(1), self.place[strongest] % len(self.ids)

    def search(self, terms: np.ndarray, repeats: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best documents with a score above 0; equal scores by ascending id."""
        start, end = np.zeros(1, np.int64), np.array([len(self.ids)])
        bound, split = self.bounds(terms, repeats, start, end)
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(start):
            least = scores[k - 1] if len(scores) >= k else 1
            keep = bound >= least
            order = np.flatnonzero(keep)
            if len(order) > WIDTH:
                order = order[np.argpartition(-bound[order], WIDTH)]
            now, later = order[:WIDTH], order[WIDTH:]
            at = split[now]
            new_start, new_end = np.concatenate([start[now], at, at + 1]), np.concatenate([at, at + 1, end[now]])
            some = new_end > new_start
            new_start, new_end = new_start[some], new_end[some]
            new_bound, new_split = self.bounds(terms, repeats, new_start, new_end)
            single = (new_end - new_start == 1) & (new_bound > 0)
            found, scores = np.concatenate([found, new_start[single]]), np.concatenate([scores, new_bound[single]])
            best = np.lexsort((self.ids[found], -scores))[:k]
            found, scores = found[best], scores[best]
            open_ = new_end - new_start > 1
            start, end = np.concatenate([start[later], new_start[open_]]), np.concatenate([end[later], new_end[open_]])
            bound, split = np.concatenate([bound[later], new_bound[open_]]), np.concatenate([split[later], new_split[open_]])
        return self.ids[found], scores


def index_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, counts) per document: its number of terms, and those in the vocabulary with their counts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                counts = count_terms(text or "")
                held = [(vocabulary[t], c) for t, c in counts.items() if t in vocabulary]
                rows.append((key, counts.total(), [t for t, _ in held], [c for _, c in held]))
            yield pd.DataFrame(rows, columns=["id", "n", "terms", "counts"])

    return docs.mapInPandas(count, "id long, n long, terms array<int>, counts array<long>")


def search_block(docs: DataFrame, queries: list[tuple[object, str]], query_type: str, k: int, work: WorkTables) -> DataFrame:
    """The ``k`` best documents of every shard for each query: item, id, score."""
    asked = [(key, count_terms(text)) for key, text in queries]
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, counts in asked for t in counts}))}
    wanted = [(key, np.array([vocabulary[t] for t in counts], np.int64), np.array(list(counts.values()), np.int64)) for key, counts in asked if counts]
    index = work.store(index_terms(docs, vocabulary))
    n_docs, n_terms, postings = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    weight = np.zeros(len(vocabulary), np.int64)
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in shards(batches):
            # Documents of similar length score alike, which keeps the bounds of intervals close.
            rows = rows.sort_values(["n", "id"], kind="stable")
            size = rows["terms"].str.len().to_numpy()
            owner, term, tf = np.repeat(np.arange(len(rows)), size), np.concatenate(rows["terms"].to_numpy()), np.concatenate(rows["counts"].to_numpy())
            long = 75 + 25 * rows["n"].to_numpy() * n_docs // n_terms
            shard = Shard.build(rows["id"].to_numpy(), owner, term, weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * long[owner])))
            for key, terms, repeats in wanted:
                ids, scores = shard.search(terms, repeats, k)
                if len(ids):
                    yield pd.DataFrame({"item": [key] * len(ids), "id": ids, "score": scores})

    parts = max(1, -(-postings // SHARD_POSTINGS))
    return index.where(F.size("terms") > 0).repartition(parts, F.xxhash64("id", "n")).mapInPandas(search, f"item {query_type}, id long, score long")


def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches put together until they hold SHARD_POSTINGS postings."""
    held, size = [], 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            size += batch["terms"].str.len().sum()
        if size >= SHARD_POSTINGS:
            yield pd.concat(held)
            held, size = [], 0
    if held:
        yield pd.concat(held)


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that best match each query's words: query id, rank, document id, score.

    A term that few documents hold weighs more; its repeats in one document add less and
    less, and less again in a long document. Terms that a query repeats count each time.
    Scores are whole numbers and agree on every run. Equal scores go to the smaller id,
    and only scores above 0 are ranked. Null and empty texts match nothing. Document ids
    are integers; rows that repeat an id are documents of their own, and rows that repeat
    a query are one query. Queries that share an id but not a text are ranked together.

    Queries are taken in blocks of bounded size, and the documents are read once for each.
    """
    asked = queries.where(F.length(query_text_col) > 0).select(F.col(query_col).alias("item"), F.col(query_text_col).alias("text")).distinct()
    kind = queries.schema[query_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // MAX_BLOCK_CHARS + 1
    ranked = None
    for block in range(blocks):
        with WorkTables(docs.sparkSession, "ranked-search") as work:
            rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
            hits = search_block(texts, [tuple(r) for r in rows], kind, k, work)
            rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
            best = materialize(hits.withColumn("rank", rank).where(F.col("rank") <= k), "ranked-documents")
        ranked = best if ranked is None else ranked.unionByName(best)
    return ranked.select(F.col("item").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def ranked_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item: item_id, rank, doc_id, score."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
