"""Hashed n-gram text model trained on the corpus's own confident posts.

Features are hashed word, word-pair and character 3-5-gram ids (CRC-32 modulo
2^17), built with Spark array functions. Training counts, per feature id, the
positive and negative training posts that contain it: an explode followed by a
partially aggregated group-by whose result is bounded by the hash size.
Weights are smoothed, clipped log-odds. Scoring takes the mean weight of a
post's ids; the weight vector (at most 2^17 doubles, about 1 MB) is shipped to
executors and applied per Arrow batch, so no per-feature rows are shuffled.
``text_scores`` also finds the ids there, for all character n-grams of a batch at
once, as every text of a corpus may have to be scored, but few are trained on.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.config import (
    HIGH_THRESHOLD,
    LOW_CONTENT_RISK,
    NLP_ALPHA,
    NLP_CHAR_SOURCE_LIMIT,
    NLP_HASH_DIM,
    NLP_MAX_DOCS_PER_CLASS,
    NLP_MAX_WORD_TOKENS,
    NLP_MIN_DOCS_PER_CLASS,
    NLP_SEED,
    NLP_WEIGHT_LIMIT,
)
from lurelens.functions.lexicon import Vocabulary, in_list
from lurelens.functions.text import CONTENT_TOKEN
from lurelens.sources.posts import smallest_hash_cut

MODEL_NAME = "hashed-ngram-logodds-v1"
CHAR_GRAMS = (3, 4, 5)
# Texts whose n-grams are held in memory together.
TEXTS_AT_ONCE = 1024


def model_tokens(normalized: Column, vocab: Vocabulary) -> Column:
    toks = F.regexp_extract_all(normalized, F.lit(CONTENT_TOKEN), F.lit(0))
    return F.filter(toks, lambda t: (F.length(t) >= 2) & ~in_list(t, vocab.stop_terms))


def _char_grams(src: Column, n: int) -> Column:
    count = F.greatest(F.length(src) - n + 1, F.lit(0))
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    # The source string is handed to the lambda as an argument (array_repeat
    # shares one value), never captured, so it is built once per row.
    return F.zip_with(starts, F.array_repeat(src, count),
                      lambda i, s: F.concat(F.lit(f"c{n}:"), F.substring(s, i, n)))


def add_feature_ids(df: DataFrame, normalized_col: str, vocab: Vocabulary, out_col: str = "feature_ids",
                    hash_dim: int = NLP_HASH_DIM) -> DataFrame:
    """Add ``out_col`` (distinct ascending ids) and ``feature_count``."""
    df = df.withColumn("_mtok", model_tokens(F.col(normalized_col), vocab))
    df = df.withColumns({
        "_t120": F.slice("_mtok", 1, NLP_MAX_WORD_TOKENS),
        "_csrc": F.substring(F.array_join("_mtok", " "), 1, NLP_CHAR_SOURCE_LIMIT),
    })
    words = F.transform("_t120", lambda t: F.concat(F.lit("w:"), t))
    pairs = F.filter(F.zip_with("_t120", F.slice("_t120", 2, NLP_MAX_WORD_TOKENS),
                                lambda a, b: F.concat(F.lit("wb:"), a, F.lit("_"), b)), lambda x: x.isNotNull())
    grams = F.concat(words, pairs, _char_grams(F.col("_csrc"), 3), _char_grams(F.col("_csrc"), 4),
                     _char_grams(F.col("_csrc"), 5))
    ids = F.sort_array(F.array_distinct(F.transform(grams, lambda g: F.pmod(F.crc32(F.encode(g, "UTF-8")),
                                                                           F.lit(hash_dim)).cast("long"))))
    df = df.withColumn(out_col, ids).drop("_mtok", "_t120", "_csrc")
    return df.withColumn("feature_count", F.size(out_col).cast("int"))


# What labels are chosen by, beside the scores.
LABEL_COLUMNS = ("stripped_char_len", "has_meaningful_text")


def pseudo_labels(scored: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Confident posts: label 1 for High with a strong reason and no EMPTY_TEXT, label 0
    for risk <= 0.20 with LOW_CONTENT_RISK and no strong reason; both need 35+
    characters and a non-empty text signature. Other posts are dropped."""
    strong = F.arrays_overlap(F.col("reason_codes"), F.array(*[F.lit(c) for c in vocab.strong_codes])) \
        if vocab.strong_codes else F.lit(False)
    base = (F.col("stripped_char_len") >= 35) & F.col("has_meaningful_text")
    pos = base & (F.col("risk_score") >= HIGH_THRESHOLD) & strong & ~F.array_contains("reason_codes", "EMPTY_TEXT")
    neg = base & (F.col("risk_score") <= 0.20) & F.array_contains("reason_codes", LOW_CONTENT_RISK) & ~strong
    return scored.withColumn("label", F.when(pos, 1).when(neg, 0)).filter(F.col("label").isNotNull())


@dataclass
class TrainingPlan:
    positives: int
    negatives: int
    per_class: int
    trained: bool


def balanced_sample(labelled: DataFrame, seed: int = NLP_SEED, max_per_class: int = NLP_MAX_DOCS_PER_CLASS,
                    min_per_class: int = NLP_MIN_DOCS_PER_CLASS) -> tuple[DataFrame, TrainingPlan]:
    """The same number m = min(positives, negatives, max_per_class) of posts per
    class, chosen by smallest md5('<seed>:<post_id>') (repeatable, independent of
    partitioning). Below ``min_per_class`` nothing is chosen."""
    counts = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    pos, neg = int(counts.get(1, 0)), int(counts.get(0, 0))
    m = min(pos, neg, max_per_class)
    plan = TrainingPlan(pos, neg, m, m >= min_per_class)
    if not plan.trained:
        return labelled.limit(0), plan
    keyed = labelled.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("post_id").cast("string"))))
    parts = []
    for lab in (1, 0):
        cls = keyed.filter(F.col("label") == lab)
        cut = smallest_hash_cut(cls.select("_h"), m)
        parts.append(cls.filter(F.col("_h") <= F.lit(cut)))
    return parts[0].unionByName(parts[1]).drop("_h"), plan


def train_weights(training: DataFrame, per_class: int, ids_col: str = "feature_ids") -> DataFrame:
    """Per seen feature id: smoothed, clipped log ratio of positive and negative
    document frequencies. At most ``hash_dim`` rows."""
    # The outer form, as Spark asks whether the list is empty before it explodes it, which would build every list several times.
    occ = training.select("label", F.explode_outer(ids_col).alias("feature_id")).where("feature_id is not null")
    df = occ.groupBy("feature_id").agg(F.count_if(F.col("label") == 1).alias("pos_docs"),
                                       F.count_if(F.col("label") == 0).alias("neg_docs"))
    denom = float(per_class) + 2.0 * NLP_ALPHA
    raw = F.log((F.col("pos_docs") + NLP_ALPHA) / denom) - F.log((F.col("neg_docs") + NLP_ALPHA) / denom)
    w = F.least(F.greatest(raw, F.lit(-NLP_WEIGHT_LIMIT)), F.lit(NLP_WEIGHT_LIMIT))
    return df.select("feature_id", w.alias("weight"), "pos_docs", "neg_docs")


def weight_vector(weights: DataFrame, hash_dim: int = NLP_HASH_DIM) -> np.ndarray:
    """Dense weight vector; unseen ids weigh 0. Bounded by ``hash_dim``."""
    vec = np.zeros(hash_dim, dtype=np.float64)
    pdf = weights.select("feature_id", "weight").toPandas()
    if len(pdf):
        vec[pdf["feature_id"].to_numpy(dtype=np.int64)] = pdf["weight"].to_numpy(dtype=np.float64)
    return vec


def mean_weight_sigmoid(ids: pa.Array, weights: np.ndarray, scale: float) -> pa.Array:
    """sigmoid(scale * mean weight of each row's ids); null for empty or null lists."""
    if isinstance(ids, pa.ChunkedArray):
        ids = ids.combine_chunks()
    lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    w = weights[flat] if len(flat) else np.zeros(0)
    sums = np.zeros(len(lengths))
    nonempty = lengths > 0
    if nonempty.any():
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        sums[nonempty] = np.add.reduceat(w, starts[nonempty])
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = sums / np.where(nonempty, lengths, 1)
    z = scale * mean
    out = np.where(z >= 0, 1.0 / (1.0 + np.exp(-np.abs(z))), np.exp(-np.abs(z)) / (1.0 + np.exp(-np.abs(z))))
    out = np.clip(out, 0.0, 1.0)
    return pa.array(out, mask=~nonempty, type=pa.float64())


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


def feature_lists(texts: list[str], stop: frozenset[str], hash_dim: int = NLP_HASH_DIM) -> pa.ListArray:
    """The ids that ``add_feature_ids`` gives normalized texts."""
    token, table = re.compile(CONTENT_TOKEN), _crc_table()
    words, rows, sources = [], [], []
    for i, text in enumerate(texts):
        tokens = [t for t in token.findall(text) if len(t) >= 2 and t not in stop]
        sources.append(" ".join(tokens)[:NLP_CHAR_SOURCE_LIMIT].encode())
        first = tokens[:NLP_MAX_WORD_TOKENS]
        grams = [*[f"w:{t}" for t in first], *[f"wb:{a}_{b}" for a, b in zip(first, first[1:])]]
        words += [zlib.crc32(g.encode()) for g in grams]
        rows.append(len(grams))
    found = [np.repeat(np.arange(len(texts)), rows) * hash_dim + np.array(words, np.int64) % hash_dim]
    chars = np.frombuffer(b"".join(sources), np.uint8)
    lengths = np.array([len(s) for s in sources], np.int64)
    row, left = np.repeat(np.arange(len(texts)), lengths), np.repeat(np.cumsum(lengths), lengths) - np.arange(len(chars))
    # A checksum is linear: that of a prefix and an n-gram is that of the prefix and n zeros, combined with the n-gram's own.
    crc = np.zeros(len(chars), np.uint32)
    for n in range(1, max(CHAR_GRAMS) + 1):
        inside = left >= n
        row, left, crc = row[inside], left[inside], crc[inside]
        at = np.flatnonzero(inside) if n == 1 else at[inside]
        crc = table[(crc ^ chars[at + n - 1]) & 0xFF] ^ (crc >> 8)
        if n in CHAR_GRAMS:
            found.append(row * hash_dim + (crc ^ np.uint32(zlib.crc32(f"c{n}:".encode() + bytes(n)))).astype(np.int64) % hash_dim)
    ids = np.sort(np.concatenate(found))
    ids = ids[np.diff(ids, prepend=-1) > 0]
    return pa.ListArray.from_arrays(np.searchsorted(ids, np.arange(len(texts) + 1) * hash_dim).astype(np.int32), ids % hash_dim)


def text_scores(normalized: Column, vocab: Vocabulary, weights: np.ndarray, scale: float, hash_dim: int = NLP_HASH_DIM) -> Column:
    """Struct of a normalized text's feature_count and model score (null without features)."""
    stop = frozenset(vocab.stop_terms)

    @F.arrow_udf("feature_count int, score double")
    def _scores(texts: pa.Array) -> pa.Array:
        parts = [feature_lists(texts.slice(i, TEXTS_AT_ONCE).to_pylist(), stop, hash_dim) for i in range(0, len(texts), TEXTS_AT_ONCE)]
        counts = [p.value_lengths().cast(pa.int32()) for p in parts]
        scores = [mean_weight_sigmoid(p, weights, scale) for p in parts]
        return pa.StructArray.from_arrays([pa.concat_arrays(counts) if parts else pa.array([], pa.int32()), pa.concat_arrays(scores) if parts else pa.array([], pa.float64())],
                                          ["feature_count", "score"])

    return _scores(F.coalesce(normalized, F.lit("")))


def text_model_score(ids: Column, weights: np.ndarray, scale: float) -> Column:
    """Column: model score of an array of feature ids (null with no ids)."""
    spark_weights = weights.astype(np.float64)

    @F.arrow_udf("double")
    def _score(col: pa.Array) -> pa.Array:
        return mean_weight_sigmoid(col, spark_weights, scale)

    return _score(ids)
