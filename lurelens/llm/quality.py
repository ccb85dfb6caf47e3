"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of which only the bag is labelled. Every passage is
encoded, gated attention learns from the document labels how much each passage says,
and the attention-weighted mean of the passages is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.llm.words import text_slices
from lurelens.sources.tables import read_table

PASSAGE_BYTES = 1024
PAIR_BUCKETS = 512
N_FEATURES = PAIR_BUCKETS + 6
HIDDEN, ATTENTION = 32, 16
MAX_TRAINING_DOCS = 6000


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(features, owner): one row per passage of about PASSAGE_BYTES, with the index of its text.

    Features are the square roots of the shares of hashed byte pairs, which tell
    wording and symbols, and figures on how often the passage repeats itself. An
    empty text is one passage of zeros.
    """
    data = [t.encode() for t in texts]
    size = np.array([len(d) for d in data], np.int64)
    passages = np.maximum(1, -(-size // PASSAGE_BYTES))
    first = np.cumsum(np.r_[0, passages])
    owner = np.repeat(np.arange(len(texts)), passages)
    buffer = np.frombuffer(b"".join(data) + b"\0", np.uint8)
    start = np.cumsum(np.r_[0, size])[:-1]
    within = np.arange(len(buffer) - 1) - np.repeat(start, size)
    # Cut evenly, so that no passage is a short rest.
    passage = np.repeat(first[:-1], size) + within * np.repeat(passages, size) // np.repeat(np.maximum(size, 1), size)
    pair = (buffer[:-1].astype(np.int64) * 31 + buffer[1:].astype(np.int64) * 7919) % PAIR_BUCKETS
    counts = np.bincount(passage * PAIR_BUCKETS + pair, minlength=first[-1] * PAIR_BUCKETS).reshape(-1, PAIR_BUCKETS).astype(np.float32)
    total = counts.sum(1, keepdims=True)
    share = counts / np.maximum(total, 1)
    kinds = (counts > 0).sum(1, keepdims=True)
    entropy = -(share * np.log(np.maximum(share, 1e-9))).sum(1, keepdims=True)
    figures = [total > 0, np.log1p(total) / 7, kinds / np.sqrt(np.maximum(total, 1)) / 8, entropy / 6, np.sqrt((share ** 2).sum(1, keepdims=True)) * 4, share.max(1, keepdims=True) * 4]
    return np.hstack([np.sqrt(share) * 4, *figures]).astype(np.float32), owner


@dataclass
class PassageAttention:
    """Weights of the encoder, the gated attention and the scorer."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, owner: np.ndarray, n: int) -> dict[str, np.ndarray]:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        tanh, gate = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        logit = (tanh * gate) @ w["weigh"]
        top = np.full(n, -np.inf)
        np.maximum.at(top, owner, logit)
        e = np.exp(logit - top[owner])
        a = e / np.bincount(owner, e, n)[owner]
        z = np.zeros((n, h.shape[1]))
        np.add.at(z, owner, a[:, None] * h)
        return {"h": h, "tanh": tanh, "gate": gate, "a": a, "z": z, "score": 1 / (1 + np.exp(-(z @ w["score"] + w["bias"])))}

    def gradients(self, x: np.ndarray, owner: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, owner, len(label))
        error = (f["score"] - label) / len(label)
        dz = error[:, None] * w["score"]
        da = (dz[owner] * f["h"]).sum(1)
        dlogit = f["a"] * (da - np.bincount(owner, f["a"] * da, len(label))[owner])
        dgated = dlogit[:, None] * w["weigh"]
        dtanh, dgate = dgated * f["gate"] * (1 - f["tanh"] ** 2), dgated * f["tanh"] * f["gate"] * (1 - f["gate"])
        dh = (f["a"][:, None] * dz[owner] + dtanh @ w["attend"].T + dgate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": x.T @ dh, "encode_bias": dh.sum(0), "attend": f["h"].T @ dtanh, "gate": f["h"].T @ dgate,
                "weigh": (f["tanh"] * f["gate"]).T @ dlogit, "score": f["z"].T @ error, "bias": error.sum(keepdims=True)}


def fit(x: np.ndarray, owner: np.ndarray, label: np.ndarray, steps: int = 600, batch: int = 256, rate: float = 0.003, decay: float = 1e-4, seed: int = 0) -> PassageAttention:
    """Fit on labelled bags by Adam; ``owner`` is ascending and gives the bag of each row of ``x``."""
    r = np.random.default_rng(seed)
    shapes = {"encode": (x.shape[1], HIDDEN), "encode_bias": (HIDDEN,), "attend": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION), "weigh": (ATTENTION,), "score": (HIDDEN,), "bias": (1,)}
    w = {k: r.normal(0, 1 / np.sqrt(s[0]), s) * (not k.endswith("bias")) for k, s in shapes.items()}
    rate_of = np.clip(label.mean(), 0.01, 0.99)
    w["bias"][:] = np.log(rate_of / (1 - rate_of))
    model, first = PassageAttention(w), np.searchsorted(owner, np.arange(len(label) + 1))
    m, v = ({k: np.zeros_like(a) for k, a in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        bags = r.choice(len(label), min(batch, len(label)), replace=False)
        size = first[bags + 1] - first[bags]
        rows = np.repeat(first[bags] - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
        for k, g in model.gradients(x[rows].astype(np.float64), np.repeat(np.arange(len(bags)), size), label[bags]).items():
            g = g + decay * w[k] * (not k.endswith("bias"))
            m[k] += 0.1 * (g - m[k])
            v[k] += 0.001 * (g * g - v[k])
            w[k] -= rate * (1 - step / (steps + 1)) * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def is_held_out(id_column: Column) -> Column:
    """One document in five, chosen by its id, is kept out of training."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                        max_docs: int = MAX_TRAINING_DOCS) -> PassageAttention | None:
    """Learn from the labelled documents that are not held out, at most ``max_docs`` of them.

    That sample, the only bounded part, is drawn by a hash of the id. Passages of the
    sample are encoded on the driver. None if no labelled document is left.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & ~is_held_out(F.col(id_col))).select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
    sample = known.dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(max_docs)
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text")).join(F.broadcast(sample), "_id").orderBy("_id", "_text").toPandas()
    if rows.empty:
        return None
    features, owners, n = [], [], 0
    for part in text_slices(rows, "_text"):
        x, owner = encode_passages(part["_text"].tolist())
        features.append(x)
        owners.append(owner + n)
        n += len(part)
    return fit(np.vstack(features), np.concatenate(owners), rows["_label"].to_numpy())


def score_quality(docs: DataFrame, model: PassageAttention | None, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with score (0 to 1, higher is better) and predicted (1 from ``threshold`` on).

    Only the text counts. A null text scores as an empty one. Without a model every
    score is 0.5. Input columns named score or predicted are replaced; repeated rows
    get equal scores.
    """
    docs = docs.drop("score", "predicted")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch.iloc[:, text_at].fillna("")
            found = [np.zeros(0)]
            for part in text_slices(text.to_frame("t"), "t", 1_000_000):
                x, owner = encode_passages(part["t"].tolist())
                found.append(model.forward(x, owner, len(part))["score"] if model else np.full(len(part), 0.5))
            batch = batch.set_axis(range(batch.shape[1]), axis=1)
            batch["score"] = np.concatenate(found)
            batch["predicted"] = (batch["score"] >= threshold).astype("int32")
            yield batch.set_axis(names, axis=1)

    names = [*(f"_{i}" for i in range(len(docs.columns))), "score", "predicted"]
    text_at = [c.lower() for c in docs.columns].index(text_col.lower())
    schema = ", ".join([*(f"_{i} {f.dataType.simpleString()}" for i, f in enumerate(docs.schema)), "score double", "predicted int"])
    return docs.toDF(*names[:-2]).mapInPandas(score, schema).toDF(*docs.columns, "score", "predicted")


def score_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels and score all documents: doc_id, held_out, score, predicted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    # Only the text goes to Python and only the score comes back with the id.
    return score_quality(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
