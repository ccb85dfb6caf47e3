"""Language of a text by sparse multinomial regression on weighted character n-grams.

Runs of one to three letters are hashed to a fixed number of features, each counted as its
share of the text and weighted by how few documents hold it. Weights are learned one
document at a time by following the regularised leader with elastic-net penalties, which
leaves most of them at zero; a temperature fitted on documents set aside then makes the
scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurelens.llm.words import text_slices
from lurelens.sources.tables import read_table

FEATURES = 1 << 16
LONGEST = 3
MAX_DOCS_PER_LANGUAGE = 1000
SLICE_CHARS = 500_000
SCALE = 100.0


def letter_ngrams(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """(start, features, letters): where each text starts, the feature that begins at each place for each length, and the letters per text.

    Case doesn't matter, and anything but a letter counts as a space. Texts are held
    apart, so no text depends on its neighbours.
    """
    lower = [t.lower() for t in texts]
    gap = " " * (LONGEST - 1)
    points = np.frombuffer(gap.join([*lower, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.unique(points)
    is_letter = np.array([chr(p).isalpha() for p in kinds], bool)
    code = np.where(is_letter, kinds, 32)[np.searchsorted(kinds, points)].astype(np.uint32)
    start = np.cumsum([0, *(len(t) + len(gap) for t in lower)])
    letters = np.add.reduceat(np.append(code != 32, False), start[:-1], dtype=np.int64) if texts else np.zeros(0, np.int64)
    between = (start[1:, None] - np.arange(1, LONGEST)).ravel()
    features, h = [], np.zeros(len(code), np.uint32)
    for n in range(LONGEST):
        h = (h ^ np.concatenate([code[n:], np.full(min(n, len(code)), 32, np.uint32)])) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        found = (h & np.uint32(FEATURES - 1)).astype(np.int32)
        found[between] = found[-1:]  # after the last text come only spaces
        features.append(found)
    return start, features, letters


def places(start: np.ndarray) -> np.ndarray:
    """Number of places of each text, one at least."""
    return np.maximum(1, np.diff(start) - LONGEST + 1)


def document_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(features, occurrences per SCALE places) of one text, each feature once."""
    start, features, _ = letter_ngrams([text])
    counts = np.bincount(np.concatenate(features), minlength=FEATURES)
    held = np.flatnonzero(counts)
    return held, SCALE * counts[held] / places(start)[0]


def softmax(logit: np.ndarray) -> np.ndarray:
    e = np.exp(logit - logit.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def follow_the_leader(docs: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, classes: int, rate: float = 0.5, lasso: float = 0.02, ridge: float = 0.01, passes: int = 3,
                      seed: int = 0) -> np.ndarray:
    """Weights (feature, class) of a multinomial regression, learned document by document (FTRL-Proximal)."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= lasso, 0, (np.sign(z[at]) * lasso - z[at]) / ((1 + np.sqrt(n[at])) / rate + ridge))

    r = np.random.default_rng(seed)
    for _ in range(passes):
        for i in r.permutation(len(docs)):
            at, x = docs[i]
            w = weights(at)
            error = softmax(x @ w)
            error[label[i]] -= 1
            g = x[:, None] * error
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / rate * w
            n[at] = more
    return weights(slice(None))


def fit_temperature(logit: np.ndarray, label: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest.

    One more document of a random label counts in, as a few right answers don't prove that there are no wrong ones.
    """
    tried, wanted = np.geomspace(0.05, 20, 121), np.eye(logit.shape[1])[label]
    wanted = (wanted * len(label) + 1 / logit.shape[1]) / (len(label) + 1)
    loss = [-(wanted * np.log(np.maximum(softmax(logit / t), 1e-12))).sum(1).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


@dataclass
class LanguageModel:
    """Learned languages and, per feature, what one occurrence adds to each one's logit."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """(language, probability) of each text."""
        start, features, letters = letter_ngrams(texts)
        logit = np.zeros((len(texts), len(self.languages)))
        if len(texts) and self.languages:
            for f in features:
                logit += np.add.reduceat(self.weights[f], start[:-1], dtype=np.float64)
            score = softmax(logit / places(start)[:, None])
            best = score.argmax(1)
            known = letters > 0
            return [self.languages[b] if k else "und" for b, k in zip(best, known, strict=True)], np.where(known, score.max(1), 0.0)
        return ["und"] * len(texts), np.zeros(len(texts))


def is_held_out(id_column: Column) -> Column:
    """One document in four, chosen by its id, is kept out of training."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each feature, in how many texts it occurs."""
    total, n = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_CHARS):
            start, features, _ = letter_ngrams(part["text"].tolist())
            for first in range(0, len(part), 64):
                some = start[first:first + 65]
                held = np.zeros((len(some) - 1, FEATURES), bool)
                owner = np.repeat(np.arange(len(some) - 1), np.diff(some))
                for f in features:
                    held[owner, f[some[0]:some[-1]]] = True
                total += held.sum(0)
            n += len(part)
    at = np.flatnonzero(total)
    yield pd.DataFrame({"feature": np.append(at, -1), "n": np.append(total[at], n)})


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang", max_docs: int = MAX_DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the documents with a language and a letter that are not held out.

    How many documents hold a feature is counted over all of them. The regression is
    fitted on at most ``max_docs`` documents of each language, drawn by a hash of the id;
    every fifth of them only sets the temperature. They reach the driver as feature
    counts, so long texts take no more room than FEATURES numbers. Without documents the
    model knows no language.
    """
    known = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("language"))
             .where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}") & ~is_held_out(F.col("id"))))
    counts = known.select("text").mapInPandas(count_documents, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    turn = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("id"), "id"))
    drawn = known.select("id", "language").distinct().withColumn("turn", turn).where(F.col("turn") <= max_docs).select("id", "language", "turn")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [document_counts(t) for t in batch["text"]]
            yield batch[["language", "turn"]].assign(features=[f for f, _ in found], shares=[s for _, s in found])

    rows = known.join(F.broadcast(drawn), ["id", "language"]).mapInPandas(encode, "language string, turn int, features array<int>, shares array<double>").toPandas()
    if rows.empty:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    rows = rows.sort_values(["turn", "language"], kind="stable")
    total = counts.loc[counts["feature"] < 0, "n"].sum()
    rarity = np.full(FEATURES, np.log(1 + total))
    seen = counts[counts["feature"] >= 0]
    rarity[seen["feature"]] = np.log((1 + total) / (1 + seen["n"]))
    languages = sorted(rows["language"].unique())
    label = np.searchsorted(languages, rows["language"].to_numpy(str))
    bags = [(f, s * rarity[f]) for f, s in zip(rows["features"], rows["shares"], strict=True)]
    aside = (rows["turn"] % 5 == 0).to_numpy()
    w = follow_the_leader([b for b, a in zip(bags, aside, strict=True) if not a], label[~aside], len(languages))
    heat = fit_temperature(np.array([x @ w[f] for (f, x), a in zip(bags, aside, strict=True) if a]), label[aside]) if aside.any() else 1.0
    return LanguageModel(languages, (w * rarity[:, None] * SCALE / heat).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, its probability.

    Only the text counts. A null text, or one without a letter, is ``und`` with score 0,
    as is every text if the model knows no language. Input columns of these names are
    replaced; repeated rows get equal results.
    """
    docs = docs.drop("lang_pred", "score")
    at = [c.lower() for c in docs.columns].index(text_col.lower())
    kept = [f"_{i}" for i in range(len(docs.columns))]

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = pd.DataFrame({"t": batch[kept[at]].fillna("")})
            found = [model.predict(part["t"].tolist()) for part in text_slices(texts, "t", SLICE_CHARS)]
            yield batch.assign(lang_pred=[x for f, _ in found for x in f], score=np.concatenate([np.zeros(0), *(s for _, s in found)]))

    schema = ", ".join([*(f"{k} {f.dataType.simpleString()}" for k, f in zip(kept, docs.schema, strict=True)), "lang_pred string", "score double"])
    return docs.toDF(*kept).mapInPandas(predict, schema).toDF(*docs.columns, "lang_pred", "score")


def predict_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn languages from the labelled documents and predict them for all: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return predict_language(docs.select("doc_id", "text"), train_language_model(docs)).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
