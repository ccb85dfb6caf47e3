"""Saved scoring context: author profiles, kept narrative clusters and the text model.

Everything is Parquet: profiles as tables, the model as a sparse (feature_id,
weight) table plus a one-row metadata table. Any part may be missing; loading
returns None for it. Saving always overwrites the model, so a skipped training
run never leaves an older model behind.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.config import NLP_HASH_DIM, NLP_LEGACY_SCALE


@dataclass
class TextModel:
    weights: np.ndarray | None  # None when training was skipped
    scale: float
    hash_dim: int
    metadata: dict

    @property
    def trained(self) -> bool:
        return self.weights is not None


@dataclass
class ScoringContext:
    authors: DataFrame | None
    clusters: DataFrame | None
    model: TextModel | None


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def save_model(spark: SparkSession, weights: DataFrame | None, metadata: dict, path: str) -> None:
    meta = dict(metadata)
    meta.setdefault("hash_dim", NLP_HASH_DIM)
    meta.setdefault("scale", 1.0)
    row = spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "metadata string")
    row.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "model_metadata"))
    if weights is None:
        weights = spark.createDataFrame([], "feature_id long, weight double")
    weights.select("feature_id", "weight").write.mode("overwrite").parquet(os.path.join(path, "model_weights"))


def load_model(spark: SparkSession, path: str) -> TextModel | None:
    meta_path = os.path.join(path, "model_metadata")
    if not _exists(spark, meta_path):
        return None
    meta = json.loads(spark.read.parquet(meta_path).first()["metadata"])
    hash_dim = int(meta.get("hash_dim", NLP_HASH_DIM))
    scale = float(meta["scale"]) if "scale" in meta else NLP_LEGACY_SCALE
    if not meta.get("trained", False):
        return TextModel(None, scale, hash_dim, meta)
    from lurelens.operators.textmodel import weight_vector
    vec = weight_vector(spark.read.parquet(os.path.join(path, "model_weights")), hash_dim)
    return TextModel(vec, scale, hash_dim, meta)


def save_context(authors: DataFrame | None, clusters: DataFrame | None, path: str) -> None:
    if authors is not None:
        authors.write.mode("overwrite").parquet(os.path.join(path, "author_profiles"))
    if clusters is not None:
        clusters.write.mode("overwrite").parquet(os.path.join(path, "narrative_clusters"))


def load_context(spark: SparkSession, path: str) -> ScoringContext:
    def part(name):
        p = os.path.join(path, name)
        return spark.read.parquet(p) if _exists(spark, p) else None

    return ScoringContext(part("author_profiles"), part("narrative_clusters"), load_model(spark, path))


def mark_complete(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([(1,)], "done int").coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "_complete"))


def is_complete(spark: SparkSession, path: str) -> bool:
    return _exists(spark, os.path.join(path, "_complete", "_SUCCESS"))


def empty_like(df: DataFrame) -> DataFrame:
    return df.filter(F.lit(False))
