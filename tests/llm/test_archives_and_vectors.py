"""Web archives survive a round trip; nearest neighbours are compared with a full search."""

import io
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from lurelens.llm import neighbours
from lurelens.llm.hnsw import build, fit_single, search
from lurelens.llm.neighbours import nearest_neighbours
from lurelens.llm.web_archive import arrow_uri, read_records, stored_members, write_packages
from lurelens.sources.tables import new_work_dir


def test_members_of_zip64_files(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):  # a low limit makes even small files use the ZIP64 records
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
            z.writestr("a/ä.txt", b"first member")
            z.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
            z.writestr("b", b"second")
            z.comment = b"a comment"
        data = out.getvalue()
        found = {m.name: data[m.offset:m.offset + m.size] for m in stored_members(io.BytesIO(data), len(data))}
        assert found == {"a/ä.txt": b"first member", "b": b"second"}


def test_addresses_of_stores():
    uris = {"s3a://bucket/a b": "s3://bucket/a b", "s3n://b": "s3://b", "s3://b/c": "s3://b/c", "hdfs://host:1/s3a": "hdfs://host:1/s3a", "file:///s3a://x": "file:///s3a://x", "/s3a": "/s3a"}
    assert {u: arrow_uri(u) for u in uris} == uris


def test_archives_round_trip(spark):
    rows = [(1, "http://a.example/ü x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "\r\n\r\nbody"), (6, "u", "x" * 300_000), (7, "u", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    packages = write_packages(pages, new_work_dir(spark, "test-archive"))
    found = {int(x.id): x for x in read_records(packages).collect()}
    assert {i: x.refers_to for i, x in found.items()} == {1: "7", 2: "7", 3: "4", 4: None, 5: None, 6: None, 7: None}
    for i, _, html in rows:
        whole = found[int(found[i].refers_to or i)]
        assert bytes(whole.payload).decode() == (html or "") and found[i].payload_bytes == len((html or "").encode())
        assert found[i].payload_digest == whole.payload_digest
    assert read_records(write_packages(pages.limit(0), new_work_dir(spark, "test-archive"))).count() == 0


def test_neighbours_reach_high_recall(spark):
    r = np.random.default_rng(0)
    x = r.normal(size=(3000, 16)).round(3)
    x[100:140] = x[5]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (5, x[5].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 100 = 5 or vec_id > 9000")).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((x - x[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(len(x)), distance)) if i != query][:10]
        assert sorted(own["rank"]) == list(range(1, 11)) and np.allclose(own["score"], distance[own["vec_id"]])
        hits += len(set(best) & set(own["vec_id"]))
    assert found["query_id"].nunique() == 30 and hits >= 0.95 * 300
    assert found[found["query_id"] == 5].sort_values("rank")["vec_id"].tolist() == list(range(100, 110))


def clusters(r, n, spread):
    return np.concatenate([r.normal(size=24) + spread * r.normal(size=(3000 // n, 24)) for _ in range(n)])


@pytest.mark.parametrize("shape", ["even", "clustered", "many clusters", "far from zero", "huge"])
def test_graph_reaches_every_part_of_the_data(shape):
    r = np.random.default_rng(3)
    x = {"even": lambda: r.normal(size=(3000, 24)), "clustered": lambda: clusters(r, 60, 0.01), "many clusters": lambda: clusters(r, 300, 0.02),
         "far from zero": lambda: 100 + 0.01 * r.normal(size=(3000, 24)), "huge": lambda: 1e20 * r.normal(size=(3000, 24))}[shape]()
    x = r.permutation(x)
    centre, scale = fit_single(x)
    near = ((x - centre) / scale).astype(np.float32)
    asked = np.arange(0, 3000, 20)
    hits = 0
    for i, found in zip(asked, search(near, build(near), near[asked], 128), strict=True):
        best = np.argsort(((x - x[i]) ** 2).sum(1))[:11]
        hits += len(set(best) & set(found))
    assert hits >= 0.95 * 11 * len(asked)


def test_neighbours_in_clusters_stored_in_order_of_id(spark):
    x = clusters(np.random.default_rng(4), 60, 0.05)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    hits = sum(len(set(np.argsort(((x - x[q]) ** 2).sum(1))[1:11]) & set(own["vec_id"])) for q, own in found.groupby("query_id"))
    assert hits >= 0.95 * 10 * 60


def test_steps_and_blocks_of_queries_change_nothing(spark, monkeypatch):
    x = np.random.default_rng(7).normal(size=(400, 6))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    whole = sorted(map(tuple, nearest_neighbours(vectors, vectors.where("vec_id % 4 = 0")).collect()))
    index = neighbours.build_index(neighbours.usable_vectors(vectors, "vec_id", "embedding"), 10).toPandas().iloc[0]
    at_once = neighbours.shard_answers(index, np.arange(400), x, 10, 64)
    monkeypatch.setattr(neighbours, "QUERY_STEP", 7)
    assert neighbours.shard_answers(index, np.arange(400), x, 10, 64).equals(at_once)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 30)
    assert sorted(map(tuple, nearest_neighbours(vectors, vectors.where("vec_id % 4 = 0")).collect())) == whole and len(whole) == 1000
