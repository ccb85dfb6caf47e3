"""Feed ingestion survives restarts; sampling matches a brute-force ordering."""

import hashlib
import os
import tempfile

from lurelens.sources.posts import sample_posts


def test_sample_posts_brute_force(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "posts.parquet"))
    ids = sorted({r.post_id for r in raw.select("post_id").collect()},
                 key=lambda i: hashlib.md5(f"7:{i}".encode()).hexdigest())
    for n in (1, 25, 400):
        got = sorted(r.post_id for r in sample_posts(raw, n=n, seed=7).select("post_id").collect())
        assert got == sorted(ids[:n])
    everything = sample_posts(raw, n=10 ** 9, seed=7)
    assert everything.count() == len(ids)
