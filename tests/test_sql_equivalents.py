"""Jobs that have an SQL statement of the same result, compared with DuckDB."""

import os

import duckdb
from lurelens.plans.post_jobs import sample_posts_job
from lurelens.sources.posts import SAMPLE_POSTS_SQL


def _duck(small_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW posts AS SELECT * FROM read_parquet('{os.path.join(small_dir, 'posts.parquet')}')")
    return con.execute(sql).fetchall()


def test_sample_posts_equal_sql(spark, small_dir):
    got = sorted(r.post_id for r in sample_posts_job(spark, small_dir).collect())
    assert got == sorted(r[0] for r in _duck(small_dir, SAMPLE_POSTS_SQL))
