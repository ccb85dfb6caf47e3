"""Counts that are kept from batch to batch and from day to day."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from lurelens.sources.profiles import add_posts, compact, read_profiles

FEED = "message_id long, received_at timestamp, text string, lang string, link string, user string, created_at string, keywords string"
START = dt.datetime(2024, 11, 24, tzinfo=dt.timezone.utc)


def made_up_feed():
    r, rows = random.Random(3), []
    for i in range(300):
        words = r.choice(["bonus, event", "bonus, event", "water, launch, city", "happy, birthday", "single"])
        when = START + dt.timedelta(minutes=r.randint(0, 3 * 1440))
        rows.append((i, when, "", "en", r.choice([None, "HTTP://a.example/x", "b.example"]), r.choice([None, " ", *"abcdefgh"]), None, words))
    return rows + rows[::10]


def test_profiles_by_day_equal_a_full_rebuild(spark, tmp_path):
    r, rows = random.Random(6), []
    for i in range(6000):
        when = None if r.random() < 0.1 else START + dt.timedelta(minutes=r.randint(0, 9999))
        hot = i % 3 == 0  # one account writes a third of all posts
        rows.append((when, r.choice("pqrs"), "hot" if hot else r.choice(["", " ", *(f"u{k}" for k in range(300))]), f"kw:n{r.randint(0, 1500)}|x", r.random() < 0.1, i % 4))
    posts = spark.createDataFrame(rows, "date_ts timestamp, platform_domain string, author_hash string, narrative_signature string, is_weak boolean, day int")
    path, whole = os.path.join(tmp_path, "days"), os.path.join(tmp_path, "whole")
    for day in (0, 1, 2, 3, 2):
        add_posts(posts.where(F.col("day") == day), path, str(day))
    compact(spark, path, whole)
    found = {(x.kind, x.name): x for x in read_profiles(spark, path).collect()}
    assert {k: tuple(x) for k, x in found.items()} == {(x.kind, x.name): tuple(x) for x in read_profiles(spark, whole).collect()}
    wanted = {}
    for when, platform, author, name, weak, _ in rows:
        for kind, key, partner in (("author", author, None if weak else name), ("narrative", None if weak else name, author.strip() and author)):
            if key:
                w = wanted.setdefault((kind, key), [0, set(), set(), []])
                w[0] += 1
                w[1] |= {partner} - {None, ""}
                w[2].add(platform)
                w[3] += [when] if when else []
    assert found.keys() == wanted.keys()
    for key, (n, partners, platforms, times) in wanted.items():
        x = found[key]
        assert (x.posts, x.platforms) == (n, len(platforms)) and x.partners == pytest.approx(len(partners), rel=0.05 if len(partners) >= 20 else 0)
        assert [t and t.astimezone(dt.timezone.utc) for t in (x.first_seen, x.last_seen)] == ([min(times), max(times)] if times else [None, None])
    assert len(wanted["author", "hot"][1]) > 500
