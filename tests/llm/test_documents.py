"""Corpus operators over documents, against brute force on small made-up rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from lurelens.llm import decontamination
from lurelens.operators.components import connected_components
from lurelens.llm.decontamination import drop_leaks, find_leaks, least_distance, normal_form
from lurelens.llm.mixing import mix_to_weights
from lurelens.llm.near_duplicates import bitmaps, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def edit_distance(a, b, anywhere=False):
    """Edit distance of two texts, or of ``a`` and any part of ``b``."""
    row = [0 if anywhere else j for j in range(len(b) + 1)]
    for i, c in enumerate(a, 1):
        new = [i]
        for j, d in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row) if anywhere else row[-1]


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_duplicate_groups(rows):
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    r = random.Random(2)
    base = [[r.choice("abcdefghijklmnopqrstuvwxyz") + str(r.randint(0, 30)) for _ in range(r.randint(3, 80))] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "ONE  two"), (5, "one"), (6, "É a"), (7, "é a")]
    for i in range(8, 130):
        words = list(r.choice(base))
        for _ in range(r.randint(0, 3)):
            words[r.randrange(len(words))] = f"edit{r.randint(0, 3)}"
        rows.append((i, r.choice([" ", "\t", "  "]).join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    found = {x.doc_id: (x.n_shingles, x.component_id) for x in near_duplicates(docs).collect()}
    assert found == near_duplicate_groups(rows)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bit_parallel_distance():
    r = random.Random(3)
    for _ in range(1000):
        a, b = ("".join(r.choice("abc") for _ in range(r.randint(1, n))) for n in (12, 20))
        bits = {c: sum(1 << i for i, x in enumerate(a) if x == c) for c in a}
        assert least_distance(bits, len(a), b) == edit_distance(a, b, anywhere=True)


def test_leaks_are_found_with_small_edits(spark):
    item = "Which of these made-up rivers flows through the largest number of made-up towns?"
    edited = item.replace("largest", "larges").replace("towns", "tovns").upper()
    docs = spark.createDataFrame([(1, f"Before. {item} After."), (2, f"x  {edited}\n y"), (3, "clean " * 50), (4, None), (5, ""), (6, item[:60])], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, item), (9, "short"), (10, None)], "item_id long, text string")
    assert {tuple(x) for x in find_leaks(docs, bench).collect()} == {(1, 7, 0), (1, 8, 0), (2, 7, 2), (2, 8, 2)}
    assert sorted(x.doc_id for x in drop_leaks(docs, bench).collect()) == [3, 4, 5, 6]
    assert find_leaks(docs, bench.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "Q: Who made  the ark? A: Noah"), (2, "who made the ark?s"), (3, "Noahs who mode the ark?"), (4, "noah")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "Who made the ark?"), (8, "Noah"), (9, " ")], "item_id long, text string")
    assert {tuple(x) for x in find_leaks(docs, bench).collect()} == {(1, 7, 0), (2, 7, 0), (1, 8, 0), (4, 8, 0)}
    assert sorted(x.doc_id for x in drop_leaks(docs, bench).collect()) == [3, 4]


def test_leaks_match_a_full_search(spark, monkeypatch):
    r = random.Random(8)
    items = ["".join(r.choice("abcde ") for _ in range(n)).strip() for n in (6, 19, 20, 25, 31, 32, 45, 70) for _ in range(3)]
    texts = []
    for i in range(96):  # made-up items with a few letters changed, between other letters
        item = list(items[i % len(items)])
        for _ in range(r.randint(0, i // len(items) * 2)):
            at = r.randrange(len(item))
            item[at:at + 1] = r.choice([[], ["e"], [item[at], "a"]])
        texts.append("".join(r.choice("abcde ") for _ in range(r.randint(0, 30))) + r.choice([" ", ""]) + "".join(item) + r.choice([" ", "b"]))
    wanted = set()
    for d, text in enumerate(map(normal_form, texts)):
        for i, item in enumerate(map(normal_form, items)):
            budget = len(item) * 5 // 100
            edits = edit_distance(item, text, anywhere=True) if budget else 0 if re.search(rf"(?<!\w){item}(?!\w)", text) else 1
            if edits <= budget:
                wanted.add((d, i, edits))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert len({i for _, i, _ in wanted}) > 15
    for block in (decontamination.MAX_BLOCK_CHARS, 400):  # the second needs several blocks
        monkeypatch.setattr(decontamination, "MAX_BLOCK_CHARS", block)
        assert {tuple(x) for x in find_leaks(docs, bench).collect()} == wanted


def test_mix_meets_its_targets(spark):
    r = random.Random(4)
    rows = [(i, r.choice(["a", "b", "b", "b", "c", None]), "w " * r.randint(0, 40)) for i in range(400)] + [(None, "ä", None), (500, "ä", "one"), (500, "ä", "one")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("target", F.lit("clash"))
    mixed = mix_to_weights(docs).collect()
    size = {s: sum(len(t.split()) for _, x, t in rows if x == s and t) for s in ("a", "b", "c", "ä", None)}
    # Weights 1, 2, 3, 1, 2 by code point, null last; what a source can't take goes to the others.
    weight, left, target = dict(zip(size, (1, 2, 3, 1, 2))), sum(size.values()), {}
    while full := [s for s in size if s not in target and left * weight[s] / sum(w for k, w in weight.items() if k not in target) > 3 * size[s]]:
        target |= {s: 3 * size[s] for s in full}
        left = sum(size.values()) - sum(target.values())
    rest = sum(w for k, w in weight.items() if k not in target)
    target |= {s: left * weight[s] / rest for s in size if s not in target}
    for s in size:
        own = [x for x in mixed if x.source == s]
        assert own[0].source_size == size[s] and own[0].target == pytest.approx(target[s])
        assert sum(x.taken for x in own) == pytest.approx(target[s], abs=2)
        assert all(0 <= x.taken <= 3 * x.size for x in own)
    assert sorted(map(str, mixed)) == sorted(map(str, mix_to_weights(docs.repartition(3)).collect()))


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(10, 30)]
    star = [(50, i) for i in range(40, 60)]
    loop = [(70, 71), (71, 72), (72, 70), (70, 71)]
    edges = spark.createDataFrame(chain + star + loop, "a long, b long")
    found = sorted(map(tuple, connected_components(edges).collect()))
    assert found == [*((i, 10) for i in range(10, 31)), *((i, 40) for i in range(40, 60)), *((i, 70) for i in range(70, 73))]


def test_bitmaps_grow_with_their_sets():
    rng = np.random.default_rng(5)
    sizes = np.array([0, 1, 40, 3000])
    key = rng.integers(0, 1 << 62, sizes.sum()).astype(np.uint64)
    maps = bitmaps(key, sizes)
    assert [len(m) for m in maps] == [1, 1, 2, 128]
    set_bits = [int(np.unpackbits(m.view(np.uint8)).sum()) for m in maps]
    assert set_bits[:2] == [0, 1] and all(0 < b <= n for b, n in zip(set_bits[1:], sizes[1:], strict=True))
