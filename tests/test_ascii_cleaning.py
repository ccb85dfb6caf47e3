"""Cleaning of texts and keywords, character by character."""

import re

from pyspark.sql import functions as F

from lurelens.functions.lexicon import lexicon_match_flags
from lurelens.functions.text import normalize_folded
from lurelens.functions.tokens import phrase_finder
from lurelens.functions.unicode_fold import fold_char, fold_text
from lurelens.operators.content import _keyword_pieces


def fold_char_by_char(text):
    return "".join(map(fold_char, text))


def test_every_ascii_character_is_cleaned_as_defined(spark, vocab):
    texts = [f"ab{chr(c)}cd {chr(c)}{chr(c)} efg{chr(c)}" for c in range(128)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", normalize_folded(F.col("t")).alias("n"), _keyword_pieces(F.col("t"), vocab).alias("k")).collect()
    for r in rows:
        tagless = re.sub(r"[@#][A-Za-z0-9_]+", " ", texts[r.i])
        assert r.n == re.sub(r"[^A-Za-z0-9_']+", " ", tagless).strip(" ")
        pieces = [re.sub(" +", " ", re.sub(r"[^A-Za-z0-9_$#@' ]", " ", p)).strip(" ") for p in re.split(r"[,;|/\n\t]+", texts[r.i])]
        assert r.k == [p for p in pieces if len(p) >= 3 and p not in vocab.stop_terms]


def test_private_use_characters_fold_to_nothing(spark, vocab):
    marks = "".join(map(chr, range(0xE000, 0xF900)))
    texts = [(0, f"ab{marks}™"), (1, marks), (2, f"straße ½{marks}")]
    assert [r[0] for r in spark.createDataFrame(texts, "i int, t string").orderBy("i").select(fold_text(F.col("t"))).collect()] == [fold_char_by_char(t) for _, t in texts]


def test_lures_are_found_as_whole_words_only(spark, vocab):
    # Texts made up for the test.
    texts = ["act now", "react now", "act\t\n now!", "act-now", "act now_", "(act now)", "act , now", "you won you won", ""]
    find = phrase_finder([g.phrases for g in vocab.groups])
    flags = [r[0] for r in spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i").select(lexicon_match_flags(F.col("t"), vocab)).collect()]
    for text, matched in zip(texts, flags, strict=True):
        left = iter(matched)
        assert find(text) == [sum(next(left) for _ in g.phrases) for g in vocab.groups], text
