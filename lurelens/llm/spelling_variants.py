"""Group rare spellings with the frequent word that they differ from by one letter.

Letters are hashed to a few symbols, which leaves far fewer different words. All strings
one edit away from a reduced word are few as well, so they are generated and joined with
the reduced words. Words that are one edit apart stay at most one edit apart when
reduced, so this finds every pair; the words themselves then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.llm.shingles import BASE, BASE_INVERSE, mix, powers
from lurelens.sources.tables import WorkTables, materialize, read_table

SYMBOLS = 8
# Latin letters as far as U+00FF.
LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MAX_CELLS = 1 << 20


def reduce_letters(words: list[str]) -> np.ndarray:
    """Matrix of symbols (1 to SYMBOLS), one row per word; all words have the same length."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), len(words[0]))
    return (mix(points.astype(np.uint64) + np.uint64(1)) >> np.uint64(33)) % np.uint64(SYMBOLS) + np.uint64(1)


def reduced_key(symbols: np.ndarray) -> np.ndarray:
    return (symbols * powers(BASE, symbols.shape[1])).sum(1, dtype=np.uint64)


def neighbour_keys(symbols: np.ndarray) -> np.ndarray:
    """Keys of the reduced words themselves and of all strings one edit away, one row per word.

    A key is a sum over places, so each edit changes it by a term instead of needing a new string.
    """
    place = powers(BASE, symbols.shape[1] + 1)
    before = np.pad(np.cumsum(symbols * place[:-1], 1, dtype=np.uint64), ((0, 0), (1, 0)))
    after = before[:, -1:] - before
    keys = [before[:, -1:], before[:, :-1] + after[:, 1:] * np.uint64(BASE_INVERSE)]
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        keys.append(before[:, -1:] + (symbol - symbols) * place[:-1])
        keys.append(before + symbol * place + after * np.uint64(BASE))
    return np.hstack(keys)


def by_length(words: pd.Series) -> Iterator[pd.Series]:
    """Parts of words of equal length, each of at most about MAX_CELLS letters."""
    for length, same in words.groupby(words.str.len()):
        step = max(1, MAX_CELLS // (length * SYMBOLS + 1))
        for start in range(0, len(same), step):
            yield same.iloc[start:start + step]


def add_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for words in by_length(batch["word"]):
            yield pd.DataFrame({"word": words, "n": batch["n"].loc[words.index], "key": reduced_key(reduce_letters(words.tolist())).view(np.int64)})


def list_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for words in by_length(batch["word"]):
            symbols = reduce_letters(words.tolist())
            near = np.sort(neighbour_keys(symbols), 1)
            new = np.diff(near, axis=1, prepend=near[:, :1] + np.uint64(1)) != 0
            yield pd.DataFrame({"key": np.repeat(reduced_key(symbols), new.sum(1)).view(np.int64), "near": near[new].view(np.int64)})


def near_words(words: DataFrame, work: WorkTables) -> DataFrame:
    """(word, n, other, other_n) for every two words that are exactly one edit apart, in both orders."""
    keyed = work.store(words.mapInPandas(add_keys, "word string, n long, key long"))
    # One word stands for all that reduce to the same symbols.
    reduced = keyed.groupBy("key").agg(F.min("word").alias("word"), F.sum("n").alias("n"))
    around = reduced.mapInPandas(list_neighbours, "key long, near long")
    meeting = work.store(around.join(reduced.select(F.col("key").alias("near")), "near"))
    others = keyed.toDF("other", "other_n", "near")
    return keyed.join(meeting, "key").join(others, "near").where("word <> other and levenshtein(word, other, 1) = 1").select("word", "n", "other", "other_n")


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    ``words`` has word and n, its number of occurrences, with one row per word. Two
    words are near if one inserted, deleted or replaced character makes them equal. A
    word's form is its most frequent near word (ties: the first by code point) if that
    occurs at least ``ratio`` times as often, else null; root follows the forms to the
    last one and is the word itself without a form. n_near counts the near words. A
    null word is left out.
    """
    with WorkTables(words.sparkSession, "spelling") as work:
        words = work.store(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")))
        near = near_words(words, work).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus"), F.col("other").alias("form"))).alias("best"))
        forms = work.store(words.join(near, "word", "left").withColumn("found", -F.col("best.minus") >= ratio * F.col("n"))
                           .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                   F.when(F.col("found"), F.col("best.form")).alias("form"), F.when(F.col("found"), -F.col("best.minus")).alias("form_n")))
        # Frequencies rise along the forms, so they never lead back. Each round doubles the steps taken.
        steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
        while True:
            onward = steps.toDF("root", "_onward")
            moved = work.store(steps.join(onward, "root", "left").select("word", F.coalesce("_onward", "root").alias("root"), F.col("_onward").isNotNull().alias("moved")))
            steps = moved.select("word", "root")
            if moved.where("moved").isEmpty():
                break
        return materialize(forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"), "spelling-variants")


def find_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 7) -> DataFrame:
    """(id, word) for each occurrence of a word of at least ``min_chars`` letters in whole texts.

    Words are unbroken runs of Latin letters, with A-Z in lower case. Null texts have none.
    """
    runs = F.regexp_extract_all(F.translate(text_col, UPPER, UPPER.lower()), F.lit(LETTERS + "{%d,}" % min_chars), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word"))


def count_words(occurrences: DataFrame, min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) of the words of at least ``min_chars`` characters and ``min_count`` occurrences; every row of ``occurrences`` is one."""
    return occurrences.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def group_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(count_words(find_words(read_table(spark, data_dir, "documents"))))
