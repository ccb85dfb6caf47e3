"""A post's characters, words, lure phrases and most frequent terms, counted per Arrow batch.

Counting distinct words takes a sort and several passes over arrays with Spark's own
functions; Python's ``Counter`` does it in one, more than ten times faster.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lurelens.functions.lexicon import WORD_CHAR, Vocabulary
from lurelens.functions.text import WORD_TOKEN

TEXT_SIGNATURE_TERMS = 10
KEYWORD_SIGNATURE_TERMS = 8
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTED = {"upper": UPPER, "letters": UPPER + UPPER.lower(), "digits": b"0123456789", "marks": b"!?"}
FIGURES = {**dict.fromkeys(COUNTED, "int"), "words": "int", "different": "int", "most": "int", "actions": "int", "terms": "string", "keywords": "string", "lures": "array<int>"}
ARROW_TYPES = {"int": pa.int32(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
_WORDS = re.compile(WORD_TOKEN)
_WHITE_SPACE = re.compile("[ \t\n\x0b\f\r]+")


def top_terms(tokens: list[str], k: int) -> str:
    """Signature: the ``k`` most frequent tokens (ties: first appearance), sorted by code point and joined with '|'."""
    counts = Counter(tokens)
    return "|".join(sorted(sorted(counts, key=counts.get, reverse=True)[:k]))


def phrase_finder(groups: list[tuple[str, ...]]) -> Callable[[str], list[int]]:
    """Function that counts, per group, the phrases standing as whole words in a lower-case text."""
    # Few phrases stand in a text at all; only those are searched for as whole words.
    wanted = [(phrase, re.compile(f"(?<!{WORD_CHAR}){re.escape(phrase)}(?!{WORD_CHAR})"), i)
              for i, phrases in enumerate(groups) for phrase in (" ".join(p.lower().split()) for p in phrases)]

    def find(text: str) -> list[int]:
        text, found = _WHITE_SPACE.sub(" ", text), [0] * len(groups)
        for phrase, whole, i in wanted:
            if phrase in text and whole.search(text):
                found[i] += 1
        return found

    return find


def count_tokens(text: Column, folded: Column, normalized: Column, keywords: Column, vocab: Vocabulary) -> Column:
    """Struct of counts and signatures of a post; none of the columns may be null.

    Of ``text``: upper (capitals), letters, digits and marks (! and ?), ASCII ones only. Of
    ``folded``: words, different ones, most (count of the most frequent) and actions (call-to-action
    words), and lures, the number of phrases found of each lexicon group. terms and keywords are the
    signatures of the ``normalized`` text and the list ``keywords``.
    """
    groups = [g.phrases for g in vocab.groups]
    stop, action = frozenset(vocab.stop_terms), frozenset(vocab.action_terms)

    def count(find: Callable[[str], list[int]], text: bytes, folded: str, normalized: str, keywords: str) -> tuple:
        folded = folded.lower()
        words = Counter(_WORDS.findall(folded))
        terms = [t for t in normalized.split(" ") if len(t) >= 3 and t not in stop]
        return (*[len(text) - len(text.translate(None, chars)) for chars in COUNTED.values()],
                words.total(), len(words), max(words.values(), default=0), sum(n for w, n in words.items() if w.strip("#@$") in action),
                top_terms(terms, TEXT_SIGNATURE_TERMS), top_terms(keywords.split("\n") if keywords else [], KEYWORD_SIGNATURE_TERMS), find(folded))

    @F.arrow_udf(", ".join(f"{name} {kind}" for name, kind in FIGURES.items()))
    def counted(*columns: pa.Array) -> pa.Array:
        find = phrase_finder(groups)
        rows = [count(find, *row) for row in zip(*[c.to_pylist() for c in columns])]
        values = zip(*rows) if rows else [[]] * len(FIGURES)
        return pa.StructArray.from_arrays([pa.array(v, ARROW_TYPES[kind]) for v, kind in zip(values, FIGURES.values())], list(FIGURES))

    # Keywords hold no line break, as they are split there.
    return counted(text.cast("binary"), folded, normalized, F.array_join(keywords, "\n"))
