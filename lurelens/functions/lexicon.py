"""Lure lexicon and word lists, compiled into Spark column expressions.

The lexicon (lure phrases in groups, each group with a reason code) and the word
lists (call-to-action words, stopwords, weak narrative terms) are small
configuration tables. They are read once per job and turned into regex and
array-membership expressions, so matching runs in the JVM on every executor.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.functions.literals import array_literal

WORD_CHAR = "[A-Za-z0-9_]"


@dataclass(frozen=True)
class LureGroup:
    name: str
    reason_code: str
    is_strong: bool
    is_trigger: bool
    phrases: tuple[str, ...]


@dataclass(frozen=True)
class Vocabulary:
    """Lexicon groups in reason-code order plus the three word lists."""

    groups: tuple[LureGroup, ...]
    action_terms: tuple[str, ...]
    stop_terms: tuple[str, ...]
    weak_terms: tuple[str, ...]

    @property
    def group_names(self) -> tuple[str, ...]:
        return tuple(g.name for g in self.groups)

    @property
    def strong_codes(self) -> tuple[str, ...]:
        return tuple(g.reason_code for g in self.groups if g.is_strong)

    @property
    def trigger_groups(self) -> tuple[LureGroup, ...]:
        return tuple(g for g in self.groups if g.is_trigger)

    def group(self, name: str) -> LureGroup | None:
        for g in self.groups:
            if g.name == name:
                return g
        return None


def load_vocabulary(lexicon: DataFrame, terms: DataFrame) -> Vocabulary:
    """Read the two configuration tables (fixed size, tens of rows) into a Vocabulary."""
    lex_rows = lexicon.select("pattern_id", "group_name", "reason_code", "phrase", "is_strong", "is_trigger") \
        .orderBy("pattern_id").collect()
    order: list[str] = []
    info: dict[str, dict] = {}
    for r in lex_rows:
        if r.group_name not in info:
            order.append(r.group_name)
            info[r.group_name] = {"code": r.reason_code, "strong": bool(r.is_strong),
                                  "trigger": bool(r.is_trigger), "phrases": []}
        info[r.group_name]["phrases"].append(r.phrase)
    groups = tuple(LureGroup(n, info[n]["code"], info[n]["strong"], info[n]["trigger"], tuple(info[n]["phrases"]))
                   for n in order)
    term_rows = terms.select("term_id", "list_name", "term").orderBy("term_id").collect()

    def terms_of(name):
        return tuple(r.term for r in term_rows if r.list_name == name)

    return Vocabulary(groups, terms_of("action"), terms_of("stop"), terms_of("weak"))


def phrase_regex(phrase: str) -> str:
    """Whole-word, case-insensitive regex for a phrase; spaces match any white-space run."""
    words = [w for w in phrase.split(" ") if w]
    body = r"\s+".join(r"\Q" + w + r"\E" for w in words)
    return f"(?<!{WORD_CHAR})" + body + f"(?!{WORD_CHAR})"


def any_phrase_regex(phrases) -> str:
    return "(?i)(?<!" + WORD_CHAR + ")(?:" + "|".join(
        r"\s+".join(r"\Q" + w + r"\E" for w in p.split(" ") if w) for p in phrases) + ")(?!" + WORD_CHAR + ")"


def in_list(col: Column, terms) -> Column:
    """Membership in a fixed word list (false for an empty list)."""
    if not terms:
        return F.lit(False)
    return F.array_contains(array_literal(list(terms)), col)


_WORD = re.compile(r"[a-z0-9_]")
# Written out character by character, which Java looks up in a table; it tests ranges one after the other.
_PUNCTUATION = "([" + "".join(f"\\x{c:02x}" for c in range(128) if not re.match(r"[a-z0-9_ \t\n\x0b\f\r]", chr(c))) + "])"


def _canonical_py(text: str) -> str:
    s = re.sub(r"[ \t\n\x0b\f\r]+", " ", text.lower())
    return " " + re.sub(_PUNCTUATION, r" \1 ", s) + " "


def canonical_words(folded: Column) -> Column:
    """Folded text recast so that whole-word phrase matching becomes substring search.

    Lower-case; white-space runs become one space; every character that is neither a
    word character [a-z0-9_] nor white space is padded with spaces; the text is framed
    by spaces. A phrase made the same way then occurs as a substring exactly where the
    whole-word regex would match. One linear pass per row instead of one regex scan per
    phrase.
    """
    s = F.regexp_replace(F.regexp_replace(F.lower(folded), r"\s+", " "), _PUNCTUATION, " $1 ")
    return F.concat(F.lit(" "), s, F.lit(" "))


def _needs_regex(phrase: str) -> bool:
    p = " ".join(w for w in phrase.lower().split(" ") if w)
    return not (p and _WORD.match(p[0]) and _WORD.match(p[-1]))


def lexicon_match_flags(folded: Column, vocab: Vocabulary, canon: Column | None = None) -> Column:
    """Array<int> of 0/1 per lexicon phrase, in lexicon order.

    One higher-order expression over the phrase list keeps the generated code
    small however long the lexicon is. ``canon`` may pass an already
    materialised ``canonical_words`` column.
    """
    phrases = [p for g in vocab.groups for p in g.phrases]
    if not phrases:
        return F.array().cast("array<int>")
    canon = canonical_words(folded) if canon is None else canon
    if not any(_needs_regex(p) for p in phrases):
        needles = array_literal([_canonical_py(" ".join(w for w in p.lower().split(" ") if w)) for p in phrases])
        # The text travels as a lambda argument (array_repeat shares one value),
        # never captured by the lambda, so it is computed once per row.
        return F.zip_with(needles, F.array_repeat(canon, len(phrases)),
                          lambda n, c: F.contains(c, n).cast("int"))
    # Phrases that begin or end with punctuation keep the exact whole-word regex.
    flags = []
    for p in phrases:
        if _needs_regex(p):
            flags.append(folded.rlike("(?i)" + phrase_regex(p)).cast("int"))
        else:
            flags.append(F.when(F.instr(canon, F.lit(_canonical_py(" ".join(w for w in p.lower().split(" ") if w)))) > 0, 1)
                         .otherwise(0))
    return F.array(*flags)
