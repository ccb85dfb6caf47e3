"""Find personal data in texts, disguised identifiers included, with offsets into the source.

Plain identifiers are found by pattern. Then small transducers rewrite disguises -
look-alike letters, foreign and spelled digits, "at" and "dot" - while they keep for
every character the source range it came from, so what the same patterns find in the
rewritten text maps back to exact positions in the original.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lurelens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

LOCAL_RUN = re.compile(r"[A-Za-z0-9._%+-]++(@)?")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that starts inside a run of digits would also start with the run, hence the look-behind.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
IP_HINT = re.compile(r"[0-9]\.[0-9]")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Letters of other scripts that look like these ASCII letters.
LOOK_ALIKES = {
    "а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "ӏ": "l", "о": "o", "р": "p", "ѕ": "s", "х": "x", "у": "y",
    "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "Ј": "J", "К": "K", "М": "M", "О": "O", "Р": "P", "Ѕ": "S", "Т": "T", "Х": "X",
    "α": "a", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "υ": "u", "Α": "A", "Β": "B", "Ε": "E", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M",
    "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X", "Ζ": "Z", "ı": "i", "ɡ": "g", "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-", "․": ".",
}
INVISIBLE = "­​‌‍⁠﻿"
# Ranges that hold foreign digits, full-width forms and mathematical letters.
STYLED = "٠-٩۰-۹०-९①-⑨Ⓐ-ⓩ！-～\U0001d400-\U0001d7ff"
UNUSUAL = re.compile(f"[{''.join(LOOK_ALIKES)}{INVISIBLE}{STYLED}]")

DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
_WORD = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
SPELLED = re.compile(rf"(?:\b(?:plus|más)[\s-]+|\+\s?)?(?<!\w)(?:(?:{_WORD})\b|[0-9])(?:[\s,.()-]{{0,3}}(?:\b(?:{_WORD})\b|[0-9])){{6,}}", re.I)
# Three digit words in a row, in lower-case text.
SPELLED_HINT = re.compile(rf"(?:{_WORD})[\s,.-]{{1,3}}(?:{_WORD})[\s,.-]{{1,3}}(?:{_WORD})\b")
DIGIT_WORD = re.compile(rf"\b(?:{_WORD})\b", re.I)
PLUS_WORD = re.compile(r"\A(?:(?:plus|más)[\s-]+|\+\s)", re.I)

_DOT = r"(?:\s{0,3}[\[({<]\s?(?:dot|punkt|punto|point|\.)\s?[\])}>]\s{0,3}|\s{1,3}dot\s{1,3})"
_LABEL = r"[A-Za-z0-9-]{1,63}"
# Bare words "at" and "dot" are also plain language, so they need a common last label.
_TOP = r"(?:com|org|net|edu|gov|info|io|co|eu|uk|us|de|fr|es|example)\b"
DOT = re.compile(rf"(?<=[A-Za-z0-9]){_DOT}(?=[A-Za-z0-9])", re.I)
AT = re.compile(rf"(?<=[A-Za-z0-9_])(?:\s{{0,3}}[\[({{<]\s?(?:at|@|arroba)\s?[\])}}>]\s{{0,3}}(?={_LABEL}(?:{_DOT}|\.)[A-Za-z0-9])"
                rf"|\s{{1,3}}at\s{{1,3}}(?={_LABEL}(?:(?:{_DOT}|\.){_LABEL}){{0,3}}{_DOT}{_TOP})|\s{{1,3}}@\s{{0,3}}(?={_LABEL}(?:{_DOT}|\.)[A-Za-z])|@\s{{1,3}}(?={_LABEL}(?:{_DOT}|\.)[A-Za-z])"
                rf"|@(?={_LABEL}(?:\.{_LABEL}){{0,3}}{_DOT}[A-Za-z0-9]))", re.I)
DISGUISE_HINTS = ("dot", "(at", "[at", "{at", "<at", "( at", "[ at", "(@", "[@", " @", "@ ", "[.", "(.", "punkt)", "punkt]", "punto)", "punto]", "arroba")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, non-overlapping e-mail addresses, in time linear in the text."""
    at = 0
    while run := LOCAL_RUN.search(text, at):
        at = run.end()
        if run[1] and (domain := DOMAIN.match(text, at)):
            at = domain.end()
            yield run.start(), at


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by kind in the order of KINDS, then by start."""
    found: list[Span] = []
    if "@" in text:
        found += (("email", *span) for span in find_emails(text))
    if IP_HINT.search(text):
        found += (("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += (("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15)
    return found


class Rewritten:
    """A rewritten text that knows the source range of each of its characters."""

    def __init__(self, text: str):
        self.text, self.start, self.end = text, range(len(text)), range(1, len(text) + 1)

    def replace(self, changes: list[tuple[int, int, str]]) -> None:
        """Replace the ranges (start, end, new text), in order and apart; new characters get the whole range."""
        text, start, end, last = [], [], [], 0
        for a, b, new in changes:
            text += self.text[last:a], new
            start += [*self.start[last:a], *[self.start[a]] * len(new)]
            end += [*self.end[last:a], *[self.end[b - 1]] * len(new)]
            last = b
        if changes:
            self.text = "".join(text) + self.text[last:]
            self.start, self.end = [*start, *self.start[last:]], [*end, *self.end[last:]]

    def source(self, a: int, b: int) -> tuple[int, int]:
        return self.start[a], self.end[b - 1]


def plain_character(c: str) -> str:
    if c in INVISIBLE:
        return ""
    return LOOK_ALIKES.get(c) or (str(unicodedata.digit(c)) if unicodedata.digit(c, None) is not None else unicodedata.normalize("NFKC", c))


def spelled_number(run: str) -> str:
    """Digits for a run of digit words; a leading "plus" becomes the sign."""
    digits = DIGIT_WORD.sub(lambda m: DIGIT_WORDS[m[0].lower()], PLUS_WORD.sub("+", run))
    return digits[0] + re.sub(r"[^0-9]", "", digits[1:])


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that only appear once look-alikes, spelled digits and at/dot disguises are undone."""
    new, numbers = Rewritten(text), []
    if not text.isascii():
        new.replace([(m.start(), m.end(), plain_character(m[0])) for m in UNUSUAL.finditer(text)])
    if SPELLED_HINT.search(new.text.lower()):
        runs = [(m.start(), m.end(), spelled_number(m[0])) for m in SPELLED.finditer(new.text) if SPELLED_HINT.search(m[0].lower())]
        # Nobody spells out nine digits or more by chance, so these count without a sign as well.
        numbers = [("card" if len(n) >= 13 and luhn(n) else "phone", *new.source(a, b)) for a, b, n in runs if n[0] != "+" and 9 <= len(n) <= 19 and (len(n) <= 15 or luhn(n))]
        new.replace(runs)
    low = new.text.lower()
    if any(hint in low for hint in DISGUISE_HINTS):
        new.replace([(m.start(), m.end(), "@") for m in AT.finditer(new.text)])
        new.replace([(m.start(), m.end(), ".") for m in DOT.finditer(new.text)])
    if isinstance(new.start, range):
        return []
    return numbers + [(kind, *new.source(a, b)) for kind, a, b in plain_spans(new.text)]


class Taken:
    """Ranges of a text that are taken, merged and in order, so that any range is checked at once."""

    def __init__(self, spans: list[Span]):
        self.start, self.end = [], []
        for a, b in sorted(s[1:] for s in spans):
            if self.end and a < self.end[-1]:
                self.end[-1] = max(self.end[-1], b)
            else:
                self.start.append(a)
                self.end.append(b)

    def add(self, a: int, b: int) -> bool:
        """Take a range if none of it is taken yet; tells whether it was."""
        at = bisect_left(self.start, b)
        if at and self.end[at - 1] > a:
            return False
        self.start.insert(at, a)
        self.end.insert(at, b)
        return True


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(plain spans, all spans): disguised ones are added where no plain one of any kind overlaps them."""
    plain = plain_spans(text)
    every = list(plain)
    taken = Taken(plain)
    every += [span for span in disguised_spans(text) if taken.add(*span[1:])]
    return plain, sorted(every, key=lambda s: (KINDS.index(s[0]), s[1]))


def span_list(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of each text: id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_disguised.

    Counts and base_sha256 (SHA-256 of the list of spans) cover identifiers written
    plainly; ``spans`` lists all as kind:start:end, disguised ones included, with
    offsets in code points, end exclusive. A null or empty text has none: zero
    counts, the hash of an empty list and an empty ``spans``. Repeated rows give
    repeated results; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                plain, every = find_spans(text or "")
                counts = [sum(s[0] == k for s in plain) for k in KINDS]
                rows.append((key, *counts, hashlib.sha256(span_list(plain).encode()).hexdigest(), span_list(every), len(every) - len(plain)))
            yield pd.DataFrame(rows, columns=["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"])

    schema = f"id {kind}, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string, n_disguised long"
    return docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text").mapInPandas(find, schema).withColumnRenamed("id", id_col)


def find_personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
