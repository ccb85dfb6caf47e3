"""Fold text to lower-case ASCII with Spark built-ins.

Folding is: trim Unicode white space, full case folding, Turkish letters to
their ASCII base, NFKD decomposition, then drop everything outside ASCII.
Each of those steps acts on one code point at a time (NFKD reordering only moves
combining marks, which are dropped), so the whole fold is a per-code-point map.
The map is generated once from Python's ``unicodedata`` and applied inside the
JVM: ``translate`` for the code points that fold to one ASCII character, a small
lookup for the few hundred that fold to several, and a regex that drops the
rest. No Python runs per row.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurelens.config import TURKISH_ASCII
from lurelens.functions.literals import array_literal

# Unicode White_Space code points, as a Java regex character class.
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Folds of code points above U+1FFFF are all empty (checked in the tests), so the
# table scan stops there.
_SCAN_LIMIT = 0x20000
FIRST_MARK = 0xE000


def fold_char(ch: str) -> str:
    """Fold one string in pure Python; used to build the tables and in tests."""
    s = "".join(TURKISH_ASCII.get(c, c) for c in ch.casefold())
    s = unicodedata.normalize("NFKD", s)
    return "".join(c for c in s if ord(c) < 128)


@functools.lru_cache(maxsize=1)
def fold_tables() -> tuple[str, str, dict[str, str]]:
    """Return (translate_from, translate_to, multi_char_map) for non-trivial code points."""
    src = [chr(c) for c in range(ord("A"), ord("Z") + 1)]
    dst = [c.lower() for c in src]
    multi: dict[str, str] = {}
    for cp in range(0x80, _SCAN_LIMIT):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if not (unicodedata.decomposition(ch) or ch.casefold() != ch or ch in TURKISH_ASCII):
            continue
        folded = fold_char(ch)
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif len(folded) > 1:
            multi[ch] = folded
    return "".join(src), "".join(dst), multi


# The same characters as a plain string, for ``btrim``.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")


def unicode_trim(col: Column) -> Column:
    """Remove leading and trailing Unicode White_Space characters (scans only the ends)."""
    return F.btrim(col, F.lit(WHITE_SPACE_CHARS))


def collapse_white_space(col: Column) -> Column:
    """Replace each run of Unicode White_Space with a single space."""
    return F.regexp_replace(col, WHITE_SPACE_CLASS + "+", " ")


def _is_ascii(s: Column) -> Column:
    return F.octet_length(s) == F.length(s)


def fold_text(col: Column) -> Column:
    """Null to '', trim, case-fold, Turkish letters to ASCII, NFKD, keep ASCII only."""
    src, dst, multi = fold_tables()
    trimmed = unicode_trim(F.coalesce(col, F.lit("")))
    # Code points that fold to several characters first become private-use marks, one per
    # result, as a range of marks is found much faster than a class of hundreds of ranges.
    # The text's own private-use characters fold to nothing and are dropped before.
    folds = sorted(set(multi.values()))
    mark = {fold: chr(FIRST_MARK + i) for i, fold in enumerate(folds)}
    marks = "".join(mark.values())
    single = F.translate(trimmed, src + "".join(multi) + marks, dst + "".join(mark[f] for f in multi.values()))
    mark_class = f"\\x{{{FIRST_MARK:X}}}-\\x{{{FIRST_MARK + len(folds) - 1:X}}}"
    results = array_literal(folds)

    def expand(s: Column) -> Column:
        # Split only around the marks, so a long text with one ligature costs a handful
        # of lookups rather than one per character.
        pieces = F.regexp_extract_all(s, F.lit(f"[{mark_class}]|[\\x00-\\x7F]+"), F.lit(0))
        return F.array_join(F.transform(pieces, lambda p: F.when(_is_ascii(p), p).otherwise(F.get(results, F.ascii(p) - FIRST_MARK))), "")

    # Bound to variables, so that each text is translated and stripped once; most are plain ASCII then.
    stripped = F.transform(F.array(single), lambda s: F.when(_is_ascii(s), s).otherwise(F.regexp_replace(s, f"[^\\x00-\\x7F{mark_class}]+", "")))
    ascii_only = F.transform(stripped, lambda s: F.when(_is_ascii(s), s).otherwise(expand(s)))[0]
    # Pure-ASCII texts, the common case, only need lower-casing.
    return F.when(_is_ascii(trimmed), F.lower(trimmed)).otherwise(ascii_only)
