"""Text cleaning, platform, date and signature column builders.

All builders return ``Column`` expressions that run inside the JVM. Arrays that
later lambdas read are meant to be materialised as their own columns first
(see ``lurelens.operators.content``) so that the lambdas do not re-evaluate them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurelens.config import LINK_PATTERN
from lurelens.functions.unicode_fold import WHITE_SPACE_CLASS, collapse_white_space, unicode_trim

# Raw-text hashtags and mentions: '#' or '@' and a run of Unicode letters, digits or '_'.
RAW_HASHTAG = r"#[\p{L}\p{N}_]+"
RAW_MENTION = r"@[\p{L}\p{N}_]+"
# Link pattern, case-insensitive with Unicode case folding.
# A domain can only start where a run of domain characters does, or where the last link
# ended; saying so keeps the search linear in a long unbroken word.
LINEAR_LINK_PATTERN = LINK_PATTERN.replace("|[A-Za-z0-9.-]+", r"|(?:\G|(?<![A-Za-z0-9.-]))[A-Za-z0-9.-]+")
LINK_REGEX_RAW = "(?iu)(?:" + LINEAR_LINK_PATTERN + ")"
LINK_REGEX_ASCII = "(?i)(?:" + LINEAR_LINK_PATTERN + ")"
# What every link holds. Texts without it, which are most, needn't be searched for links.
LINK_HINT = r"://|[Ww]\.|\.\S"
# Token patterns.
WORD_TOKEN = r"[A-Za-z0-9_$#@']+"
CONTENT_TOKEN = r"[A-Za-z0-9_']+"
# ASCII characters that are no part of a content token.
NO_TOKEN_CHARS = "".join(c for c in map(chr, range(128)) if not re.fullmatch(CONTENT_TOKEN, c))


def spaces_for(ascii_text: Column, chars: str) -> Column:
    """``ascii_text`` with a space for each of ``chars``, and one space for each run of spaces.

    A lookup per character is several times faster than a regex that stops at every word.
    """
    return F.regexp_replace(F.translate(ascii_text, chars, " " * len(chars)), "  +", " ")


def count_links(text: Column) -> Column:
    return F.when(text.rlike(LINK_HINT), F.regexp_count(text, F.lit(LINK_REGEX_RAW))).otherwise(F.when(text.isNotNull(), 0))


def normalize_folded(folded: Column) -> Column:
    """Folded text, which is ASCII, without links, tags, mentions and punctuation, single-spaced."""
    s = F.when(folded.rlike(LINK_HINT), F.regexp_replace(folded, LINK_REGEX_ASCII, " ")).otherwise(folded)
    s = F.regexp_replace(s, r"[@#][A-Za-z0-9_]+", " ")
    return F.btrim(spaces_for(s, NO_TOKEN_CHARS))


def text_preview(col: Column, limit: int) -> Column:
    """Single-line preview: trim, collapse white space, cut to ``limit`` with '...'."""
    s = collapse_white_space(unicode_trim(F.coalesce(col, F.lit(""))))
    cut = F.concat(F.substring(s, 1, max(limit - 3, 0)), F.lit("..."))
    return F.when(F.length(s) <= limit, s).otherwise(cut)


def platform_domain(url: Column) -> Column:
    """Host of a URL or bare domain, with user info and port; 'unknown' when there is none."""
    rest = F.regexp_replace(F.lower(unicode_trim(url)), "^[a-z][a-z0-9+.-]*://", "")
    host = F.replace(F.regexp_extract(rest, "^[^/?#]*", 0), F.lit("www."), F.lit(""))
    host = F.regexp_replace(host, r"^\.+|\.+$", "")
    return F.when(url.isNull() | (host == ""), F.lit("unknown")).otherwise(host)


# ISO-8601 subset accepted as a posting time.
_DATE_RE = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?$"
)
_FULL_DATE_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:\d{2})?$"


def parse_post_date(col: Column) -> Column:
    """Parse a posting time to a UTC timestamp; anything outside the accepted form gives null.

    Accepted, after trimming: YYYY-MM-DD, optionally 'T' or one space and HH:MM or
    HH:MM:SS with up to six fraction digits, optionally 'Z' or +-HH:MM. No zone means
    UTC. Invalid calendar values (Feb 30, hour 24) give null.
    """
    s = unicode_trim(col)
    ok = s.rlike(_DATE_RE)

    def g(i):
        return F.regexp_extract(s, _DATE_RE, i)

    hh = F.when(g(4) == "", F.lit("00")).otherwise(g(4))
    mi = F.when(g(5) == "", F.lit("00")).otherwise(g(5))
    ss = F.when(g(6) == "", F.lit("00")).otherwise(g(6))
    frac = F.rpad(g(7), 6, "0")
    zone = F.when(g(8).isin("", "Z"), F.lit("+00:00")).otherwise(g(8))
    general = F.concat(g(1), F.lit("-"), g(2), F.lit("-"), g(3), F.lit("T"), hh, F.lit(":"), mi, F.lit(":"), ss,
                         F.lit("."), frac, zone)
    # Most dates are written in full, so that their parts are found by place.
    end = F.substring(s, 20, 6)
    full = F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 8), F.lit(".000000"), F.when(end.isin("", "Z"), F.lit("+00:00")).otherwise(end))
    canonical = F.when(s.rlike(_FULL_DATE_RE), full).otherwise(general)
    parsed = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(ok, parsed)
