"""Text column builders checked against straightforward Python versions."""

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from lurelens.config import LINK_PATTERN
from lurelens.functions.text import normalize_folded, parse_post_date, platform_domain, text_preview
from lurelens.functions.unicode_fold import fold_char, fold_text, fold_tables

WS = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"

ODD_TEXTS = [
    None, "", "   ", "Hello World", "İstanbul'da ılık Şeker ÇAĞ", "Straße ﬁnance ½ ™ …", "𝐁𝐨𝐥𝐝 𝐩𝐚𝐫𝐤",
    "Ｆｕｌｌ－ｗｉｄｔｈ", " nbsp ", "zero​width", "combining é", "🚀🔥 emoji only 💰",
    "Привет мир", "مرحبا", "\tTabs\nand\r\nCRLF ", "x" * 50, "www.example.com/path https://a.b.com",
]


def py_trim(s):
    i, j = 0, len(s)
    while i < j and s[i] in WS:
        i += 1
    while j > i and s[j - 1] in WS:
        j -= 1
    return s[i:j]


def py_fold(s):
    if s is None:
        return ""
    s = py_trim(s).casefold()
    s = "".join({"ı": "i", "ğ": "g", "ü": "u", "ş": "s", "ö": "o", "ç": "c"}.get(c, c) for c in s)
    s = unicodedata.normalize("NFKD", s)
    return "".join(c for c in s if ord(c) < 128)


def py_normalize(folded):
    s = re.sub("(?i)" + LINK_PATTERN, " ", folded)
    s = re.sub(r"[@#][A-Za-z0-9_]+", " ", s)
    s = re.sub(r"[^A-Za-z0-9_']+", " ", s)
    return re.sub(r"\s+", " ", s).strip()


def test_fold_tables_cover_only_low_planes():
    for cp in list(range(0x20000, 0x20100)) + [0xE0041, 0x10FFFD]:
        assert fold_char(chr(cp)) == ""
    src, dst, multi = fold_tables()
    assert len(src) == len(dst)
    assert multi["ß"] == "ss" and multi["™"] == "TM"


def test_fold_text_matches_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "id int, t string")
    got = {r.id: r.f for r in df.select("id", fold_text(F.col("t")).alias("f")).collect()}
    for i, t in enumerate(ODD_TEXTS):
        assert got[i] == py_fold(t), (t, got[i])


def test_fold_text_on_real_posts(spark, small_dir):
    posts = spark.read.parquet(f"{small_dir}/posts.parquet").select("post_id", "original_text")
    rows = posts.select("original_text", fold_text(F.col("original_text")).alias("f")).collect()
    assert rows
    for r in rows:
        assert r.f == py_fold(r.original_text)


def test_normalize_matches_python(spark):
    texts = ["check https://spam.example.com/path now!!!", "@user #tag hello, world's end", "www.x.co.uk/a b",
             "price $100 -- free.io deal", "UPPER ɪ test"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", normalize_folded(fold_text(F.col("t"))).alias("n")).collect()
    for r in out:
        assert r.n == py_normalize(py_fold(r.t))


@pytest.mark.parametrize("url,expected", [
    ("HTTPS://WWW.A.EXAMPLE/", "a.example"),
    ("http://u@h.example:8080/x", "u@h.example:8080"),
    (" h.example. ", "h.example"),
    (None, "unknown"),
    ("", "unknown"),
    ("www.", "unknown"),
    ("chirpline.example/p/1?x=2", "chirpline.example"),
    ("https:///only/path", "unknown"),
    ("https://?q=1", "unknown"),
    ("https:///x", "unknown"),
    ("a.example/r?to=http://b.example", "a.example"),
    ("git+ssh://x.example#top", "x.example"),
    ("1http://x.example", "1http:"),
])
def test_platform_domain(spark, url, expected):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(platform_domain(F.col("u"))).first()[0] == expected


@pytest.mark.parametrize("value,expected", [
    ("2024-11-20T12:01:55+01:00", "2024-11-20 11:01:55"),
    ("2024-11-20 12:01:55Z", "2024-11-20 12:01:55"),
    ("2024-11-20", "2024-11-20 00:00:00"),
    ("2024-11-20T08:30", "2024-11-20 08:30:00"),
    ("2024-11-21T17:35:14.123456Z", "2024-11-21 17:35:14.123456"),
    ("  2024-11-21T17:35:14.5  ", "2024-11-21 17:35:14.5"),
    ("2024-02-30T10:00:00Z", None),
    ("2024-13-45T99:00:00Z", None),
    ("N/A", None),
    ("", None),
    (None, None),
    ("1732210771", None),
    ("21/11/2024 10:00", None),
    ("2024-11-20T25:00:00Z", None),
])
def test_parse_post_date(spark, value, expected):
    df = spark.createDataFrame([(value,)], "d string")
    got = df.select(parse_post_date(F.col("d")).cast("string")).first()[0]
    assert got == expected


def test_text_preview(spark):
    df = spark.createDataFrame([("  a\n\n b\tc  ",), ("x" * 30,), (None,)], "t string")
    out = [r[0] for r in df.select(text_preview(F.col("t"), 10)).collect()]
    assert out == ["a b c", "x" * 7 + "...", ""]
