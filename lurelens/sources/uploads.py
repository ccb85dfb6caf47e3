"""Uploaded CSV files, held as rows of a table (one row per file with its raw
body and options), parsed into string cells.

Parsing a CSV body needs quote-aware record splitting with per-file options,
which Spark's column functions cannot express, so each file is parsed inside a
task with Python's ``csv`` module (``mapInPandas``). Files are independent and
Spark spreads them over tasks; everything after parsing is plain DataFrame work.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import chain, islice, zip_longest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.config import COLUMN_ALIASES, HEADER_AS_DATA_MIN_CHARS, HEADER_AS_DATA_MIN_WORDS, ROLE_ORDER
from lurelens.functions.unicode_fold import fold_char

CELL_SCHEMA = "file_id long, source_row int, column_index int, column_name string, value string"
SEPARATORS = (",", ";", "\t")
CHUNK_CELLS = 50_000


def column_key(name: str) -> str:
    """Alias-matching key of a column name: folded, non-[a-z0-9] runs to '_', trimmed."""
    import re

    s = "".join(fold_char(c) for c in (name or "").strip())
    s = re.sub(r"[^a-z0-9]+", "_", s)
    return re.sub(r"_+", "_", s).strip("_")


TEXT_ALIAS_KEYS = frozenset(column_key(a) for a in COLUMN_ALIASES["text"])


def guess_separator(first_line: str) -> str:
    """The one of ',', ';' and tab most frequent outside quotes in the first line."""
    counts = {s: 0 for s in SEPARATORS}
    quoted = False
    for ch in first_line:
        if ch == '"':
            quoted = not quoted
        elif not quoted and ch in counts:
            counts[ch] += 1
    best = max(SEPARATORS, key=lambda s: counts[s])
    return best if counts[best] > 0 else ","


def parse_body(body: str, sep: str, no_header: bool) -> tuple[list[str], list[list[str]]]:
    """Return (column names, data records) of one CSV body."""
    if body.startswith("\ufeff"):
        body = body[1:]
    if sep == "auto":
        sep = guess_separator(body.splitlines()[0] if body else "")
    csv.field_size_limit(max(csv.field_size_limit(), len(body) + 1))
    reader = csv.reader(io.StringIO(body, newline=""), delimiter=sep, quotechar='"', doublequote=True)
    records = [r for r in reader if r]
    if no_header:
        width = max((len(r) for r in records), default=0)
        return [str(i) for i in range(width)], records
    if not records:
        return [], []
    header, data = records[0], records[1:]
    if len(header) == 1:
        name = header[0]
        looks_like_text = len(name) >= HEADER_AS_DATA_MIN_CHARS or len(name.split()) >= HEADER_AS_DATA_MIN_WORDS
        if column_key(name) not in TEXT_ALIAS_KEYS and looks_like_text:
            return ["0"], records
    return header, data


def file_cells(file_id: int, sep: str, no_header: bool, body: str) -> Iterator[tuple]:
    """Cells of one file in the order of CELL_SCHEMA. A file without columns still declares itself, with column 0."""
    names, records = parse_body(body or "", sep or ",", bool(no_header))
    width = max([len(names), *map(len, records)])
    names = names + [str(i) for i in range(len(names), width)]
    yield from ((file_id, 0, i, name, None) for i, name in enumerate(names, start=1))
    if not names:
        yield file_id, 0, 0, None, None
    for row, record in enumerate(records, start=1):
        yield from ((file_id, row, i, name, value) for i, (name, value) in enumerate(zip_longest(names, record, fillvalue=""), start=1))


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in CELL_SCHEMA.split(", ")]
    for batch in batches:
        files = zip(batch["file_id"], batch["sep"], batch["no_header"], batch["body"], strict=True)
        cells = chain.from_iterable(file_cells(*f) for f in files)
        while chunk := list(islice(cells, CHUNK_CELLS)):
            yield pd.DataFrame(chunk, columns=columns)


def parse_uploads(files: DataFrame) -> DataFrame:
    """Cells of every uploaded file. Rows with ``source_row`` 0 declare the columns
    (so files without data rows still report their header); data rows count from 1."""
    return files.select("file_id", "sep", "no_header", "body").mapInPandas(_parse_batches, CELL_SCHEMA)


def data_cells(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("source_row") >= 1)


def conform_columns(cells: DataFrame) -> DataFrame:
    """One row per file and role: the first column, in file order, whose key is an
    alias of the role (null if none), with its 1-based ``column_index``. A file with exactly one column and no text
    alias uses that column as its text."""
    from lurelens.functions.unicode_fold import fold_text

    header = cells.filter(F.col("source_row") == 0).select("file_id", "column_index", "column_name")
    key = F.regexp_replace(F.regexp_replace(fold_text(F.col("column_name")), "[^a-z0-9]+", "_"), "_+", "_")
    header = header.withColumn("_key", F.regexp_replace(key, "^_+|_+$", ""))
    pairs = [(role, column_key(alias)) for role in ROLE_ORDER for alias in COLUMN_ALIASES[role]]
    alias_rows = F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.lit(k).alias("_key")) for r, k in pairs]))
    aliases = cells.sparkSession.range(1).select(alias_rows.alias("a")).select("a.role", "a._key")
    matched = header.join(F.broadcast(aliases), "_key").groupBy("file_id", "role").agg(
        F.min_by("column_name", "column_index").alias("column_name"), F.min("column_index").alias("column_index"))
    files = header.groupBy("file_id").agg(F.count_if(F.col("column_index") > 0).alias("_ncols"),
                                          F.min_by("column_name", "column_index").alias("_first"))
    roles = files.select("file_id", "_ncols", "_first",
                         F.explode(F.array(*[F.lit(r) for r in ROLE_ORDER])).alias("role"))
    out = roles.join(matched, ["file_id", "role"], "left")
    text_fallback = (F.col("role") == "text") & F.col("column_name").isNull() & (F.col("_ncols") == 1)
    return out.select("file_id", "role",
                      F.when(text_fallback, F.col("_first")).otherwise(F.col("column_name")).alias("column_name"),
                      F.when(text_fallback, F.lit(1)).otherwise(F.col("column_index")).alias("column_index"))


def read_upload_folder(spark, path: str, sep: str = ",", no_header: bool = False) -> DataFrame:
    """Read CSV files from a folder (or glob) into the uploaded-file shape: one row
    per file with its whole body, ready for ``parse_uploads``. Each file is read
    whole by one task, as quoted newlines require."""
    files = spark.read.option("wholetext", True).text(path).withColumn("file_name", F.input_file_name())
    return files.select(
        F.xxhash64("file_name").alias("file_id"), "file_name", F.current_timestamp().alias("uploaded_at"),
        F.lit(sep).alias("sep"), F.lit(no_header).alias("no_header"), F.col("value").alias("body"))
