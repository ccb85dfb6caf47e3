"""Word counting and batch slicing shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_slices(frame: pd.DataFrame, column: str, max_chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Cut a batch into consecutive slices of about ``max_chars`` characters of ``column``.

    A single longer text makes a slice of its own, so no text is ever split.
    """
    if not len(frame):
        return
    slot = frame[column].str.len().cumsum().to_numpy() // max_chars
    start = 0
    for i in range(1, len(frame) + 1):
        if i == len(frame) or slot[i] != slot[start]:
            yield frame.iloc[start:i]
            start = i
