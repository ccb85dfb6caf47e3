"""Count byte-level BPE tokens by rank-synchronous merging of pre-token arrays.

Pre-tokens of a batch are laid end to end as one array of symbol ids. In each step
every pre-token merges all occurrences of its own lowest-ranked pair at once; one
without a known pair is finished and its count is the symbols it has left.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from lurelens.llm.words import text_slices
from lurelens.sources.tables import read_table

# White space as Unicode defines it; the regex module's \s also takes four control characters.
SPACE = r"\t-\r \x85\xa0  -     　"
PRE_TOKEN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
NO_RANK = np.iinfo(np.int32).max
CACHE_SIZE = 300_000


class PairRanks:
    """Merge table of a byte-level BPE vocabulary: pair of symbols to rank and merged symbol."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        names = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.byte_symbol = np.array([vocab[names[b]] for b in range(256)], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        # Bytes that follow each other in no token of the vocabulary never merge, so pre-tokens part there.
        value = {name: b for b, name in names.items()}
        self.apart = np.ones((256, 256), bool)
        for token in vocab:
            if all(c in value for c in token):
                found = [value[c] for c in token]
                self.apart[found[:-1], found[1:]] = False
        self.special = sorted((t["content"] for t in spec.get("added_tokens") or []), key=len, reverse=True)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], NO_RANK)


def merge_counts(pieces: list[bytes], table: PairRanks) -> np.ndarray:
    """Number of tokens of each non-empty piece."""
    start = np.cumsum([0, *map(len, pieces)])[:-1]
    data = np.frombuffer(b"".join(pieces), np.uint8)
    cut = np.r_[True, table.apart[data[:-1], data[1:]]]
    cut[start] = True
    owner = np.cumsum(cut) - 1
    counts = np.zeros(owner[-1] + 1, np.int64)
    first_part = owner[start]
    symbol = table.byte_symbol[data]
    rank = np.full(len(symbol), NO_RANK, np.int32)  # of the pair that starts at each symbol
    inner = np.flatnonzero(owner[:-1] == owner[1:])
    rank[inner] = table.ranks(symbol[inner], symbol[inner + 1])
    while len(symbol):
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        size = np.diff(np.r_[first, len(owner)])
        low = np.minimum.reduceat(rank, first)
        done = low == NO_RANK
        counts[owner[first[done]]] = size[done]
        if done.any():
            live = np.repeat(~done, size)
            owner, symbol, rank, low, size = owner[live], symbol[live], rank[live], low[~done], size[~done]
            if not len(symbol):
                break
        hit = np.flatnonzero(rank == np.repeat(low, size))
        # Of overlapping hits, as in "aaa", every second one counts, from the left.
        run = np.r_[True, np.diff(hit) != 1] | np.r_[True, owner[hit[1:]] != owner[hit[:-1]]]
        hit = hit[(np.arange(len(hit)) - np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))) % 2 == 0]
        symbol[hit] = table.merged[rank[hit]]
        keep = np.ones(len(symbol), bool)
        keep[hit + 1] = False
        moved = np.cumsum(keep)[hit] - 1
        owner, symbol, rank = owner[keep], symbol[keep], rank[keep]
        again = np.unique(np.r_[moved, moved[moved > 0] - 1])
        after = np.minimum(again + 1, len(symbol) - 1)
        inside = (after > again) & (owner[after] == owner[again])
        rank[again] = NO_RANK
        rank[again[inside]] = table.ranks(symbol[again[inside]], symbol[after[inside]])
    return np.add.reduceat(counts, first_part)


class TokenCounter:
    """Counts tokens of texts; remembers the counts of pre-tokens it has met, up to a size."""

    def __init__(self, path: str):
        self.table = PairRanks(path)
        self.pattern = regex.compile(PRE_TOKEN)
        self.special = regex.compile("|".join(map(regex.escape, self.table.special))) if self.table.special else None
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        parts, extra = [], []
        for text in texts:
            n = 0
            if self.special and (found := self.special.findall(text)):
                n = len(found)
                parts.append([t for piece in self.special.split(text) for t in self.pattern.findall(piece)])
            else:
                parts.append(self.pattern.findall(text))
            extra.append(n)
        if len(self.known) > CACHE_SIZE:
            self.known.clear()
        new = list({t for tokens in parts for t in tokens}.difference(self.known))
        if new:
            self.known.update(zip(new, merge_counts([t.encode() for t in new], self.table).tolist(), strict=True))
        return [n + sum(map(self.known.__getitem__, tokens)) for n, tokens in zip(extra, parts, strict=True)]


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each text: id, n_bytes, n_tokens, over_limit.

    ``tokenizer_file`` is a byte-level BPE file in the JSON form of the tokenizers
    library and must be readable on every executor; it defaults to byte_bpe_50k.json
    in TOKENIZER_DIR. Special tokens that a text spells out count as one token. A
    null text counts as empty: 0 bytes, 0 tokens. Repeated rows give repeated
    results; other columns are ignored.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kind = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(path)
        for batch in batches:
            batch["text"] = batch["text"].fillna("")
            for part in text_slices(batch, "text", 2_000_000):
                texts = part["text"].tolist()
                tokens = np.array(counter.count(texts), np.int64)
                yield pd.DataFrame({"id": part["id"], "n_bytes": [len(t.encode()) for t in texts], "n_tokens": tokens, "over_limit": tokens > limit})

    found = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text").mapInPandas(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
    return found.withColumnRenamed("id", id_col)


def count_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents: doc_id, n_bytes, n_tokens, over_limit."""
    return count_tokens(read_table(spark, data_dir, "documents"))
