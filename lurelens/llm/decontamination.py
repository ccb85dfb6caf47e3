"""Find benchmark items inside documents, small edits included.

An item with an error budget of k edits is split into k + 1 pieces. Whatever k edits
do, one piece stays whole, so an exact search for all pieces (one pass over the text
with an automaton) finds every candidate place; there Myers' bit-parallel algorithm
computes the least edit distance between the item and any stretch of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.sources.tables import materialize, read_table

MAX_BLOCK_CHARS = 8_000_000


def normal_form(text: str) -> str:
    """Lower case, white space as single spaces."""
    return " ".join(text.lower().split())


def inside_word(text: str, at: int) -> bool:
    """Whether a word goes on across this place."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


def least_distance(pattern_bits: dict[str, int], length: int, text: str) -> int:
    """Least edit distance between a pattern and any substring of ``text`` (Myers 1999, one machine word of any length)."""
    full, top = (1 << length) - 1, 1 << (length - 1)
    up, down, distance = full, 0, length
    best = length
    for c in text:
        eq = pattern_bits.get(c, 0)
        vertical = eq | down
        diagonal = (((eq & up) + up) ^ up) | eq
        right = (down | ~(diagonal | up)) & full
        left = up & diagonal
        if right & top:
            distance += 1
        elif left & top:
            distance -= 1
            best = min(best, distance)
        # A match may begin anywhere, so nothing is carried into the first row.
        right <<= 1
        up = (left << 1 | ~(vertical | right)) & full
        down = right & vertical & full
    return best


class ItemFinder:
    """Searches texts for a block of benchmark items; those too short for an edit only as whole words."""

    def __init__(self, items: list[tuple[object, str]], edit_percent: int):
        by_text: dict[str, list] = {}
        for key, text in items:
            by_text.setdefault(text, []).append(key)
        self.items = []
        self.pieces = ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, int]]] = {}
        for text, keys in by_text.items():
            budget = len(text) * edit_percent // 100
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                pieces.setdefault(text[a:b], []).append((len(self.items), b))
            bits: dict[str, int] = {}
            for i, c in enumerate(text):
                bits[c] = bits.get(c, 0) | 1 << i
            self.items.append((keys, len(text), budget, bits))
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[object, int]]:
        """(item key, edits) of every item that occurs in ``text`` within its budget."""
        text = normal_form(text)
        starts: dict[int, set[int]] = {}
        for end, places in self.pieces.iter(text):
            for item, offset in places:
                start, (_, length, budget, _) = end + 1 - offset, self.items[item]
                if budget or not (inside_word(text, start) or inside_word(text, start + length)):
                    starts.setdefault(item, set()).add(start)
        for item, found in starts.items():
            keys, length, budget, bits = self.items[item]
            best, reached = budget + 1, -1
            for start in sorted(found):
                # Windows that begin within the budget of each other are searched as one.
                if start + length + budget <= reached:
                    continue
                reached = start + length + 2 * budget
                best = min(best, least_distance(bits, length, text[max(0, start - budget):reached]))
                if best == 0:
                    break
            if best <= budget:
                yield from ((key, best) for key in keys)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
               edit_percent: int = 5) -> DataFrame:
    """Benchmark items found in documents: one row (id, item id, edits) per document and item.

    An item counts as found if some stretch of the document differs from it by at most
    ``edit_percent`` % of its characters; case and white space don't matter. Items so
    short that this allows no edit must occur as whole words. Null and empty texts match
    nothing. Items are searched in blocks of bounded size, one after the other, so the
    benchmark may be of any size; repeated rows are reported once.
    """
    # SQL's white space and lower case may differ from Python's for rare letters; this only sizes the blocks.
    size = F.length(item_text_col)
    items = benchmark.where(size > 0).select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // MAX_BLOCK_CHARS + 1
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        wanted = [(r["item"], t) for r in rows if (t := normal_form(r["text"]))]

        def find(batches: Iterator[pd.DataFrame], wanted: list = wanted) -> Iterator[pd.DataFrame]:
            finder = ItemFinder(wanted, edit_percent)
            for batch in batches:
                rows = [(key, *hit) for key, text in zip(batch["id"], batch["text"], strict=True) for hit in finder.find(text)] if wanted else []
                yield pd.DataFrame(rows, columns=["id", "item", "edits"])

        hits = texts.mapInPandas(find, f"id {kinds[0]}, item {kinds[1]}, edits int")
        if blocks > 1:  # so that the driver lets go of this block's items before it takes the next
            hits = materialize(hits, "leaks")
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("id", "item").agg(F.min("edits").alias("edits")).toDF(id_col, item_col, "edits")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_text_col: str = "text", min_chars: int = 32, min_words: int = 4, **options) -> DataFrame:
    """``docs`` without the documents that hold a distinctive benchmark item; ``options`` are those of find_leaks.

    Items under ``min_chars`` characters and ``min_words`` words, such as a name or a
    number, also occur by chance and drop no document.
    """
    words = F.size(F.split(F.trim(item_text_col), r"\s+"))
    distinctive = benchmark.where((F.length(item_text_col) >= min_chars) | (words >= min_words))
    leaking = find_leaks(docs, distinctive, id_col, item_text_col=item_text_col, **options).select(id_col).distinct()
    return docs.join(leaking, id_col, "left_anti").select(docs.columns)


def find_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in all documents: doc_id, item_id, edits."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
