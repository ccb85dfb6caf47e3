"""Fixed-size filters over 64-bit keys, for numpy code and for column expressions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


class KeyFilter:
    """Tells which keys may be in a set; it never misses one, and an exact join follows it.

    However large the set grows, the filter keeps its 2^BITS bits; it then only passes more.
    """

    def __init__(self, keys: DataFrame, column: str):
        # The bitmap functions number buckets and positions from 1 on.
        slot = F.shiftrightunsigned(F.col(column), 64 - BITS) + 1
        parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
        self.bits = np.zeros(((1 << BITS) // 32768, 4096), np.uint8)
        for part, bits in parts:
            self.bits[part - 1] = np.frombuffer(bits, np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys.view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)
        return (self.bits.reshape(-1)[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def keep_possible(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``keys``, in column functions alone.

    An exact join on ``column`` should follow; it then shuffles only what may match. The
    filter is a table of at most 2^BITS / 64 rows of one word each (16 MB), so it can
    always be broadcast.
    """
    slot = F.shiftrightunsigned(F.col(column), 64 - BITS)
    place = F.shiftright(slot, 6).cast("int")
    words = (keys.select(place.alias("_word"), slot.bitwiseAND(63).cast("int").alias("_bit"))
             .groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")))
    held = rows.withColumn("_word", place).withColumn("_bit", slot.bitwiseAND(63).cast("int")).join(F.broadcast(words), "_word")
    return held.where("shiftrightunsigned(_bits, _bit) & 1L = 1").drop("_word", "_bit", "_bits")
