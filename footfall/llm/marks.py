"""Membership marks of fixed size: a bitmap table that can be broadcast at any input size.

Keys are hashed to ``1 << SLOT_BITS`` slots. The marked slots form a table of
at most ``1 << SLOT_BITS - 15`` rows of 4 KB. A row whose slot is not marked is
surely not among the keys; a marked one may be there by chance, so callers
decide such rows exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import materialize

SLOT_BITS = 26
_CHUNK_BITS = 15  # positions in one of Spark's bitmaps


def slot_of(*keys: Column) -> Column:
    """Slot of a key."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - SLOT_BITS)


def mark_slots(slots: DataFrame) -> DataFrame:
    """Marks (chunk, marks) of the values in the column ``slot``."""
    chunk = F.shiftright("slot", _CHUNK_BITS).alias("chunk")
    return materialize(slots.groupBy(chunk).agg(F.bitmap_construct_agg(F.pmod("slot", F.lit(1 << _CHUNK_BITS))).alias("marks")))


def with_mark(rows: DataFrame, marks: DataFrame, slot: Column) -> DataFrame:
    """Add ``marked``: whether the row's slot is marked."""
    at = F.pmod("slot", F.lit(1 << _CHUNK_BITS))
    byte = F.conv(F.hex(F.substring("marks", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1
    slotted = rows.withColumn("slot", slot).withColumn("chunk", F.shiftright("slot", _CHUNK_BITS))
    return (slotted.join(F.broadcast(marks), "chunk", "left").withColumn("marked", F.coalesce(hit, F.lit(False)))
            .drop("chunk", "marks", "slot"))


def marks_array(marks: DataFrame) -> np.ndarray:
    """All marks as one array of bytes, eight slots in each."""
    out = np.zeros((1 << SLOT_BITS - _CHUNK_BITS, 1 << _CHUNK_BITS - 3), np.uint8)
    for row in marks.collect():
        out[row.chunk] = np.frombuffer(row.marks, np.uint8)
    return out.ravel()
