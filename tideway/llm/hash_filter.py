"""A filter of fixed size that tells most absent hashes apart, for tasks that read whole tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter has 2 to this power of bits: 8 MB, whatever it holds.
BITS = 26
_BUCKET = 32_768


def build_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """Bits of all 64-bit hashes in a column; never larger than the filter, however many there are.

    A hash that was put in is always found.  Others are found by chance, the
    more the fuller the filter is, so a join on the hash has to follow.
    """
    bit = F.shiftrightunsigned(column, 64 - BITS) + 1
    parts = (hashes.filter(F.col(column).isNotNull()).select(bit.alias("bit"))
             .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    out = np.zeros((1 << BITS) // 8, dtype=np.uint8)
    for part in parts:
        at = (part["bucket"] - 1) * _BUCKET // 8
        out[at: at + _BUCKET // 8] = np.frombuffer(bytes(part["bits"]), dtype=np.uint8)
    return out


def may_hold(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every hash (unsigned) that was put in and for a few others."""
    bit = hashes >> np.uint64(64 - BITS)
    return (held[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
