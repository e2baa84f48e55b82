"""Bit sets of bounded size that keep rows without a partner out of shuffles.

A set answers "surely not there" or "perhaps there"; an exact join follows wherever it is used.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in a set, and the most that a set for many numbers has: 8 and 128 MB.
BITS, MOST_BITS = 1 << 26, 1 << 30


def bits_for(count: int) -> int:
    """A size at which at most a sixteenth of the bits is set, if the bound allows it."""
    return min(MOST_BITS, max(BITS, 1 << (16 * count).bit_length()))


def bit_set(numbers: DataFrame, size: int = BITS) -> np.ndarray:
    """A set of ``size`` bits, a power of two, holding the one long column of ``numbers`` modulo ``size``."""
    at = F.pmod(F.col(numbers.columns[0]), F.lit(size)) + 1  # Spark's buckets start at position 1
    packed = numbers.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    out = np.zeros(size // 8, np.uint8)
    for bucket, bits in packed.collect():
        out[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(bits, np.uint8)
    return out


def in_bits(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    at = numbers & (8 * len(bits) - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def in_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Shorter numbers for 64-bit hashes: the upper half is a bucket, the lower half comes from the hash."""
    bucket = (hashes >> np.uint64(40)) % np.uint64(buckets)
    return (bucket << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)).view(np.int64)


def packed(numbers: np.ndarray) -> pd.DataFrame:
    """``(bucket, packed)`` with the lower halves of numbers from :func:`in_buckets`, each at most twice."""
    numbers, times = np.unique(numbers, return_counts=True)
    numbers = np.repeat(numbers, np.minimum(times, 2))
    held, first = np.unique(numbers >> 32, return_index=True)
    parts = np.split(numbers & 0xFFFFFFFF, first[1:]) if len(held) else []
    return pd.DataFrame({"bucket": held, "packed": [part.astype("<u4").tobytes() for part in parts]})


def repeated(packs: DataFrame) -> DataFrame:
    """``(number)``: the numbers that occur twice or more in all rows of :func:`packed`."""

    def run(key: tuple, bucket: pd.DataFrame) -> pd.DataFrame:
        halves = np.sort(np.frombuffer(b"".join(bucket.packed), "<u4"))
        again = np.unique(halves[1:][halves[1:] == halves[:-1]])
        return pd.DataFrame({"number": again.astype(np.int64) | int(key[0]) << 32})

    return packs.groupBy("bucket").applyInPandas(run, "number long")
