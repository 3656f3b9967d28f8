"""A bit table of 64-bit hashes: a fixed amount of memory that tells which values cannot be in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's bitmaps hold this many bits each
_BITMAP = 8 * 4096


class HashFilter:
    """Says ``False`` only for hashes that were not in the table, whatever its size; others may pass by chance."""

    def __init__(self, table: np.ndarray, bits: int, twice: bool = False):
        self.table = table
        self.bits = bits
        self.twice = twice

    def _marked(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - self.bits)
        return (self.table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        passed = self._marked(hashes)
        if self.twice:
            at = np.flatnonzero(passed)
            passed[at] = self._marked(hashes[at] << np.uint64(32))
        return passed


def hash_filter(hashes: DataFrame, column: str, bits: int = 27, twice: bool = False) -> HashFilter:
    """Build the table (16 MB at 27 bits) from a column of hashes; Spark merges the bits before any reach the driver.

    With ``twice``, each hash marks two bits, by its upper and its lower half. Far fewer others then pass by chance, as
    long as the table has several bits for each hash.
    """
    if twice:
        hashes = hashes.select(F.explode(F.array(F.col(column), F.shiftleft(F.col(column), 32))).alias(column))
    place = F.shiftrightunsigned(F.col(column), 64 - bits) + 1
    rows = (hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")))
    table = np.zeros(max(1 << bits, _BITMAP) // 8, np.uint8)
    for row in rows.toLocalIterator():
        low = (row["bucket"] - 1) * (_BITMAP // 8)
        table[low:low + len(row["bitmap"])] = np.frombuffer(row["bitmap"], np.uint8)
    return HashFilter(table, bits, twice)
