"""Seeded, partition-independent pseudo-random numbers.

Spark's ``rand()`` depends on how rows are partitioned, so a split or a draw
made with it changes when the input is read with another file layout. These
expressions hash a seed, a per-operator salt and the row's own values with
Spark's built-in 64-bit xxHash instead: the same seed gives the same numbers
however the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditflow.functions.columns import ColumnOrName, _col


def seeded_hash(seed: int, salt: str, *cols: ColumnOrName) -> Column:
    """Signed 64-bit hash of ``(seed, salt, cols...)``."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[_col(c) for c in cols])


def seeded_uniform(seed: int, salt: str, *cols: ColumnOrName) -> Column:
    """A double in ``[0, 1)`` derived from :func:`seeded_hash`."""
    h = F.shiftrightunsigned(seeded_hash(seed, salt, *cols), 11)  # top 53 bits
    return h.cast("double") / F.lit(float(1 << 53))


def seeded_bucket(seed: int, salt: str, bits: int, *cols: ColumnOrName) -> Column:
    """The top ``bits`` bits of the hash as a non-negative int bucket number."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *cols), 64 - bits).cast("int")
