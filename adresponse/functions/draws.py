"""Keyed random draws.

A draw is a hash of a purpose salt, a seed and key columns, scaled to [0, 1).
It is computed row by row inside the JVM, needs no shuffle and gives the same
value for a row however the data is partitioned or re-read after a failure.
Different salts give independent draws, so that sampling and splitting do not
pick correlated rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def keyed_uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Uniform draw in [0, 1) determined by (salt, seed, keys)."""
    if not keys:
        raise ValueError("a keyed draw needs at least one key column")
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)
