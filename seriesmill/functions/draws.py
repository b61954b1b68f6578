"""Random numbers from seeded hashes of row keys, deterministic regardless of retries, row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def random_int_between(
    low: Column | int, high: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    return (F.pmod(draw(seed, salt, *key_cols), high - low + 1) + low).cast("int")
