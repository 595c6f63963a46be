"""Deterministic pseudorandom values computed by hashing a seed and a row's key.

Unlike `rand`, they are reproducible regardless of row order, file layout or task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 12345

_FRACTION_STEPS = 1 << 53


def random_bits(seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *keys)


def random_int_below(bound: Column | int, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed integer in [0, `bound`)."""
    return F.pmod(random_bits(seed, *keys), F.lit(bound))


def random_fraction(seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return random_int_below(_FRACTION_STEPS, seed, *keys) / _FRACTION_STEPS
