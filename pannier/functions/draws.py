"""Deterministic pseudorandom values computed by hashing a seed and a row's key.

Unlike `rand`, they do not depend on partitioning or row order, so task retries and job reruns
produce the same values. `purpose` salts the hash to keep different draws on the same key independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def random_bits(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{purpose}:{seed}"), *keys)


def random_index(size: int, seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed integer in [0, size)."""
    return pmod(random_bits(seed, purpose, *keys), lit(size))


def random_fraction(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_bits(seed, purpose, *keys), 11) / float(2**53)
