"""Random draws and fingerprints that depend only on a row's values.

A task that runs again after its executor was lost must give the same rows, which `rand()`
cannot promise.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_SCALE = 1 << 53
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def hash_randint(limit: Column | int, seed: str, *keys: Column | str) -> Column:
    """A whole number from 0 up to but not including `limit`, fixed by the seed and the keys."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(limit))


def hash_uniform(seed: str, *keys: Column | str) -> Column:
    """A number from 0 up to but not including 1, fixed by the seed and the keys."""
    return hash_randint(_MANTISSA_SCALE, seed, *keys) / _MANTISSA_SCALE


def serialize_columns(*columns: Column | str) -> Column:
    """Several values as one text that tells null from empty and one field from another."""
    return F.to_json(F.struct(*columns), _MICROSECOND_TIMESTAMP_OPTIONS)


def fingerprint(*columns: Column | str) -> Column:
    """A SHA-256 digest that stands in for wide values in shuffles and stream state."""
    return F.unhex(F.sha2(serialize_columns(*columns), 256))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers scrambled by the SplitMix64 output function, for use in tasks."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
