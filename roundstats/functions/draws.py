"""Deterministic random numbers derived from the row key, reproducible across reruns and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def random_bits(key_cols: Sequence[str], salt: str, seed: int) -> Column:
    """Return 64 pseudorandom bits per key. Different salts give independent values."""
    if not key_cols:
        raise ValueError(
            "Random draws need a row key: row_id, or file_path and record_no."
        )
    return F.xxhash64(F.lit(f"{salt}/{seed}"), *key_cols)


def uniform(key_cols: Sequence[str], salt: str, seed: int) -> Column:
    """Return a uniformly distributed value in [0, 1) per key."""
    return F.shiftrightunsigned(
        random_bits(key_cols, salt, seed), 64 - _DOUBLE_BITS
    ) / float(1 << _DOUBLE_BITS)
