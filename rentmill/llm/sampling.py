"""Deterministic, bounded-size samples for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def hash_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Return up to ``size`` rows with the smallest hashes of ``key``, which must be unique.

    A pre-filter leaves only about ``2 * size`` rows to sort, regardless of the partition count.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 1)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.where(key_hash <= fraction * 2.0**63).orderBy(key_hash, key).limit(size)
