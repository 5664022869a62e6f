"""Deterministic hash bucketing of user IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

# Spark's xxhash64 starts from seed 42 and uses each argument's hash as the seed of the next.
# This value hashes to 0, so the next argument gets the standard seed-0 XXH64.
_ZERO_HASH_PREIMAGE = -365884300664092260


def hash_bucket(key_col: str, num_buckets: int) -> Column:
    """Return the unsigned seed-0 XXH64 of an integer column, modulo ``num_buckets``.

    The key is hashed as its little-endian bytes (eight for BIGINT, four for INT), so any
    other system with XXH64 assigns a user to the same bucket. A null key returns null.
    """
    signed_hash = xxhash64(lit(_ZERO_HASH_PREIMAGE), key_col)
    unsigned_offset = when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    bucket = (pmod(signed_hash, lit(num_buckets)) + unsigned_offset) % num_buckets
    return when(col(key_col).isNotNull(), bucket.cast("int"))
