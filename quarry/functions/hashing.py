"""Seeded hashing that gives the same numbers on every engine and partitioning.

``u(k)`` maps a text key to [0, 1): the first 8 hex digits of the lower-case
MD5 of ``"<seed>:" + k`` read as an unsigned 32-bit integer, divided by 2^32.
It drives reproducible train/test splits and hashed initial factors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def keyed_uniform(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """u(key): a deterministic uniform number in [0, 1) for a string key."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head.cast("double") / F.lit(4294967296.0)


def hashed_factor(prefix: Column, rank: int, seed: int = DEFAULT_SEED) -> Column:
    """Array of ``rank`` doubles; entry k is u(prefix ':' k)."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(rank - 1)),
        lambda k: keyed_uniform(F.concat(prefix, F.lit(":"), k.cast("string")), seed),
    )


def split_label(u: Column, train_fraction: float = 0.8) -> Column:
    """'train' when u < train_fraction, else 'test'."""
    return F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))
