"""Reproducible train/test assignment that depends only on a key and a seed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def holdout_flag(key: Column | str, seed: int = 4, test_fraction: float = 0.3) -> Column:
    """True for about ``test_fraction`` of keys.

    The first 32 bits of ``md5("<seed>:<key text>")`` as a fraction of 2^32;
    a key is test when that fraction is below ``test_fraction``.  The flag
    depends on nothing but the key's text and the seed, so it is the same for
    every model, run, row order and partitioning.  ``randomSplit`` is not:
    it depends on partitioning.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))
    return bucket < F.lit(test_fraction)
