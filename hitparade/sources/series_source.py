"""A repeatable table of standard-normal series, one column per name.

Each value depends only on (seed, name, position), never on partitioning or
on which other names are chosen: two uniforms are taken from an MD5 digest
and turned into a normal value with the Box-Muller transform.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def _uniform(seed: int, name: str, pos: Column, tag: str) -> Column:
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(name), pos.cast("string"), F.lit(tag))
    bits = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double")
    return (bits + 0.5) / float(2 ** 32)


def normal_series(spark: SparkSession, n: int, names: Sequence[str], seed: int = 42) -> DataFrame:
    """``pos`` 0..n-1 and one standard-normal DOUBLE column per name."""
    pos = F.col("id")
    cols = [F.sqrt(-2.0 * F.log(_uniform(seed, nm, pos, "u")))
            * F.cos(2.0 * math.pi * _uniform(seed, nm, pos, "v")) for nm in names]
    return spark.range(n).select(pos.alias("pos"), *[c.alias(nm) for c, nm in zip(cols, names)])
