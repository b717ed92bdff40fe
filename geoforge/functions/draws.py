"""Reproducible random draws that do not depend on partitioning.

A draw for row ``row_id`` under a ``seed`` and a ``tag`` is the MD5 of
``<seed>:<tag>:<row_id>``; its first 15 hex digits are read as an integer
``h`` (so it fits a signed 64-bit long), and the drawn position is
``h mod size`` (or ``1 + h mod (size - 1)`` when position 0 is skipped).
The value depends only on the three inputs, never on task order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_hash(seed: int, tag: str, row_id: Column) -> Column:
    text = F.concat(F.lit(f"{seed}:{tag}:"), row_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def draw_position(seed: int, tag: str, row_id: Column, size: int, skip_first: bool = True) -> Column:
    """A uniform position in [1, size-1] (skip_first) or [0, size-1]."""
    h = draw_hash(seed, tag, row_id)
    if skip_first:
        return F.pmod(h, F.lit(size - 1)) + F.lit(1)
    return F.pmod(h, F.lit(size))


def keep_with_probability(seed: int, key: Column, fraction: float) -> Column:
    """True for about ``fraction`` of keys, decided by the seed and the key alone."""
    u = draw_hash(seed, "sample", key).cast("double") / F.lit(float(16**15))
    return u < F.lit(fraction)
