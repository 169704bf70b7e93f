"""Reproducible random draws as column expressions.

A draw is a hash of (seed, purpose, row key), so the value depends only on the
row's own key, never on partitioning, task order or reruns after a failure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_63 = float(2 ** 63)


def draw_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A 64-bit hash of the seed, a purpose label and the key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)


def draw_int(seed: int, purpose: str, lo: Column | int, hi: Column | int,
             *keys: Column | str) -> Column:
    """Uniform integer in [lo, hi] (inclusive); null when hi < lo."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    width = (hi_c - lo_c + 1).cast("long")
    return F.when(width > 0, lo_c + F.pmod(draw_hash(seed, purpose, *keys), width))


def draw_unit(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Uniform double in [0, 1)."""
    h = draw_hash(seed, purpose, *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))


def portable_bucket(seed: int, purpose: str, key: Column, modulus: int) -> Column:
    """A draw any SQL engine can repeat: the first 8 hex digits of
    md5('<seed>|<purpose>|<key as text>') read as an integer, modulo ``modulus``."""
    text = F.concat(F.lit(f"{seed}|{purpose}|"), key.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("long"), F.lit(modulus))
