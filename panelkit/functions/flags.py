"""Expressions over the 24 ownership flags of a row.

Flags are packed into a 24-bit ``bigint`` mask (bit i = item i) so that whole
ownership vectors can be compared, grouped and pre-aggregated cheaply.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _owned(flag: str) -> Column:
    return F.coalesce(F.col(flag), F.lit(0))


def flag_array(flags: list[str]) -> Column:
    """Array of the flags with null read as 0."""
    return F.array(*[_owned(f).cast("int") for f in flags])


def flag_mask(flags: list[str]) -> Column:
    """Bit mask of owned items; null flags count as not owned."""
    terms = [F.when(F.col(f) == 1, F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(flags)]
    return reduce(lambda a, b: a + b, terms).cast("bigint")


def mask_bit(mask: Column, item: Column | int) -> Column:
    """1 when ``item`` is set in ``mask``, else 0."""
    i = F.lit(item) if isinstance(item, int) else item
    return F.call_function("shiftright", mask, i).bitwiseAND(F.lit(1)).cast("int")


def mask_items(mask: Column, n_items: int) -> Column:
    """The item ids set in ``mask``, ascending."""
    return F.filter(F.sequence(F.lit(0), F.lit(n_items - 1)), lambda i: mask_bit(mask, i) == 1)


def owned_count(flags: list[str]) -> Column:
    """Number of flags equal to 1 in the row."""
    return reduce(lambda a, b: a + b, [F.when(F.col(f) == 1, 1).otherwise(0) for f in flags])
