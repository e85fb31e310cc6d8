"""Calendar helpers: snapshot dates and calendar month numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(col: str | Column) -> Column:
    """Strict ``yyyy-MM-dd`` parse; text that is not a real date gives null."""
    c = F.col(col) if isinstance(col, str) else col
    # A cast is much faster than a date pattern, but also accepts other spellings and spaces.
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date"))


def month_number(col: str | Column) -> Column:
    """Calendar month number ``year * 12 + month`` of a date column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c)


def month_date(t: Column, day: int = 28) -> Column:
    """Inverse of :func:`month_number`: the given day of calendar month ``t``."""
    return F.make_date(F.floor((t - 1) / 12).cast("int"), ((t - 1) % 12 + 1).cast("int"), F.lit(day))
