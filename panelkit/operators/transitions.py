"""Row-to-row ownership transitions of each customer's monthly history.

Two notions of "previous" are used across the library and must not be mixed:

* the previous *row* of the customer, however many calendar months lie
  between (used by change events and their counts), and
* the previous *calendar month* ``t - 1`` (used by adoption analytics and
  lag features); a customer with a gap in the history has no such row.

Both come from one window per customer ordered by the calendar month number,
so the 24 flags are handled with a single sort and a single lag of a packed
ownership mask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.catalog import FLAG_COLUMNS, KEY, PERIOD
from panelkit.functions.calendar import month_number, parse_date
from panelkit.functions.flags import flag_mask


def with_transitions(cur: DataFrame, flags: list[str] = FLAG_COLUMNS, key: str = KEY,
                     period: str = PERIOD) -> DataFrame:
    """Adds transition columns to a current panel (one row per key and period).

    Added columns: ``t`` (calendar month number), ``mask`` (owned items,
    null flag as 0), ``prev_mask`` and ``prev_t`` of the previous row (null on
    the first row), ``has_prev_row``, ``has_prev_month`` (the previous row is
    the calendar month before), ``added_mask``/``dropped_mask`` against the
    previous row and ``new_mask`` (items new against the calendar month
    before, 0 when there is no such row).

    A ``mask`` column already on ``cur`` (packed from ``flags``) is used as
    is, so callers can pack the flags before the deduplication shuffle and
    move one integer per row instead of the wide flag columns.
    """
    date_col = F.col(period) if dict(cur.dtypes)[period] == "date" else parse_date(period)
    # Ordering by the snapshot column (text or date: the same order as t)
    # reuses the sort of the deduplication window instead of sorting again.
    w = Window.partitionBy(key).orderBy(period)
    if "mask" not in cur.columns:
        cur = cur.withColumn("mask", flag_mask(flags))
    df = cur.withColumn("t", month_number(date_col))
    df = df.withColumns({"prev_mask": F.lag("mask").over(w), "prev_t": F.lag("t").over(w)})
    has_prev_row = F.col("prev_t").isNotNull()
    has_prev_month = F.coalesce(F.col("prev_t") == F.col("t") - 1, F.lit(False))
    prev = F.coalesce(F.col("prev_mask"), F.lit(0).cast("bigint"))
    added = F.when(has_prev_row, F.col("mask").bitwiseAND(F.bitwise_not(prev))).otherwise(F.lit(0).cast("bigint"))
    dropped = F.when(has_prev_row, prev.bitwiseAND(F.bitwise_not(F.col("mask")))).otherwise(F.lit(0).cast("bigint"))
    return df.withColumns({
        "has_prev_row": has_prev_row,
        "has_prev_month": has_prev_month,
        "added_mask": added,
        "dropped_mask": dropped,
        "new_mask": F.when(has_prev_month, added).otherwise(F.lit(0).cast("bigint")),
    })
