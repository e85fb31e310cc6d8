"""Column expressions shared by the operators (all JVM-side built-ins)."""

from panelkit.functions.calendar import month_number, month_date, parse_date
from panelkit.functions.flags import flag_array, flag_mask, mask_bit, mask_items, owned_count

__all__ = [
    "month_number", "month_date", "parse_date", "flag_array", "flag_mask",
    "mask_bit", "mask_items", "owned_count",
]
