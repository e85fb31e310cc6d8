"""Readers and writers for the panel tables and the recommendation file."""

from panelkit.sources.tables import (
    current_panel,
    read_panel,
    read_products,
    read_provinces,
    read_roster,
    table_path,
    with_period_date,
)

__all__ = [
    "current_panel", "read_panel", "read_products", "read_provinces",
    "read_roster", "table_path", "with_period_date",
]
