"""Runnable jobs: each takes (spark, data_dir), reads the panel tables and
returns the result DataFrame of one analysis. ``data_dir`` holds
``panel_months.parquet``, ``roster_month.parquet``, ``products.parquet`` and
``provinces.parquet``.

Where a job's result can be stated in plain SQL, the statement lives beside
it in ``plans/sql/<job>.sql`` and the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns, over views
    named after the tables."""
    return resources.files("panelkit.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("panelkit.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
