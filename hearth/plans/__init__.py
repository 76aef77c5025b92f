"""Analyses and batch jobs composed from the operators.

Every analysis takes the typed income table (``agi_zip`` layout) and/or the
typed listing table (``inventory_zip`` layout) and returns a lazy DataFrame.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what analysis ``name`` returns, over tables named as its inputs.

    These are independent statements of each result, used to test the Spark
    plans; they are not used to compute anything.
    """
    return resources.files("hearth.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all analyses with a reference SQL statement."""
    folder = resources.files("hearth.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
