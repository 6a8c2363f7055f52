"""Names for helper columns that no column of a caller's table has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(table: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores added until ``table`` has no such column (Spark ignores case)."""
    taken = {c.lower() for c in table.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
        taken.add(name.lower())
    return free
