"""Names for columns that an operator adds while it works."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(docs: DataFrame, *names: str) -> list[str]:
    """The given names, made longer where ``docs`` has such a column already, in any case."""
    taken = {column.lower() for column in docs.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found
