"""Joins in which a few keys have a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows from which a key counts as frequent.
MANY = 100_000


def join_values(rows: DataFrame, values: DataFrame, key: str, count: str, many: int = MANY) -> DataFrame:
    """Join ``rows`` to ``values``, which has one row per ``key`` and says in ``count`` how many of ``rows`` have it.

    The rows of a frequent key would all meet in one task.  Such keys are few, as
    each has more than ``many`` rows, so their values are broadcast and the rows stay where they are.
    Both tables are read more than once and should be stored.
    """
    frequent = F.broadcast(values.where(F.col(count) > many))
    others = rows.join(frequent.select(key), key, "left_anti").join(values.where(F.col(count) <= many), key)
    return rows.join(frequent, key).unionByName(others)
