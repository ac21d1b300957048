"""Look up values of keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than one in so many rows go to every task instead of being shuffled, so there are fewer than this.
SHARES = 1000


def look_up(rows: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has one row for each key and the key's number of ``rows`` as ``copies``.

    No task gets all rows of a common key.  ``rows`` is read more than once and should be a stored table.
    Rows with a null key have no value and are left out.
    """
    most = rows.count() // SHARES
    common = F.broadcast(values.where(F.col("copies") > most).drop("copies"))
    rare = values.where(F.col("copies") <= most).drop("copies")
    return rows.join(common, keys).unionByName(rows.join(common, keys, "left_anti").join(rare, keys))
