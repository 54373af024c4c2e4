"""Joins that keep one very common key from loading a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined(rows: DataFrame, table: DataFrame, keys: list[str], total: int) -> DataFrame:
    """``rows`` with the columns of ``table``, which has each key once and ``copies``, the number of its rows in ``rows``.

    A key with over a thousandth of all ``total`` rows is joined without a shuffle; there are fewer than a thousand of them.
    """
    hot = F.col("copies") * 1000 > total
    few = table.where(hot)
    rest = rows.join(F.broadcast(few.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(few), keys).unionByName(rest.join(table.where(~hot), keys))
