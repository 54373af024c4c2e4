"""What searches over embedding vectors share: usable rows, matrices of Arrow lists, and merging of results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be searched.

    Rows without ``vec_id`` and vectors that are null, empty, or hold null, NaN or infinite components
    take no part. A ``vec_id`` that occurs more than once counts once, with its smallest vector.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    held = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return held.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def matrix(lists: pa.ListArray) -> np.ndarray:
    """The lists as rows of doubles; shorter ones are filled up with zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values.reshape(len(lists), width)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(m if m.shape[1] == width else np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def found_batch(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(queries.astype(np.int64)), pa.array(ids.astype(np.int64)), pa.array(scores.astype(np.float64))], ["query_id", "vec_id", "score"])


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their ``rank``, ties to the smaller ``vec_id``."""
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
