"""Keep the newest landed copy of every natural key.

A page fetched again lands a second copy of its rows under a new ``fetch_id``,
sometimes with corrected values, so every fact keeps, per natural key, the row
of the latest ``fetched_at`` and then the largest ``fetch_id``. The smallest landed
row (its values in table order, nulls first) breaks the last ties, or a hash of the
remaining columns where the landed values are gone, so reruns always keep the same row.

``row_number() == 1`` over the key lets Spark plan a partial per-key top-1
before the shuffle (window group limit), so repeated copies are dropped
map-side and only one candidate per key and map task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECENCY = ("fetched_at", "fetch_id")
# Column with a row's landed values, from cleaning until its newest copy is known.
LANDED_ROW = "landed_row"


def copy_number(df: DataFrame, key: Sequence[str], recency: Sequence[str] = RECENCY,
                tiebreak: Sequence[str] | None = None) -> Column:
    """Place of a row of ``df`` among those of its ``key``, 1 for the newest."""
    rest = [c for c in (tiebreak if tiebreak is not None else df.columns)
            if c not in key and c not in recency]
    order: list[Column] = [F.col(c).desc_nulls_last() for c in recency]
    if LANDED_ROW in rest:
        order.append(F.col(LANDED_ROW).asc())
    elif rest:
        order.append(F.xxhash64(*[F.col(c) for c in rest]).desc())
    return F.row_number().over(Window.partitionBy(*key).orderBy(*order))


def latest_per_key(df: DataFrame, key: Sequence[str], recency: Sequence[str] = RECENCY,
                   tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` that are the newest for their ``key``."""
    return (df.withColumn("_copy", copy_number(df, key, recency, tiebreak))
              .filter(F.col("_copy") == 1)
              .drop("_copy"))


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Natural keys present on more than one row, with their number of copies."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") > 1))
