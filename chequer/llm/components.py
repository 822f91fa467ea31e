"""Connected components of a graph given as a table of edges, however long its chains or large its stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequer.session import scratch_path


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row per node of an edge: ``node`` and ``root``, the smallest node it can reach.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest one, then its smaller neighbours. Each round writes the edges, which get fewer, so
    neither plans nor lost executors hold up the next. Nodes with many edges are joined with their
    minimum by an ordinary join, which Spark can split.
    """
    spark = edges.sparkSession
    pair = lambda x, y: F.struct(F.col(x).alias("u"), F.col(y).alias("v"))
    now = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    state = None
    while True:
        both = now.select(F.explode(F.array(pair("u", "v"), pair("v", "u"))).alias("e")).select("e.*")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(pair("u", "m"), pair("v", "m"))).alias("e")).select("e.*").where("u <> v").distinct()
        path = scratch_path(spark, "components")
        small.write.parquet(path)
        now = spark.read.parquet(path)
        was, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == was:
            roots = now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
