"""Changes of stored facts and dimensions: upserts, column updates, new members.

Each change writes only the partitions in which something differs, as a new version of the
table (:mod:`chequer.operators.versions`), so a rerun on the same input writes nothing and a
stop at any point loses nothing.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequer.operators.versions import append_rows, current_version, read_version, replace_partitions
from chequer.session import scratch_path

PARTITION_COLUMN = "season"


def _same_key(a: DataFrame, b: DataFrame, key: Sequence[str]) -> Column:
    return reduce(Column.__and__, [a[k].eqNullSafe(b[k]) for k in key])


def in_partitions(rows: DataFrame, partition: str, values: Collection[str | None]) -> DataFrame:
    """Rows of these partitions; the filter spares the scan all others."""
    known = rows[partition].isin([int(v) for v in values if v is not None])
    return rows.filter(known | rows[partition].isNull() if None in values else known)


def _partitions(rows: DataFrame, partition: str) -> set[str | None]:
    return {r[0] for r in rows.select(F.col(partition).cast("string")).distinct().collect()}


def written(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` computed once, into the shared working folder."""
    rows.write.parquet(path := scratch_path(spark, purpose))
    return spark.read.schema(rows.schema).parquet(path)  # with a schema, as there may be no file


def upsert(spark: SparkSession, target: str, rows: DataFrame, key: Sequence[str], partition: str = PARTITION_COLUMN,
           keep_existing: Sequence[str] = ()) -> tuple[int, set[str | None]]:
    """Insert or replace ``rows`` by ``key``; return their number and the partitions that changed.

    Stored rows keep their values in the columns ``keep_existing`` (e.g. one that a later stage fills).
    """
    version = current_version(spark, target)
    if version is None:
        counts = replace_partitions(spark, target, rows, partition, None)
        return sum(counts.values()), set(counts)
    fresh = written(spark, rows, "upsert")
    counts = {r[0]: r[1] for r in fresh.groupBy(F.col(partition).cast("string")).count().collect()}
    columns = version.columns.names
    stored = in_partitions(read_version(spark, target, version), partition, counts)
    compared = [c for c in columns if c not in keep_existing]
    old = stored.select(*key, F.struct(*compared).alias("_old"), *[F.col(c).alias(f"_old_{c}") for c in keep_existing])
    matched = fresh.join(old, _same_key(fresh, old, key), "left").select(fresh["*"], "_old", *[f"_old_{c}" for c in keep_existing])
    changed = _partitions(matched.filter(~F.col("_old").eqNullSafe(F.struct(*compared))), partition)
    if changed:
        incoming = in_partitions(matched, partition, changed).select(
            *[F.when(F.col("_old").isNotNull(), F.col(f"_old_{c}")).otherwise(F.col(c)).alias(c) if c in keep_existing else c for c in columns])
        others = in_partitions(stored, partition, changed).join(fresh, _same_key(stored, fresh, key), "left_anti")
        replace_partitions(spark, target, others.select(*columns).unionByName(incoming), partition, version, changed)
    return sum(counts.values()), changed


def update_column(spark: SparkSession, target: str, values: DataFrame, key: Sequence[str], column: str, default,
                  among: Collection[str | None] | None = None, partition: str = PARTITION_COLUMN) -> set[str | None]:
    """Set ``column`` of every stored row from ``values`` (key and column), else to ``default``; return the changed partitions.

    ``among`` names the only partitions whose values can have changed.
    """
    version = current_version(spark, target)
    stored = read_version(spark, target, version)
    if among is not None:
        stored = in_partitions(stored, partition, among)
    values = values.select(*key, F.col(column).alias("_value"))
    kind = version.columns[column].dataType
    new = F.coalesce("_value", F.lit(default)).cast(kind)
    joined = stored.join(values, _same_key(stored, values, key), "left").select(stored["*"], new.alias("_new"))
    changed = _partitions(joined.filter(~F.col("_new").eqNullSafe(F.col(column))), partition)
    if changed:
        updated = in_partitions(joined, partition, changed).withColumn(column, F.col("_new"))
        replace_partitions(spark, target, updated.select(*version.columns.names), partition, version, changed)
    return changed


def numbered(spark: SparkSession, rows: DataFrame, order: Sequence[str], name: str, first: int) -> DataFrame:
    """Rows with a number in the order of ``order``, without gaps from ``first``; each task numbers its own rows."""
    placed = written(spark, rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    task, place = F.shiftrightunsigned("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)  # how Spark builds these ids
    sizes = placed.groupBy(task.alias("_task")).count().orderBy("_task").collect()
    starts = list(zip((r["_task"] for r in sizes), accumulate((r["count"] for r in sizes), initial=first)))
    starts = spark.createDataFrame(starts, "_task long, _start long")  # one row per task
    return placed.join(F.broadcast(starts), task == F.col("_task")).withColumn(name, F.col("_start") + place).drop("_at", "_task", "_start")


def store_members(spark: SparkSession, target: str, members: DataFrame, key: Sequence[str], id_column: str,
                  refresh: bool = False) -> int:
    """Store a dimension's new members with ids that never change; return the number of new ones.

    With ``refresh`` stored members take their new attributes, otherwise they stay as they are.
    """
    version = current_version(spark, target)
    if version is None:
        counts = replace_partitions(spark, target, numbered(spark, members, key, id_column, 1), None, None)
        return sum(counts.values())
    stored = read_version(spark, target, version)
    fresh = members.join(stored, _same_key(members, stored, key), "left_anti")
    last = stored.agg(F.max(id_column)).first()[0] or 0
    new = written(spark, numbered(spark, fresh, key, id_column, last + 1), "members")
    added = new.count()
    if refresh:
        listed = stored.join(members, _same_key(stored, members, key), "left_semi")
        same = members.join(listed.select(*key, id_column), list(key)).select(*version.columns.names)
        if added or same.exceptAll(stored).limit(1).count():
            gone = stored.join(members, _same_key(stored, members, key), "left_anti")
            replace_partitions(spark, target, same.unionByName(gone).unionByName(new), None, version)
    elif added:
        append_rows(spark, target, new, None)
    return added
