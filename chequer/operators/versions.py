"""Parquet tables that change in whole versions.

A table's folder holds ``data``, with one folder per write, and ``versions``, with one small
file per version that lists the data folders of each partition. A write adds its data first and
its version last, so readers see all of a change or nothing of it, and a write that stops
halfway leaves the table as it was. No file is ever changed or removed; a DataFrame read
earlier keeps its version.

A version file also holds marks: numbers that tell a repeated write, such as a stream's batch
after a restart, that it has been done.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_SCHEMA = "parts array<struct<value: string, write: long>>, partition string, columns string, marks map<string, long>, version long"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """What a table consists of: for each partition value, the writes that hold its rows."""

    number: int
    columns: T.StructType
    partition: str | None = None
    parts: frozenset[tuple[str | None, int]] = frozenset()
    marks: Mapping[str, int] = field(default_factory=dict)


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The newest complete version of the table at ``path``, if there is one."""
    try:
        versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/versions")
    except AnalysisException:
        return None
    row = versions.orderBy(F.desc("version")).first()
    if row is None:
        return None
    return Version(row["version"], T.StructType.fromJson(json.loads(row["columns"])), row["partition"],
                   frozenset((p["value"], p["write"]) for p in row["parts"]), row["marks"])


def table_exists(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None


def read_version(spark: SparkSession, path: str, version: Version) -> DataFrame:
    """The rows of one version, with its partition column last as in any partitioned table."""
    if not version.parts:
        return spark.createDataFrame([], version.columns)
    folder = lambda value: f"/{version.partition}={NULL_PARTITION if value is None else value}" if version.partition else ""
    folders = [f"{path}/data/write={write}{folder(value)}" for value, write in sorted(version.parts, key=str)]
    rows = spark.read.schema(version.columns).option("basePath", f"{path}/data").parquet(*folders)
    return rows.select(*version.columns.names)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the table's newest version."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return read_version(spark, path, version)


def write_rows(spark: SparkSession, path: str, rows: DataFrame, partition: str | None, after: int) -> tuple[int, dict[str | None, int]]:
    """Write rows that no version holds yet; return the write's number, above ``after``, and the rows per partition value."""
    write = max(int(time.time() * 1000), after + 1)
    target = f"{path}/data/write={write}"
    if partition:  # files of a good size, also where one partition holds most of the rows
        rows.hint("rebalance", partition).write.partitionBy(partition).parquet(target)
    else:
        rows.write.parquet(target)
    written = spark.read.schema(rows.schema).parquet(target)
    value = F.col(partition).cast("string") if partition else F.lit(None).cast("string")
    return write, {r["value"]: r["count"] for r in written.groupBy(value.alias("value")).count().collect()}


def commit(spark: SparkSession, path: str, write: int, columns: T.StructType, partition: str | None,
           parts: Iterable[tuple[str | None, int]], marks: Mapping[str, int] | None = None) -> None:
    """Make ``parts`` the table's newest version."""
    row = {"parts": [{"value": v, "write": w} for v, w in parts], "partition": partition, "columns": columns.json(), "marks": dict(marks or {})}
    version = F.from_json(F.lit(json.dumps(row)), VERSION_SCHEMA.rsplit(",", 1)[0])
    spark.range(1).coalesce(1).select(version.alias("v")).select("v.*").write.parquet(f"{path}/versions/version={write}")


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, partition: str | None, old: Version | None,
                       replaced: Iterable[str | None] | None = None, marks: Mapping[str, int] | None = None) -> dict[str | None, int]:
    """Make ``rows`` the whole content of the partitions ``replaced`` (all if None); return the rows of each.

    ``old`` is the version that is changed, None for a new table.
    """
    write, counts = write_rows(spark, path, rows, partition, old.number if old else 0)
    gone = None if replaced is None else set(replaced)
    kept = [p for p in (old.parts if old else ()) if gone is not None and p[0] not in gone]
    commit(spark, path, write, old.columns if old and kept else rows.schema, partition, [*kept, *((v, write) for v in counts)],
           {**(old.marks if old else {}), **(marks or {})})
    return counts


def append_rows(spark: SparkSession, path: str, rows: DataFrame, partition: str | None,
                mark: tuple[str, int] | None = None) -> bool:
    """Add ``rows`` to the table. With a ``mark`` (name, number) not above the table's own, nothing happens."""
    old = current_version(spark, path)
    if old and mark and old.marks.get(mark[0], mark[1] - 1) >= mark[1]:
        return False
    replace_partitions(spark, path, rows if old is None else rows.select(*old.columns.names), partition, old, (), dict([mark] if mark else []))
    return True
