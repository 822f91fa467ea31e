"""One stage of a warehouse load: write a fact, its quarantine and an audit row."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chequer.operators.facts import FactBuild
from chequer.operators.upsert import upsert
from chequer.session import scratch_path

COUNTERS = ("records_extracted", "records_transformed", "records_loaded", "duplicates_removed",
            "missing_values_fixed", "invalid_values_fixed", "errors")
AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("pipeline", T.StringType()),
    T.StructField("scope", T.StringType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()), T.StructField("status", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in COUNTERS],
    T.StructField("message", T.StringType()),
])
MESSAGE_LIMIT = 2000


def append_audit(spark: SparkSession, warehouse_dir: str, row: dict) -> None:
    text = str(row["message"])[:MESSAGE_LIMIT] if row.get("message") else None
    values = row | {"message": text}
    (spark.range(1).coalesce(1).select(*[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in AUDIT_SCHEMA.fields])
     .write.mode("append").parquet(f"{warehouse_dir}/etl_run_log"))


def run_stage(spark: SparkSession, warehouse_dir: str, run_id: int, name: str, scope: str,
              body: Callable[[], dict]) -> None:
    """Run ``body`` and append an audit row with the counters it returns, or with its failure."""
    row = {"run_id": run_id, "pipeline": name, "scope": scope, "started_at": dt.datetime.now()}
    try:
        row |= body() | {"status": "SUCCESS", "finished_at": dt.datetime.now()}
    except Exception as exc:
        append_audit(spark, warehouse_dir, row | {
            "status": "FAILED", "finished_at": dt.datetime.now(), "message": str(exc)})
        raise
    append_audit(spark, warehouse_dir, row)


def load_fact(spark: SparkSession, warehouse_dir: str, build: FactBuild, run_id: int,
              filled_later: dict[str, int] | None = None) -> tuple[dict, set[str | None]]:
    """Upsert the fact and append its rejected rows to the quarantine, cleaning the landed pages once.

    ``filled_later`` names columns that a later stage fills, with the value that new rows start with.
    Returns the audit counters and the seasons that changed.
    """
    judged, counters = build.judged_once(scratch_path(spark, build.name))
    filled_later = filled_later or {}
    rows = judged.rows.withColumns({c: F.lit(v) for c, v in filled_later.items()})
    loaded, changed = upsert(spark, f"{warehouse_dir}/{build.name}", rows, build.key, keep_existing=tuple(filled_later))
    if counters["errors"]:
        judged.rejects.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(
            f"{warehouse_dir}/quarantine/{build.name}")
    counters |= {"records_loaded": loaded, "duplicates_removed": counters["records_transformed"] - loaded}
    return counters, changed


def races_without_results(rejects: DataFrame, results: DataFrame) -> int:
    """Number of races whose rows were rejected because no result of theirs is loaded."""
    unknown = rejects.filter(F.col("reason") == "unknown driver").select("season", "round").distinct()
    return unknown.join(results.select("season", "round"), ["season", "round"], "left_anti").count()
