"""Streaming ingest and the warehouse load: restarts, replays and reruns."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chequer.operators.facts import LAP_COLUMNS, RESULT_COLUMNS
from chequer.plans.load import run_warehouse_load, warehouse_snapshot
from chequer.plans.warehouse import Warehouse
from chequer.sources.landed import SCHEMAS
from chequer.streaming import ingest


def _split_landing(spark, source: str, table: str, parts: int) -> str:
    """Land one table as several files, newest fetches first (out of order)."""
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    df = spark.read.parquet(f"{source}/{table}.parquet")
    bucket = F.abs(F.xxhash64("fetch_id")) % parts
    for i in range(parts):
        (df.filter(bucket == i).coalesce(1).write.mode("overwrite")
         .parquet(f"{landing}/part{i}"))
        src = [f for f in os.listdir(f"{landing}/part{i}") if f.endswith(".parquet")][0]
        os.rename(f"{landing}/part{i}/{src}", f"{landing}/{table}-{i}.parquet")
    return landing


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_results_stream_equals_batch_after_restart(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    landing = _split_landing(spark, source, "race_results", 3)
    target = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    # First run takes one file per batch; the second run restarts from the checkpoint.
    stream = ingest.landed_stream(spark, landing, "race_results", files_per_trigger=1)
    ingest.start_ingest(stream, ingest.results_batch_writer(target),
                        f"{target}/_checkpoint").awaitTermination()
    again = ingest.ingest_results(spark, landing, target, files_per_trigger=1)
    batch = Warehouse.from_landed(spark, source).results_base
    assert _rows(again, RESULT_COLUMNS) == _rows(batch, RESULT_COLUMNS)


def test_laps_stream_equals_batch(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    landing = _split_landing(spark, source, "lap_timings", 2)
    target = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    w = Warehouse.from_landed(spark, source)
    got = ingest.ingest_laps(spark, landing, target, w.results_base, files_per_trigger=1)
    assert _rows(got, LAP_COLUMNS) == _rows(w.laps, LAP_COLUMNS)


@pytest.mark.parametrize("table", ["race_results", "lap_timings"])
def test_stream_takes_tables_landed_as_folders(spark, table):
    """Spark writes a table as a folder of part files."""
    landing, target = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("landing-", "stream-"))
    made_up = {"fetch_id": 1, "fetched_at": dt.datetime(2024, 1, 1), "season": 2024, "round": 1, "constructor_ref": "team", "lap_number": "1"}
    rows = [tuple((made_up | {"driver_ref": f"driver{i}"}).get(c) for c in SCHEMAS[table].names) for i in range(4)]
    landed = spark.createDataFrame(rows, SCHEMAS[table])
    landed.repartition(2).write.parquet(f"{landing}/{table}.parquet")
    if table == "race_results":
        got = ingest.ingest_results(spark, landing, target)
    else:
        got = ingest.ingest_laps(spark, landing, target, landed.select("season", "round", "driver_ref", F.lit("team").alias("constructor_ref")))
    assert {r["driver_ref"] for r in got.collect()} == {f"driver{i}" for i in range(4)}


def test_load_rerun_is_stable_and_snapshot_refuses_overwrite(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    wh = tempfile.mkdtemp(prefix="warehouse-", dir="/tmp")
    audit = run_warehouse_load(spark, source, wh)
    assert audit.filter(F.col("status") == "SUCCESS").count() == 6
    loaded = Warehouse.from_tables(spark, wh)
    first = _rows(loaded.results, loaded.results.columns)
    run_warehouse_load(spark, source, wh)
    again = Warehouse.from_tables(spark, wh)
    assert _rows(again.results, again.results.columns) == first
    fresh = Warehouse.from_landed(spark, source)
    expected = _rows(fresh.results, ["season", "round", "driver_ref", "pit_stop_count"])
    assert _rows(again.results, ["season", "round", "driver_ref", "pit_stop_count"]) == expected
    snap = tempfile.mkdtemp(prefix="snapshot-", dir="/tmp") + "/s"
    counts = {r["table_name"]: r["rows"] for r in warehouse_snapshot(fresh, snap).collect()}
    assert counts["fact_race_result"] == fresh.results.count()
    try:
        warehouse_snapshot(fresh, snap)
        raise AssertionError("snapshot overwrote an existing copy")
    except FileExistsError:
        pass
