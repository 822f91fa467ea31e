"""Update loads, and input that once stopped a job."""

import tempfile

from pyspark.sql import functions as F

from chequer.functions.clean import duration_seconds
from chequer.operators.versions import read_table
from chequer.plans.load import run_warehouse_load
from chequer.plans.measures import pearson


def test_update_load_fills_a_missing_round(spark, data_dir):
    source, landed, target = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="warehouse-")
    results = spark.read.parquet(f"{source}/race_results.parquet")
    calendar = spark.read.parquet(f"{source}/race_calendar.parquet")
    held = calendar.join(results, ["season", "round"]).groupBy("season").agg(F.countDistinct("round").alias("n"))
    season = held.orderBy(F.desc("n"), F.desc("season")).first()[0]
    gone = calendar.join(results, ["season", "round"]).where(F.col("season") == season).agg(F.max("round")).first()[0]
    for name in ("fetch_log", "race_calendar", "driver_records", "team_records", "race_results", "qualifying_rows", "pit_rows",
                 "lap_timings", "driver_standings_rows", "team_standings_rows"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "race_results":
            df = df.where(~((F.col("season") == season) & (F.col("round") == gone)))
        df.write.parquet(f"{landed}/{name}.parquet")
    run_warehouse_load(spark, landed, target, mode="season", season=season)
    there = lambda: read_table(spark, f"{target}/fact_race_result").where((F.col("season") == season) & (F.col("round") == gone)).count()
    assert there() == 0
    audit = run_warehouse_load(spark, source, target, mode="update", season=season)
    assert there() > 0
    assert {r["status"] for r in audit.collect()} == {"SUCCESS"}


def test_correlation_with_a_constant_side_is_null(spark):
    rows = spark.createDataFrame([(1.0, float(i), 2.0 * i) for i in range(5)], "same double, x double, y double")
    assert tuple(rows.agg(pearson("same", "x"), pearson("x", "y")).first()) == (None, 1.0)


def test_overlong_pit_duration_is_invalid(spark):
    rows = spark.createDataFrame([("123456.789",), ("23.345",)], "d string")
    got = [r[0] for r in rows.select(duration_seconds(F.col("d")).try_cast("decimal(8,3)")).collect()]
    assert got[0] is None and float(got[1]) == 23.345
