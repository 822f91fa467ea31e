"""The warehouse load: landed pages -> dimensions and facts, with audit rows.

Stages run in a fixed order: reference data (dimensions), results, qualifying,
pit stops (then the results' pit-stop counts), laps, standings. Each stage is
one cleaning plan upserted into its table (:mod:`chequer.operators.stage`); its
rejected rows go to a quarantine table, and one audit row with the stage's
counters is appended to ``etl_run_log``. Dimension members get an id that they
keep in every later load.

Modes: ``all`` loads everything; ``season`` loads one season; ``update`` loads
the current season's rounds that have no results yet, or the whole current
season when none are missing.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequer.operators import facts as fb
from chequer.operators.quality import missing_rounds
from chequer.operators.stage import AUDIT_SCHEMA, load_fact, races_without_results, run_stage
from chequer.operators.upsert import store_members
from chequer.operators.versions import current_version, read_table, replace_partitions, table_exists
from chequer.plans.warehouse import MEMBER_IDS, WAREHOUSE_TABLES, Warehouse, count_pit_stops
from chequer.session import cleaning_settings, scratch_path
from chequer.sources.landed import LandedTables

STAGES = ("reference", "results", "qualifying", "pit_stops", "laps", "standings")


def _scoped(landed: LandedTables, seasons: list[int] | None,
            rounds: DataFrame | None) -> LandedTables:
    """Landed tables restricted to the load scope (filters reach the parquet scans)."""
    if seasons is None and rounds is None:
        return landed
    frames = {}
    for name in ("race_calendar", "race_results", "qualifying_rows", "pit_rows", "lap_timings",
                 "driver_standings_rows", "team_standings_rows"):
        df = landed.table(name)
        if seasons is not None:
            df = df.filter(F.col("season").isin(seasons))
        if rounds is not None and "round" in df.columns:
            df = df.join(rounds, ["season", "round"], "left_semi")
        frames[name] = df
    return landed.with_frames(**frames)


def run_warehouse_load(spark: SparkSession, landed_dir: str, warehouse_dir: str,
                       mode: str = "all", season: int | None = None) -> DataFrame:
    """Run the load and return this run's audit rows."""
    if mode not in ("all", "season", "update"):
        raise ValueError("mode must be 'all', 'season' or 'update'")
    root = warehouse_dir.rstrip("/")
    landed = LandedTables(spark, landed_dir)
    run_id = int(time.time() * 1000)
    seasons, rounds, scope = None, None, "all"
    if mode == "season":
        if season is None:
            raise ValueError("a season load needs a season")
        seasons, scope = [season], f"season {season}"
    elif mode == "update":
        current = Warehouse.from_landed(spark, landed_dir)
        target = season
        if target is None:
            target = current.dim_race.agg(F.max("season")).first()[0] or dt.date.today().year
        if table_exists(spark, f"{root}/fact_race_result"):
            loaded = Warehouse(spark, landed=landed, tables={
                "fact_race_result": read_table(spark, f"{root}/fact_race_result"),
                "dim_race": current.dim_race})
            todo = missing_rounds(loaded, target).select("season", "round")
        else:
            todo = missing_rounds(current, target).select("season", "round")
        seasons = [target]
        # The results stage changes what this list is read from, so it is written first.
        path = scratch_path(spark, "missing-rounds")
        todo.write.parquet(path)
        todo = spark.read.parquet(path)
        if todo.limit(1).count() > 0:
            rounds, scope = todo, f"update {target}: missing rounds"
        else:
            scope = f"update {target}: whole season"
    w = Warehouse(spark, landed=_scoped(landed, seasons, rounds))
    full = Warehouse.from_landed(spark, landed_dir)

    def reference() -> dict:
        # Dimensions come from every landed page (late members may sit in any season).
        new = [store_members(spark, f"{root}/{name}", full.table(name), key, id_column, refresh=name == "dim_driver")
               for name, (key, id_column) in MEMBER_IDS.items()]
        dates = f"{root}/dim_date"
        replace_partitions(spark, dates, full.dim_date, None, current_version(spark, dates))
        return {"records_loaded": sum(new)}

    changed = {}

    def fact(build: fb.FactBuild, **filled_later: int) -> dict:
        counters, changed[build.name] = load_fact(spark, root, build, run_id, filled_later)
        return counters

    def results() -> dict:
        counters = fact(w.results_build, pit_stop_count=0)
        # Laps and pit stops find their constructors among all stored results.
        w.results_base = read_table(spark, f"{root}/fact_race_result").select(*fb.RESULT_COLUMNS)
        return counters

    def pit_stops() -> dict:
        counters = fact(w.pit_stops_build)
        touched = changed["fact_pit_stop"] | changed["fact_race_result"]
        if touched:
            count_pit_stops(spark, root, read_table(spark, f"{root}/fact_pit_stop"), touched)
        return counters

    def laps() -> dict:
        counters = fact(w.laps_build)
        if counters["errors"]:
            rejects = spark.read.parquet(f"{root}/quarantine/fact_lap").filter(F.col("run_id") == run_id)
            if n := races_without_results(rejects, w.results_base):
                counters["message"] = f"note: {n} races have no results; their laps were skipped"
        return counters

    def standings() -> dict:
        a, b = fact(w.driver_standings_build), fact(w.constructor_standings_build)
        return {k: a[k] + b[k] for k in a}

    bodies = (reference, results, lambda: fact(w.qualifying_build), pit_stops, laps, standings)
    for name, body in zip(STAGES, bodies):
        run_stage(spark, root, run_id, name, scope, body)
    return audit_log(spark, root).filter(F.col("run_id") == run_id)


def audit_log(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One row per stage of every load run so far."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(f"{warehouse_dir.rstrip('/')}/etl_run_log")


def last_load_status(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Audit rows of the newest load run: how fresh the warehouse is, stage by stage."""
    log = audit_log(spark, warehouse_dir)
    return log.filter(F.col("run_id") == log.select(F.max("run_id")).scalar()).orderBy("started_at")


def write_quarantine(w: Warehouse, target_dir: str) -> DataFrame:
    """Every landed row that a full load rejects, written with its stage, reason and landed values."""
    builds = [("results", w.results_build), ("qualifying", w.qualifying_build),
              ("pitstops", w.pit_stops_build), ("laps", w.laps_build),
              ("standings", w.driver_standings_build), ("standings", w.constructor_standings_build)]
    with cleaning_settings(w.spark):
        for stage, build in builds:
            build.rejects.withColumn("stage", F.lit(stage)).write.mode("append").parquet(target_dir)
    return w.spark.read.parquet(target_dir)


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per load stage and reason."""
    return quarantine.groupBy("stage", "reason").agg(F.count(F.lit(1)).alias("rows"))


def _holds_parquet(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException:
        return False


# The results' pit-stop count belongs to the loaded warehouse, not to the results table itself.
SNAPSHOT_COLUMNS = {"fact_race_result": fb.RESULT_COLUMNS}


def warehouse_snapshot(w: Warehouse, target_dir: str) -> DataFrame:
    """Write every warehouse table to its own folder; never overwrite a snapshot."""
    spark = w.spark
    root = target_dir.rstrip("/")
    rows = []
    for name in WAREHOUSE_TABLES:
        path = f"{root}/{name}"
        if _holds_parquet(spark, path):
            raise FileExistsError(f"snapshot of {name} already exists at {path}")
        table = w.table(name)
        table.select(*SNAPSHOT_COLUMNS.get(name, table.columns)).write.mode("errorifexists").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def export_csv(df: DataFrame, path: str) -> None:
    """CSV export of any result with a header row."""
    df.write.mode("errorifexists").option("header", True).csv(path)
