"""Data-quality checks and load-scope helpers over the warehouse.

Spark enforces neither uniqueness nor referential integrity, so the
warehouse's rules become checks: orphan fact keys (anti joins), derived-column
consistency, exactly one winner per race, unique natural keys before de-
duplication, column completeness, and the row inventory of every table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequer.functions.clean import clean_text, race_ref, to_int
from chequer.operators.facts import standing_round
from chequer.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from chequer.sources.landed import LandedTables


def orphan_facts(w: Warehouse) -> DataFrame:
    """Fact rows whose race, driver, constructor or circuit has no dimension member."""
    race_keys = w.dim_race.select("season", "round", "circuit_ref")
    circuits = w.dim_circuit.select("circuit_ref")
    out = []
    for name, fact in (("fact_race_result", w.results), ("fact_qualifying", w.qualifying)):
        f = fact.select("season", "round", "driver_ref", "constructor_ref")
        race_missing = f.join(race_keys, ["season", "round"], "left_anti")
        circuit_missing = (f.join(race_keys, ["season", "round"], "left")
                           .join(circuits.withColumn("_c", F.lit(1)), "circuit_ref", "left")
                           .filter(F.col("_c").isNull()))
        driver_missing = f.join(w.dim_driver.select("driver_ref"), "driver_ref", "left_anti")
        team_missing = f.join(w.dim_constructor.select("constructor_ref"), "constructor_ref",
                              "left_anti")
        for dim, rows in (("race", race_missing), ("driver", driver_missing),
                          ("constructor", team_missing), ("circuit", circuit_missing)):
            out.append(rows.agg(F.count(F.lit(1)).alias("orphans")).select(
                F.lit(name).alias("fact_table"), F.lit(dim).alias("dimension"), "orphans"))
    return reduce(DataFrame.unionByName, out)


def gain_consistency(w: Warehouse) -> DataFrame:
    """Result rows whose stored position gain disagrees with grid - position."""
    r = w.results
    bad = ((F.col("position_gain").isNotNull()
            & ~F.col("position_gain").eqNullSafe(F.col("grid") - F.col("position")))
           | ((F.col("grid") > 0) & (F.col("position") > 0) & F.col("position_gain").isNull()))
    return r.filter(bad).select("season", "round", "driver_ref", "grid", "position",
                                "position_gain")


def winner_check(w: Warehouse) -> DataFrame:
    """Races with no winner or more than one classified winner (reported, not fixed)."""
    return (w.results.groupBy("season", "round").agg(
        F.count_if(F.col("position") == 1).alias("winners"), F.count(F.lit(1)).alias("entries"))
        .filter(F.col("winners") != 1).orderBy("season", "round"))


def duplicate_keys(landed: LandedTables) -> DataFrame:
    """Natural keys repeated in a landed table before de-duplication, with copies."""
    def keyed(df: DataFrame, table: str, parts: list, valid) -> DataFrame:
        k = df.select(*[p.alias(f"k{i}") for i, p in enumerate(parts)])
        k = k.filter(valid)
        return (k.groupBy(*[f"k{i}" for i in range(len(parts))])
                .agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
                .select(F.lit(table).alias("table_name"),
                        F.concat_ws("|", *[F.col(f"k{i}").cast("string")
                                           for i in range(len(parts))]).alias("natural_key"),
                        "copies"))

    def ok(*cols):
        return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])

    rr = landed.race_results.withColumn("_team", clean_text("constructor_ref"))
    parts = [
        keyed(rr.filter(F.col("_team").isNotNull()), "race_results",
              [F.col("season"), F.col("round"), clean_text("driver_ref")], ok("k2")),
        keyed(landed.qualifying_rows, "qualifying_rows",
              [F.col("season"), F.col("round"), clean_text("driver_ref")], ok("k2")),
        keyed(landed.pit_rows, "pit_rows",
              [F.col("season"), F.col("round"), clean_text("driver_ref"),
               to_int(clean_text("stop"))], ok("k2", "k3")),
        keyed(landed.lap_timings, "lap_timings",
              [F.col("season"), F.col("round"), clean_text("driver_ref"),
               to_int(clean_text("lap_number"))], ok("k2", "k3") & (F.col("k3") >= 1)),
        keyed(landed.driver_standings_rows, "driver_standings_rows",
              [F.col("season"), standing_round("list_round", "requested_round"),
               clean_text("driver_ref")], ok("k2")),
        keyed(landed.team_standings_rows, "team_standings_rows",
              [F.col("season"), standing_round("list_round", "requested_round"),
               clean_text("constructor_ref")], ok("k2")),
    ]
    return reduce(DataFrame.unionByName, parts)


RESULT_KEY_COLUMNS = ("season", "round", "driver_ref")


def column_completeness(w: Warehouse) -> DataFrame:
    """Share of non-null values per non-key column of the results fact."""
    r = w.results_base
    cols = [c for c in r.columns if c not in RESULT_KEY_COLUMNS]
    wide = r.agg(F.count(F.lit(1)).alias("_total"),
                 *[F.count(F.col(c)).alias(c) for c in cols])
    stacked = wide.select("_total", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null")) for c in cols
    ])).alias("s"))
    return stacked.select(
        "s.column_name", "s.non_null", F.col("_total").alias("total"),
        F.when(F.col("_total") > 0, F.round(F.col("s.non_null") * 100.0 / F.col("_total"), 2))
         .alias("completeness_pct"))


def table_inventory(w: Warehouse) -> DataFrame:
    """Row count of every warehouse table plus a total, in one job."""
    counts = [w.table(t).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(t).alias("table_name"), "rows") for t in WAREHOUSE_TABLES]
    per = reduce(DataFrame.unionByName, counts)
    total = per.agg(F.sum("rows").alias("rows")).select(F.lit("total").alias("table_name"),
                                                        "rows")
    return per.unionByName(total)


def current_season(w: Warehouse) -> DataFrame:
    """One-row frame: the largest season of the race dimension, else this year."""
    return w.dim_race.agg(F.coalesce(F.max("season"), F.year(F.current_date())).alias("season"))


def missing_rounds(w: Warehouse, season: int | None = None) -> DataFrame:
    """Scheduled races of a season with no loaded results: the scope of an update run."""
    races = w.dim_race
    if season is None:
        races = races.join(current_season(w), "season", "left_semi")
    else:
        races = races.filter(F.col("season") == season)
    loaded = w.results_base.select("season", "round").distinct()
    return (races.join(loaded, ["season", "round"], "left_anti")
            .select("season", "round", race_ref(F.col("season"), F.col("round")).alias(
                "race_ref")).orderBy("season", "round"))
