"""The star schema as lazily built DataFrames.

:class:`Warehouse` exposes every dimension and fact of the star. Built from a
landing folder (:meth:`Warehouse.from_landed`) each table is the cleaning plan
over the landed pages; opened on a written warehouse folder
(:meth:`Warehouse.from_tables`) each table is a parquet scan, so the same
analytics run either on the fly or over a loaded warehouse. Nothing is computed
until an analytic asks for rows; each property builds its plan once per object.

``star`` is the results cube: results (with pit-stop counts) joined to the race,
driver, constructor and circuit dimensions.

With ``keep_dir`` set, every table is loaded into that folder (on a cluster: under
the shared ``spark.checkpoint.dir``) the first time it is asked for, as by one stage
of the warehouse load, with its quarantine and audit row: later analytics in the
session scan tables partitioned by season instead of re-cleaning the landed pages.
"""

from __future__ import annotations

import time
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequer.operators import dimensions as dims
from chequer.operators import facts
from chequer.operators.stage import load_fact, run_stage
from chequer.operators.upsert import store_members, update_column
from chequer.operators.versions import read_table, replace_partitions, table_exists
from chequer.sources.landed import LandedTables

WAREHOUSE_TABLES = ("dim_date", "dim_driver", "dim_constructor", "dim_circuit", "dim_race",
                    "fact_race_result", "fact_qualifying", "fact_lap", "fact_pit_stop",
                    "fact_driver_standing", "fact_constructor_standing")
# Key and id column of each dimension whose members keep their id.
MEMBER_IDS = {"dim_race": (("season", "round"), "race_id"), "dim_circuit": (("circuit_ref",), "circuit_id"),
              "dim_constructor": (("constructor_ref",), "constructor_id"), "dim_driver": (("driver_ref",), "driver_id")}


def count_pit_stops(spark: SparkSession, warehouse_dir: str, pit_stops: DataFrame,
                    seasons: Collection[str | None] | None = None) -> None:
    """Bring the stored results' pit-stop counts up to date in ``seasons``, the only ones that can have changed."""
    counts = pit_stops.groupBy(*facts.RESULT_KEY).agg(F.count(F.lit(1)).cast("int").alias("pit_stop_count"))
    update_column(spark, f"{warehouse_dir}/fact_race_result", counts, facts.RESULT_KEY, "pit_stop_count", 0, seasons)


class Warehouse:
    """Dimensions, facts and the results cube of one warehouse."""

    def __init__(self, spark: SparkSession, landed: LandedTables | None = None,
                 tables: dict[str, DataFrame] | None = None,
                 laps_min_season: int = facts.LAPS_MIN_SEASON,
                 pit_stops_min_season: int = facts.PIT_STOPS_MIN_SEASON,
                 standings_min_season: int = facts.STANDINGS_MIN_SEASON,
                 keep_dir: str | None = None):
        self.spark = spark
        self.landed = landed
        self._tables = tables or {}
        self.keep_dir = keep_dir.rstrip("/") if keep_dir else None
        self.laps_min_season = laps_min_season
        self.pit_stops_min_season = pit_stops_min_season
        self.standings_min_season = standings_min_season

    @classmethod
    def from_landed(cls, spark: SparkSession, landed_dir: str, keep_dir: str | None = None,
                    **floors) -> "Warehouse":
        return cls(spark, landed=LandedTables(spark, landed_dir), keep_dir=keep_dir, **floors)

    @classmethod
    def from_tables(cls, spark: SparkSession, warehouse_dir: str) -> "Warehouse":
        root = warehouse_dir.rstrip("/")
        return cls(spark, tables={t: read_table(spark, f"{root}/{t}") for t in WAREHOUSE_TABLES})

    def with_floors(self, **floors) -> "Warehouse":
        """Same sources, other season floors for the detail facts, which are then not kept."""
        args = {"laps_min_season": self.laps_min_season,
                "pit_stops_min_season": self.pit_stops_min_season,
                "standings_min_season": self.standings_min_season}
        other = Warehouse(self.spark, self.landed, self._tables, **(args | floors))
        other.results_base = self.results_base
        return other

    def of_race(self, race: tuple[int, int], **floors) -> "Warehouse":
        """The facts of one race: only its landed rows are read and cleaned."""
        if self.landed is None or self._tables:
            return self.with_floors(**floors)
        one = (F.col("season") == race[0]) & (F.col("round") == race[1])
        rows = {t: self.landed.table(t).filter(one)
                for t in ("race_results", "qualifying_rows", "pit_rows", "lap_timings")}
        return Warehouse(self.spark, self.landed.with_frames(**rows), **floors)

    def _fact(self, build: facts.FactBuild, **filled_later: int) -> DataFrame:
        """The fact of ``build``, loaded once into ``keep_dir`` if there is one."""
        if self.keep_dir is None:
            return build.rows
        path = f"{self.keep_dir}/{build.name}"
        if not table_exists(self.spark, path):
            run_id = int(time.time() * 1000)
            run_stage(self.spark, self.keep_dir, run_id, build.name, "all",
                      lambda: load_fact(self.spark, self.keep_dir, build, run_id, filled_later)[0])
        return read_table(self.spark, path)

    def _dimension(self, name: str, members: DataFrame) -> DataFrame:
        """The dimension's members, stored once in ``keep_dir`` if there is one."""
        if self.keep_dir is None:
            return members
        path = f"{self.keep_dir}/{name}"
        if not table_exists(self.spark, path):
            if name in MEMBER_IDS:
                store_members(self.spark, path, members, *MEMBER_IDS[name])
            else:
                replace_partitions(self.spark, path, members, None, None)
        return read_table(self.spark, path).select(*members.columns)

    def _given(self, name: str) -> DataFrame | None:
        return self._tables.get(name)

    # ---- fact builds (landed only) -------------------------------------------------
    @cached_property
    def results_build(self) -> facts.FactBuild:
        return facts.clean_race_results(facts.by_race(self.landed.race_results))

    @cached_property
    def qualifying_build(self) -> facts.FactBuild:
        return facts.clean_qualifying(facts.by_race(self.landed.qualifying_rows))

    @cached_property
    def pit_stops_build(self) -> facts.FactBuild:
        return facts.clean_pit_stops(facts.by_race(self.landed.pit_rows), self.results_base,
                                     self.pit_stops_min_season)

    @cached_property
    def laps_build(self) -> facts.FactBuild:
        return facts.clean_laps(facts.by_race(self.landed.lap_timings), self.results_base, self.laps_min_season)

    @cached_property
    def driver_standings_build(self) -> facts.FactBuild:
        return facts.clean_driver_standings(self.landed.driver_standings_rows,
                                            self.standings_min_season)

    @cached_property
    def constructor_standings_build(self) -> facts.FactBuild:
        return facts.clean_constructor_standings(self.landed.team_standings_rows,
                                                 self.standings_min_season)

    # ---- facts ---------------------------------------------------------------------
    @cached_property
    def results_base(self) -> DataFrame:
        """Results fact without the pit-stop count."""
        given = self._given("fact_race_result")
        if given is not None:
            return given.select(*facts.RESULT_COLUMNS)
        return self._fact(self.results_build, pit_stop_count=0).select(*facts.RESULT_COLUMNS)

    @cached_property
    def results(self) -> DataFrame:
        """Results fact with ``pit_stop_count`` from the pit-stop fact."""
        given = self._given("fact_race_result")
        if given is not None:
            return given
        if self.keep_dir is None:
            return facts.with_pit_stop_count(self.results_base, self.pit_stops)
        count_pit_stops(self.spark, self.keep_dir, self.pit_stops)
        return read_table(self.spark, f"{self.keep_dir}/fact_race_result").select(*facts.RESULT_COLUMNS, "pit_stop_count")

    @cached_property
    def qualifying(self) -> DataFrame:
        given = self._given("fact_qualifying")
        if given is not None:
            return given
        return self._fact(self.qualifying_build).select(*self.qualifying_build.columns)

    @cached_property
    def pit_stops(self) -> DataFrame:
        given = self._given("fact_pit_stop")
        if given is not None:
            return given.filter(F.col("season") >= self.pit_stops_min_season)
        return self._fact(self.pit_stops_build).select(*self.pit_stops_build.columns)

    @cached_property
    def laps(self) -> DataFrame:
        given = self._given("fact_lap")
        if given is not None:
            return given.filter(F.col("season") >= self.laps_min_season)
        return self._fact(self.laps_build).select(*self.laps_build.columns)

    @cached_property
    def driver_standings(self) -> DataFrame:
        given = self._given("fact_driver_standing")
        if given is not None:
            return given.filter(F.col("season") >= self.standings_min_season)
        return self._fact(self.driver_standings_build).select(*self.driver_standings_build.columns)

    @cached_property
    def constructor_standings(self) -> DataFrame:
        given = self._given("fact_constructor_standing")
        if given is not None:
            return given.filter(F.col("season") >= self.standings_min_season)
        return self._fact(self.constructor_standings_build).select(*self.constructor_standings_build.columns)

    # ---- dimensions ----------------------------------------------------------------
    @cached_property
    def dim_driver(self) -> DataFrame:
        given = self._given("dim_driver")
        if given is not None:
            return given
        lt = self.landed
        return self._dimension("dim_driver", dims.build_dim_driver(
            lt.driver_records, lt.race_results, lt.qualifying_rows, lt.driver_standings_rows))

    @cached_property
    def dim_constructor(self) -> DataFrame:
        given = self._given("dim_constructor")
        if given is not None:
            return given
        lt = self.landed
        return self._dimension("dim_constructor", dims.build_dim_constructor(
            lt.team_records, lt.race_results, lt.qualifying_rows, lt.team_standings_rows,
            lt.driver_standings_rows))

    @cached_property
    def dim_circuit(self) -> DataFrame:
        given = self._given("dim_circuit")
        if given is not None:
            return given
        return self._dimension("dim_circuit", dims.build_dim_circuit(self.landed.race_calendar))

    @cached_property
    def dim_race(self) -> DataFrame:
        given = self._given("dim_race")
        if given is not None:
            return given
        return self._dimension("dim_race", dims.build_dim_race(self.landed.race_calendar))

    @cached_property
    def dim_date(self) -> DataFrame:
        given = self._given("dim_date")
        if given is not None:
            return given
        return self._dimension("dim_date", dims.build_dim_date(self.dim_race))

    def table(self, name: str) -> DataFrame:
        """A star table by its warehouse name."""
        return {
            "dim_date": lambda: self.dim_date,
            "dim_driver": lambda: self.dim_driver,
            "dim_constructor": lambda: self.dim_constructor,
            "dim_circuit": lambda: self.dim_circuit,
            "dim_race": lambda: self.dim_race,
            "fact_race_result": lambda: self.results,
            "fact_qualifying": lambda: self.qualifying,
            "fact_lap": lambda: self.laps,
            "fact_pit_stop": lambda: self.pit_stops,
            "fact_driver_standing": lambda: self.driver_standings,
            "fact_constructor_standing": lambda: self.constructor_standings,
        }[name]()

    # ---- labels ----------------------------------------------------------------------
    def driver_names(self) -> DataFrame:
        return self.dim_driver.select("driver_ref", "full_name", "code", "nationality")

    def constructor_names(self) -> DataFrame:
        return self.dim_constructor.select("constructor_ref", F.col("name").alias(
            "constructor_name"), F.col("nationality").alias("constructor_nationality"))

    def race_names(self) -> DataFrame:
        return self.dim_race.select("season", "round", F.col("name").alias("race_name"),
                                    "date", "circuit_ref")

    # ---- results cube ----------------------------------------------------------------
    @cached_property
    def star(self) -> DataFrame:
        """Results inner-joined to race, driver, constructor and circuit members."""
        race = self.dim_race.select("season", "round", F.col("name").alias("race_name"),
                                    "date", "date_id", "circuit_ref")
        driver = self.dim_driver.select("driver_ref", F.col("full_name").alias("driver_name"),
                                        F.col("code").alias("driver_code"))
        constructor = self.dim_constructor.select(
            "constructor_ref", F.col("name").alias("constructor_name"))
        circuit = self.dim_circuit.select("circuit_ref", F.col("name").alias("circuit_name"),
                                          F.col("location").alias("circuit_location"),
                                          F.col("country").alias("circuit_country"))
        return (self.results
                .join(race, ["season", "round"])
                .join(driver, "driver_ref")
                .join(constructor, "constructor_ref")
                .join(circuit, "circuit_ref"))
