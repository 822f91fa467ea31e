"""Landed API pages: explicit schemas and readers.

The landing zone holds one table per API child record type, flattened one level
(one row per child record with the page's ``fetch_id`` and ``fetched_at``). The
readers always pass an explicit schema, so a missing nested field reads as NULL
instead of changing the inferred type, and projections prune to the columns a
job needs straight at the parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_TS = T.TimestampNTZType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


_PAGE = (("fetch_id", _L), ("fetched_at", _TS))

LOCATION = _fields(("locality", _S), ("country", _S), ("lat", _S), ("long", _S), ("alt", _S))
CIRCUIT = _fields(("circuit_ref", _S), ("circuit_name", _S), ("url", _S), ("location", LOCATION))
FASTEST_LAP = _fields(("rank", _S), ("lap", _S), ("time", _S), ("avg_speed", _S))
STANDING_TEAM = _fields(("constructor_ref", _S), ("name", _S))

SCHEMAS: dict[str, T.StructType] = {
    "fetch_log": _fields(
        ("fetch_id", _L), ("path", _S), ("params", T.MapType(_S, _S)), ("fetched_at", _TS),
        ("status_code", _I), ("total", _S), ("page_limit", _S), ("page_offset", _S),
        ("row_count", _I), ("error_text", _S)),
    "race_calendar": _fields(
        *_PAGE, ("season", _I), ("round", _I), ("race_name", _S), ("race_date", _S),
        ("race_time", _S), ("url", _S), ("circuit", CIRCUIT)),
    "driver_records": _fields(
        *_PAGE, ("driver_ref", _S), ("permanent_number", _S), ("code", _S), ("given_name", _S),
        ("family_name", _S), ("date_of_birth", _S), ("nationality", _S), ("url", _S)),
    "team_records": _fields(
        *_PAGE, ("constructor_ref", _S), ("name", _S), ("nationality", _S), ("url", _S)),
    "race_results": _fields(
        *_PAGE, ("season", _I), ("round", _I), ("driver_ref", _S), ("constructor_ref", _S),
        ("car_number", _S), ("grid", _S), ("position", _S), ("position_text", _S),
        ("points", _S), ("laps", _S), ("status", _S), ("race_time", _S),
        ("fastest_lap", FASTEST_LAP)),
    "qualifying_rows": _fields(
        *_PAGE, ("season", _I), ("round", _I), ("driver_ref", _S), ("constructor_ref", _S),
        ("car_number", _S), ("position", _S), ("q1", _S), ("q2", _S), ("q3", _S)),
    "pit_rows": _fields(
        *_PAGE, ("season", _I), ("round", _I), ("driver_ref", _S), ("stop", _S), ("lap", _S),
        ("time_of_day", _S), ("duration", _S)),
    "lap_timings": _fields(
        *_PAGE, ("season", _I), ("round", _I), ("lap_number", _S), ("driver_ref", _S),
        ("position", _S), ("lap_time", _S)),
    "driver_standings_rows": _fields(
        *_PAGE, ("season", _I), ("requested_round", _I), ("list_round", _S), ("position", _S),
        ("position_text", _S), ("points", _S), ("wins", _S), ("driver_ref", _S),
        ("constructors", T.ArrayType(STANDING_TEAM))),
    "team_standings_rows": _fields(
        *_PAGE, ("season", _I), ("requested_round", _I), ("list_round", _S), ("position", _S),
        ("position_text", _S), ("points", _S), ("wins", _S), ("constructor_ref", _S)),
}

LANDED_TABLES = tuple(SCHEMAS)


def read_landed(spark: SparkSession, landed_dir: str, name: str) -> DataFrame:
    """One landed table, parquet, read with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{landed_dir.rstrip('/')}/{name}.parquet")


@dataclass
class LandedTables:
    """Lazy handles on every landed table of one landing folder.

    ``frames`` lets a caller (a test, or a streaming micro-batch) supply some
    tables as ready DataFrames; the rest are read from ``landed_dir``.
    """

    spark: SparkSession
    landed_dir: str | None = None
    frames: dict[str, DataFrame] | None = None

    def table(self, name: str) -> DataFrame:
        if self.frames and name in self.frames:
            return self.frames[name]
        if self.landed_dir is None:
            raise ValueError(f"no landed folder and no frame given for {name}")
        return read_landed(self.spark, self.landed_dir, name)

    def with_frames(self, **frames: DataFrame) -> "LandedTables":
        merged = dict(self.frames or {})
        merged.update(frames)
        return LandedTables(self.spark, self.landed_dir, merged)

    @cached_property
    def fetch_log(self) -> DataFrame:
        return self.table("fetch_log")

    @cached_property
    def race_calendar(self) -> DataFrame:
        return self.table("race_calendar")

    @cached_property
    def driver_records(self) -> DataFrame:
        return self.table("driver_records")

    @cached_property
    def team_records(self) -> DataFrame:
        return self.table("team_records")

    @cached_property
    def race_results(self) -> DataFrame:
        return self.table("race_results")

    @cached_property
    def qualifying_rows(self) -> DataFrame:
        return self.table("qualifying_rows")

    @cached_property
    def pit_rows(self) -> DataFrame:
        return self.table("pit_rows")

    @cached_property
    def lap_timings(self) -> DataFrame:
        return self.table("lap_timings")

    @cached_property
    def driver_standings_rows(self) -> DataFrame:
        return self.table("driver_standings_rows")

    @cached_property
    def team_standings_rows(self) -> DataFrame:
        return self.table("team_standings_rows")
