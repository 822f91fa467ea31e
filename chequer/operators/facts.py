"""Fact builders: landed child records -> cleaned, de-duplicated fact rows.

Each builder is one DataFrame plan over a whole landed table:

1. clean every column with the rules of :mod:`chequer.functions.clean`;
2. attach what the fact needs from other facts (a lap's constructor comes from
   the driver's result row of that race);
3. give rows that the fact cannot take the first reason that holds;
4. keep the newest copy per natural key (:func:`latest_per_key`).

The builder returns a :class:`FactBuild`, which splits the judged rows into fact
and quarantine. :meth:`FactBuild.judged_once` writes them first, so that both, and
the audit counters, come from one pass over the landed pages. Pages dealt out
:func:`by_race` cross the network once for it, as they landed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequer.functions.clean import (
    clamp_position,
    clean_text,
    duration_seconds,
    fastest_lap_seconds,
    is_digits,
    lap_time_ms,
    lap_time_seconds,
    position_gain,
    race_time_ms,
    to_int,
    to_number,
)
from chequer.operators.dedupe import LANDED_ROW, RECENCY, copy_number, latest_per_key
from chequer.session import cleaning_settings

# Full-load season floors of the detail facts: earlier seasons are out of scope.
LAPS_MIN_SEASON = 2015
PIT_STOPS_MIN_SEASON = 2011
STANDINGS_MIN_SEASON = 1980

RESULT_KEY = ("season", "round", "driver_ref")
QUALIFYING_KEY = ("season", "round", "driver_ref")
LAP_KEY = ("season", "round", "driver_ref", "lap")
PIT_STOP_KEY = ("season", "round", "driver_ref", "stop_number")
DRIVER_STANDING_KEY = ("season", "round", "driver_ref")
CONSTRUCTOR_STANDING_KEY = ("season", "round", "constructor_ref")

RESULT_COLUMNS = ("season", "round", "driver_ref", "constructor_ref", "grid", "position",
                  "position_text", "points", "laps", "status", "time_milliseconds",
                  "fastest_lap_rank", "fastest_lap_seconds", "position_gain")
QUALIFYING_COLUMNS = ("season", "round", "driver_ref", "constructor_ref", "position",
                      "q1", "q2", "q3", "q1_seconds", "q2_seconds", "q3_seconds")
LAP_COLUMNS = ("season", "round", "driver_ref", "lap", "constructor_ref", "position",
               "lap_time", "lap_milliseconds")
PIT_STOP_COLUMNS = ("season", "round", "driver_ref", "stop_number", "constructor_ref", "lap",
                    "duration", "duration_ms")
DRIVER_STANDING_COLUMNS = ("season", "round", "driver_ref", "constructor_ref", "points",
                           "position", "wins")
CONSTRUCTOR_STANDING_COLUMNS = ("season", "round", "constructor_ref", "points", "position",
                                "wins")

# Flag of the rows that make up the fact, once that is known.
NEWEST = "_newest"


@dataclass(frozen=True)
class FactBuild:
    """Outcome of one cleaning stage.

    ``judged`` holds every landed row in scope: cleaned, with its landed values, the ``reason``
    for which it is rejected (null if accepted) and the integer flags ``_missing`` and
    ``_invalid`` (values defaulted or nulled by a rule).
    """

    name: str
    key: tuple[str, ...]
    columns: tuple[str, ...]
    judged: DataFrame

    @cached_property
    def newest(self) -> DataFrame:
        """The newest accepted row per key, still with its landed values."""
        if NEWEST in self.judged.columns:
            return self.judged.filter(NEWEST)
        accepted = self.judged.filter(F.col("reason").isNull())
        return latest_per_key(accepted.drop("_missing", "_invalid", "reason"), self.key)

    @cached_property
    def rows(self) -> DataFrame:
        """The fact."""
        return self.newest.select(*self.columns)

    @cached_property
    def rejects(self) -> DataFrame:
        """The quarantine: rejected rows with ``reason`` and the landed values as JSON text."""
        return self.judged.filter(F.col("reason").isNotNull()).select(
            "fetch_id", "fetched_at", "season", "round", "reason",
            F.to_json(LANDED_ROW, {"ignoreNullFields": "false"}).alias("landed"))

    def judged_once(self, path: str) -> tuple[FactBuild, dict[str, int]]:
        """The same build over judged rows written to ``path``, and the audit counters of its flags.

        Only rejected rows keep their landed values there.
        """
        spark, accepted = self.judged.sparkSession, F.col("reason").isNull()
        placed = self.judged.withColumn("_accepted", accepted)
        place = copy_number(placed, [*self.key, "_accepted"])
        judged = placed.withColumn(NEWEST, accepted & (place == 1)).select(
            *self.columns, "reason", "_missing", "_invalid", NEWEST,
            *[F.when(~accepted, F.col(c)).alias(c) for c in (*RECENCY, LANDED_ROW)])
        with cleaning_settings(spark):
            judged.write.parquet(path)
        judged = spark.read.schema(judged.schema).parquet(path)
        total = lambda flags: F.coalesce(F.sum(F.when(accepted, F.col(flags))), F.lit(0))
        counters = judged.agg(
            F.count(F.lit(1)).alias("records_extracted"), F.count_if(accepted).alias("records_transformed"),
            total("_missing").alias("missing_values_fixed"), total("_invalid").alias("invalid_values_fixed"),
            F.count_if(~accepted).alias("errors")).first()
        return replace(self, judged=judged), counters.asDict()


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _landed_row(landed: DataFrame) -> Column:
    """A landed row's own values in table order, without its page's id and time."""
    return F.struct(*[c for c in landed.columns if c not in ("fetch_id", "fetched_at")]).alias(LANDED_ROW)


def by_race(landed: DataFrame) -> DataFrame:
    """Landed rows with those of one race together, before cleaning widens them."""
    return landed.repartition("season", "round")


def _constructor_of_race(results: DataFrame) -> DataFrame:
    """(season, round, driver_ref) -> constructor_ref from the results fact, to be looked up without sorting."""
    return results.select("season", "round", "driver_ref",
                          "constructor_ref").hint("shuffle_hash")


def clean_race_results(landed: DataFrame) -> FactBuild:
    """Landed Results[] rows -> results fact, one row per (season, round, driver_ref)."""
    text = landed.select(
        "fetch_id", "fetched_at", "season", "round",
        *[clean_text(c).alias(c) for c in ("driver_ref", "constructor_ref")],
        *[clean_text(c).alias(f"_{c}_text") for c in ("grid", "position", "points", "laps",
                                                       "race_time")],
        clean_text("position_text", 4).alias("position_text"),
        clean_text("status").alias("_status"),
        clean_text(F.col("fastest_lap.rank")).alias("_fl_rank_text"),
        clean_text(F.col("fastest_lap.time")).alias("_fl_time_text"),
        _landed_row(landed),
    )
    c = text.select(
        "fetch_id", "fetched_at", "season", "round", "driver_ref", "constructor_ref",
        to_int("_grid_text").alias("_grid"),
        to_int("_position_text").alias("_position"),
        "position_text",
        to_number("_points_text").alias("_points"),
        to_int("_laps_text").alias("_laps"),
        "_status",
        race_time_ms("_race_time_text").alias("time_milliseconds"),
        to_int("_fl_rank_text").alias("fastest_lap_rank"),
        fastest_lap_seconds("_fl_time_text").alias("fastest_lap_seconds"),
        LANDED_ROW,
    )
    reason = (F.when(F.col("driver_ref").isNull(), "missing driver")
              .when(F.col("constructor_ref").isNull(), "missing constructor"))

    retired = F.col("position_text").isNotNull() & ~is_digits(F.col("position_text"))
    grid_clamped = clamp_position(F.col("_grid"))
    pos_clamped = clamp_position(F.col("_position"))
    judged = c.select(
        "fetch_id", "fetched_at", reason.alias("reason"), "season", "round", "driver_ref", "constructor_ref",
        F.coalesce(grid_clamped, F.lit(0)).alias("grid"),
        F.when(retired, F.lit(None).cast("int")).otherwise(pos_clamped).alias("position"),
        "position_text",
        F.round(F.coalesce(F.col("_points"), F.lit(0.0)), 2).alias("points"),
        F.coalesce(F.col("_laps"), F.lit(0)).alias("laps"),
        F.coalesce(F.col("_status"),
                   F.when(retired, F.lit("Retired")).otherwise(F.lit("Unknown"))).alias("status"),
        F.col("time_milliseconds").cast("bigint").alias("time_milliseconds"),
        "fastest_lap_rank",
        F.col("fastest_lap_seconds").cast("double").alias("fastest_lap_seconds"),
        (_flag(F.col("_grid").isNull()) + _flag(F.col("_points").isNull())
         + _flag(F.col("_laps").isNull()) + _flag(F.col("_status").isNull())).alias("_missing"),
        (_flag(F.col("_grid").isNotNull() & grid_clamped.isNull())
         + _flag(F.col("_position").isNotNull() & pos_clamped.isNull())).alias("_invalid"),
        LANDED_ROW,
    ).withColumn("position_gain", position_gain("grid", "position"))
    return FactBuild("fact_race_result", RESULT_KEY, RESULT_COLUMNS, judged)


def clean_qualifying(landed: DataFrame) -> FactBuild:
    """Landed QualifyingResults[] rows -> qualifying fact."""
    c = landed.select(
        "fetch_id", "fetched_at", "season", "round",
        clean_text("driver_ref").alias("driver_ref"),
        clean_text("constructor_ref").alias("constructor_ref"),
        clean_text("position").alias("_position_text"),
        *[clean_text(q).alias(f"_{q}") for q in ("q1", "q2", "q3")],
        _landed_row(landed),
    ).withColumn("_position", to_int("_position_text"))
    c = c.withColumn("position", clamp_position(F.col("_position")))
    reason = (F.when(F.col("driver_ref").isNull(), "missing driver")
              .when(F.col("position").isNull(), "invalid position"))
    judged = c.select(
        "fetch_id", "fetched_at", reason.alias("reason"), "season", "round", "driver_ref", "constructor_ref", "position",
        *[F.substring(F.col(f"_{q}"), 1, 16).alias(q) for q in ("q1", "q2", "q3")],
        *[lap_time_seconds(F.col(f"_{q}")).cast("double").alias(f"{q}_seconds")
          for q in ("q1", "q2", "q3")],
        F.lit(0).alias("_missing"),
        sum((_flag(F.col(f"_{q}").isNotNull() & lap_time_ms(F.col(f"_{q}")).isNull())
             for q in ("q1", "q2", "q3")), F.lit(0)).alias("_invalid"),
        LANDED_ROW,
    )
    return FactBuild("fact_qualifying", QUALIFYING_KEY, QUALIFYING_COLUMNS, judged)


def lap_values(landed: DataFrame, min_season: int = LAPS_MIN_SEASON) -> DataFrame:
    """Landed Laps[].Timings[] rows with clean values, not yet tied to a constructor."""
    c = landed.filter(F.col("season") >= F.lit(min_season)).select(
        "fetch_id", "fetched_at", "season", "round",
        clean_text("driver_ref").alias("driver_ref"),
        clean_text("lap_number").alias("_lap_text"),
        clean_text("position").alias("_position_text"),
        clean_text("lap_time").alias("_lap_time"),
        _landed_row(landed),
    ).select("fetch_id", "fetched_at", "season", "round", "driver_ref",
             to_int("_lap_text").alias("lap"), to_int("_position_text").alias("_position"),
             "_lap_time", lap_time_ms("_lap_time").alias("_ms"), LANDED_ROW)
    pos, ms = clamp_position(F.col("_position")), F.col("_ms")
    return c.select(
        "fetch_id", "fetched_at", "season", "round", "driver_ref", "lap",
        pos.alias("position"),
        F.substring(F.col("_lap_time"), 1, 16).alias("lap_time"),
        ms.try_cast("int").alias("lap_milliseconds"),
        _flag(F.col("_lap_time").isNull()).alias("_missing"),
        (_flag(F.col("_position").isNotNull() & pos.isNull())
         + _flag(F.col("_lap_time").isNotNull() & ms.isNull())).alias("_invalid"),
        LANDED_ROW,
    )


def judge_laps(values: DataFrame, results: DataFrame) -> FactBuild:
    """Lap fact of :func:`lap_values`; a lap's constructor is its driver's in the results fact."""
    tied = values.join(_constructor_of_race(results), list(RESULT_KEY), "left")
    reason = (F.when(F.col("constructor_ref").isNull(), "unknown driver")
              .when(F.col("lap").isNull() | (F.col("lap") < 1), "invalid lap"))
    return FactBuild("fact_lap", LAP_KEY, LAP_COLUMNS, tied.withColumn("reason", reason))


def clean_laps(landed: DataFrame, results: DataFrame,
               min_season: int = LAPS_MIN_SEASON) -> FactBuild:
    """Landed Laps[].Timings[] rows -> lap fact, tied to the driver's constructor.

    ``results`` is the results fact (``clean_race_results(...).rows``).
    """
    return judge_laps(lap_values(landed, min_season), results)


def clean_pit_stops(landed: DataFrame, results: DataFrame,
                    min_season: int = PIT_STOPS_MIN_SEASON) -> FactBuild:
    """Landed PitStops[] rows -> pit-stop fact, tied to the driver's constructor."""
    scoped = landed.filter(F.col("season") >= F.lit(min_season))
    c = scoped.select(
        "fetch_id", "fetched_at", "season", "round",
        clean_text("driver_ref").alias("driver_ref"),
        clean_text("stop").alias("_stop_text"),
        clean_text("lap").alias("_lap_text"),
        clean_text("duration").alias("_duration_text"),
        _landed_row(landed),
    ).select("fetch_id", "fetched_at", "season", "round", "driver_ref",
             to_int("_stop_text").alias("stop_number"), to_int("_lap_text").alias("lap"),
             "_duration_text", LANDED_ROW)
    c = c.join(_constructor_of_race(results), list(RESULT_KEY), "left")
    reason = (F.when(F.col("constructor_ref").isNull(), "unknown driver")
              .when(F.col("stop_number").isNull() | F.col("lap").isNull(),
                    "invalid stop or lap"))
    secs = duration_seconds(F.col("_duration_text"))
    judged = c.select(
        "fetch_id", "fetched_at", reason.alias("reason"), "season", "round", "driver_ref", "constructor_ref",
        "stop_number", "lap",
        secs.try_cast("decimal(8,3)").alias("duration"),
        F.round(secs * 1000).try_cast("int").alias("duration_ms"),
        _flag(secs.isNull()).alias("_missing"),
        _flag(F.col("_duration_text").isNotNull() & secs.try_cast("decimal(8,3)").isNull()).alias("_invalid"),
        LANDED_ROW,
    )
    return FactBuild("fact_pit_stop", PIT_STOP_KEY, PIT_STOP_COLUMNS, judged)


def standing_round(list_round, requested_round) -> Column:
    """Round of a standings list: its own non-zero round, else the requested one, else 0."""
    lr = to_int(clean_text(list_round))
    return F.coalesce(F.when(lr != 0, lr), F.col(requested_round) if isinstance(
        requested_round, str) else requested_round, F.lit(0))


def _clean_standings(landed: DataFrame, ref: str, key: tuple[str, ...],
                     columns: tuple[str, ...], name: str, min_season: int,
                     extra: list[Column]) -> FactBuild:
    scoped = landed.filter(F.col("season") >= F.lit(min_season))
    c = scoped.select(
        "fetch_id", "fetched_at", "season",
        standing_round("list_round", "requested_round").alias("round"),
        clean_text(ref).alias(ref),
        clean_text("position").alias("_position_text"),
        clean_text("points").alias("_points_text"),
        clean_text("wins").alias("_wins_text"),
        *extra,
        _landed_row(landed),
    ).withColumn("_position", to_int("_position_text")) \
     .withColumn("_points", to_number("_points_text")) \
     .withColumn("_wins", to_int("_wins_text"))
    c = c.withColumn("position", clamp_position(F.col("_position")))
    reason = (F.when(F.col("position").isNull(), "invalid position")
              .when(F.col(ref).isNull(), f"missing {ref.removesuffix('_ref')}"))
    judged = c.select(
        "fetch_id", "fetched_at", reason.alias("reason"), "season", "round", ref,
        *[x for x in columns if x not in key and x not in ("points", "position", "wins")],
        F.round(F.coalesce(F.col("_points"), F.lit(0.0)), 2).alias("points"),
        "position",
        F.coalesce(F.col("_wins"), F.lit(0)).alias("wins"),
        (_flag(F.col("_points").isNull()) + _flag(F.col("_wins").isNull())).alias("_missing"),
        F.lit(0).alias("_invalid"),
        LANDED_ROW,
    )
    return FactBuild(name, key, columns, judged)


def clean_driver_standings(landed: DataFrame,
                           min_season: int = STANDINGS_MIN_SEASON) -> FactBuild:
    """Landed DriverStandings[] -> driver-standing fact; the team is the last one listed."""
    last_team = clean_text(F.element_at(F.col("constructors"), -1).getField("constructor_ref"))
    team = F.when(F.size(F.col("constructors")) > 0, last_team)
    return _clean_standings(landed, "driver_ref", DRIVER_STANDING_KEY, DRIVER_STANDING_COLUMNS,
                            "fact_driver_standing", min_season,
                            [team.alias("constructor_ref")])


def clean_constructor_standings(landed: DataFrame,
                                min_season: int = STANDINGS_MIN_SEASON) -> FactBuild:
    """Landed ConstructorStandings[] -> constructor-standing fact."""
    return _clean_standings(landed, "constructor_ref", CONSTRUCTOR_STANDING_KEY,
                            CONSTRUCTOR_STANDING_COLUMNS, "fact_constructor_standing",
                            min_season, [])


def with_pit_stop_count(results: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Results with ``pit_stop_count`` recomputed from the pit-stop fact (0 when none).

    The pit stops are pre-aggregated to one row per (season, round, driver_ref)
    before the join, so the join input is at most the size of the results.
    """
    counts = pit_stops.groupBy(*RESULT_KEY).agg(F.count(F.lit(1)).cast("int").alias("_stops"))
    return (results.join(counts, list(RESULT_KEY), "left")
                   .withColumn("pit_stop_count", F.coalesce(F.col("_stops"), F.lit(0)))
                   .drop("_stops"))
