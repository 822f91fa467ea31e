"""Dimension builders: driver, constructor, circuit, race and date.

Members come from the reference pages (rosters, the constructors list, season
schedules) plus refs first seen in facts (late-arriving members), so every
fact key resolves. Attribute rules per dimension:

* driver: every attribute takes its newest non-null cleaned value (SCD type 1,
  a NULL never overwrites);
* constructor, circuit, race: the earliest listing wins and later listings
  never change a member.

All "newest/earliest per key" choices are ``max``/``min`` aggregates over a
struct whose leading fields are the ordering, so they run as partial
aggregates and never gather a group in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequer.functions.clean import (
    clean_text,
    date_key,
    date_of,
    full_name,
    int_of,
    number_of,
    race_ref,
    title_from_ref,
)
from chequer.operators.dedupe import LANDED_ROW, RECENCY

DRIVER_COLUMNS = ("driver_ref", "forename", "surname", "full_name", "code", "number",
                  "date_of_birth", "nationality", "url")
CONSTRUCTOR_COLUMNS = ("constructor_ref", "name", "nationality", "url")
CIRCUIT_COLUMNS = ("circuit_ref", "name", "location", "country", "latitude", "longitude",
                   "altitude", "url")
RACE_COLUMNS = ("season", "round", "race_ref", "name", "date", "date_id", "circuit_ref", "url")
DATE_COLUMNS = ("date_id", "full_date", "year", "quarter", "month", "month_name", "day",
                "day_of_week", "day_name", "week_of_year", "is_weekend")


def _refs(*cols: Column) -> DataFrame:
    """Distinct non-null refs of several single-column frames, as ``ref``."""
    return reduce(DataFrame.unionByName, cols).filter(F.col("ref").isNotNull()).distinct()


def _newest_non_null(value: Column, name: str) -> Column:
    """Aggregate: the newest non-null ``value`` by (fetched_at, fetch_id), of the smallest landed row."""
    age = -F.unix_micros(F.col("fetched_at").cast("timestamp"))
    packed = F.when(value.isNotNull(), F.struct(age.alias("age"), (-F.col("fetch_id")).alias("fetch"),
                                                F.col(LANDED_ROW), value.alias("v")))
    return F.min(packed).getField("v").alias(name)


def build_dim_driver(driver_records: DataFrame, race_results: DataFrame,
                     qualifying_rows: DataFrame, driver_standings_rows: DataFrame) -> DataFrame:
    """Driver dimension: roster refs plus refs only seen in facts."""
    refs = _refs(
        driver_records.select(clean_text("driver_ref").alias("ref")),
        race_results.select(clean_text("driver_ref").alias("ref")),
        qualifying_rows.select(clean_text("driver_ref").alias("ref")),
        driver_standings_rows.select(clean_text("driver_ref").alias("ref")),
    )
    values = [c for c in driver_records.columns if c not in RECENCY]
    attrs = (driver_records
             .withColumn(LANDED_ROW, F.struct(*values))
             .withColumn("ref", clean_text("driver_ref"))
             .filter(F.col("ref").isNotNull())
             .groupBy("ref")
             .agg(_newest_non_null(clean_text("given_name"), "given"),
                  _newest_non_null(clean_text("family_name"), "family"),
                  _newest_non_null(clean_text("code"), "code"),
                  _newest_non_null(int_of("permanent_number"), "number"),
                  _newest_non_null(date_of("date_of_birth"), "date_of_birth"),
                  _newest_non_null(clean_text("nationality"), "nationality"),
                  _newest_non_null(clean_text("url"), "url")))
    d = refs.join(attrs, "ref", "left")
    fallback = title_from_ref(F.col("ref"))
    forename = F.coalesce(F.col("given"), F.col("family"), fallback)
    surname = F.coalesce(F.col("family"), F.col("given"), fallback)
    return d.select(
        F.col("ref").alias("driver_ref"),
        forename.alias("forename"),
        surname.alias("surname"),
        full_name(forename, surname).alias("full_name"),
        "code", F.col("number").cast("int").alias("number"), "date_of_birth",
        "nationality", "url",
    )


def build_dim_constructor(team_records: DataFrame, race_results: DataFrame,
                          qualifying_rows: DataFrame, team_standings_rows: DataFrame,
                          driver_standings_rows: DataFrame) -> DataFrame:
    """Constructor dimension: the earliest listing of a team wins."""
    listed_teams = (driver_standings_rows
                    .select(F.explode_outer("constructors").alias("t"))
                    .select(clean_text(F.col("t.constructor_ref")).alias("ref")))
    refs = _refs(
        team_records.select(clean_text("constructor_ref").alias("ref")),
        race_results.select(clean_text("constructor_ref").alias("ref")),
        qualifying_rows.select(clean_text("constructor_ref").alias("ref")),
        team_standings_rows.select(clean_text("constructor_ref").alias("ref")),
        listed_teams,
    )
    first = (team_records
             .withColumn("ref", clean_text("constructor_ref"))
             .filter(F.col("ref").isNotNull())
             .groupBy("ref")
             .agg(F.min(F.struct("fetched_at", "fetch_id",
                                 clean_text("name").alias("name"),
                                 clean_text("nationality").alias("nationality"),
                                 clean_text("url").alias("url"))).alias("first")))
    d = refs.join(first, "ref", "left")
    return d.select(
        F.col("ref").alias("constructor_ref"),
        F.coalesce(F.col("first.name"), title_from_ref(F.col("ref"))).alias("name"),
        F.col("first.nationality").alias("nationality"),
        F.col("first.url").alias("url"),
    )


def build_dim_circuit(race_calendar: DataFrame) -> DataFrame:
    """Circuit dimension from the circuits nested in schedule pages; first listing wins."""
    loc = F.col("circuit.location")
    listed = race_calendar.select(
        clean_text(F.col("circuit.circuit_ref")).alias("ref"),
        F.struct(
            "fetched_at", "fetch_id", "season", "round",
            clean_text(F.col("circuit.circuit_name")).alias("name"),
            clean_text(loc.getField("locality")).alias("location"),
            clean_text(loc.getField("country")).alias("country"),
            F.round(number_of(loc.getField("lat")), 6).alias("latitude"),
            F.round(number_of(loc.getField("long")), 6).alias("longitude"),
            F.round(number_of(loc.getField("alt")), 2).alias("altitude"),
            clean_text(F.col("circuit.url")).alias("url"),
        ).alias("listing"),
    ).filter(F.col("ref").isNotNull())
    first = listed.groupBy("ref").agg(F.min("listing").alias("f"))
    return first.select(
        F.col("ref").alias("circuit_ref"),
        F.coalesce(F.col("f.name"), title_from_ref(F.col("ref"))).alias("name"),
        F.col("f.location").alias("location"),
        F.col("f.country").alias("country"),
        F.col("f.latitude").try_cast("decimal(9,6)").alias("latitude"),
        F.col("f.longitude").try_cast("decimal(9,6)").alias("longitude"),
        F.col("f.altitude").try_cast("decimal(8,2)").alias("altitude"),
        F.col("f.url").alias("url"),
    )


def build_dim_race(race_calendar: DataFrame) -> DataFrame:
    """Race dimension keyed by (season, round); the earliest listing wins."""
    listed = race_calendar.select(
        "season", "round",
        F.struct(
            "fetched_at", "fetch_id",
            clean_text("race_name").alias("name"),
            date_of("race_date").alias("date"),
            clean_text(F.col("circuit.circuit_ref")).alias("circuit_ref"),
            clean_text("url").alias("url"),
        ).alias("listing"),
    )
    first = listed.groupBy("season", "round").agg(F.min("listing").alias("f"))
    default_name = F.format_string("%d Round %d", F.col("season"), F.col("round"))
    return first.select(
        "season", "round",
        race_ref(F.col("season"), F.col("round")).alias("race_ref"),
        F.coalesce(F.col("f.name"), default_name).alias("name"),
        F.col("f.date").alias("date"),
        date_key(F.col("f.date")).alias("date_id"),
        F.col("f.circuit_ref").alias("circuit_ref"),
        F.col("f.url").alias("url"),
    )


def build_dim_date(dim_race: DataFrame) -> DataFrame:
    """Date dimension: one row per distinct race date with its calendar parts."""
    d = F.col("full_date")
    dow = F.weekday(d)
    return (dim_race.select(F.col("date").alias("full_date"))
            .filter(d.isNotNull()).distinct()
            .select(
                date_key(d).alias("date_id"), d,
                F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                F.month(d).alias("month"), F.date_format(d, "MMMM").alias("month_name"),
                F.dayofmonth(d).alias("day"), dow.alias("day_of_week"),
                F.date_format(d, "EEEE").alias("day_name"),
                F.weekofyear(d).alias("week_of_year"), (dow >= 5).alias("is_weekend")))
