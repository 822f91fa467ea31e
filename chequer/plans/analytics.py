"""Entity analytics over the star: overview, drivers, constructors, circuits, races,
qualifying and pit stops.

Each function is ``Warehouse -> DataFrame`` with keyword parameters. Plans follow
the same pattern: filter early (pushed to the scans), aggregate with partial
aggregation, join small label dimensions, then sort with an explicit tiebreak on
keys so every top-k is deterministic. Paged lists carry ``total`` as a scalar
subquery instead of a second query. Text search is a literal substring match
under the ``UNICODE_CI_AI`` collation (case- and accent-insensitive).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chequer.plans.measures import (
    avg_finish,
    dnfs,
    pct,
    pearson,
    podiums,
    points,
    standard_measures,
    wins,
)
from chequer.plans.warehouse import Warehouse

SEARCH_COLLATION = "UNICODE_CI_AI"


def text_match(search: str | None, *cols: str) -> Column:
    """Literal, case- and accent-insensitive substring match on any of ``cols``."""
    if not search:
        return F.lit(True)
    needle = F.lit(search)
    hits = [F.coalesce(F.contains(F.collate(F.col(c), SEARCH_COLLATION), needle), F.lit(False))
            for c in cols]
    return reduce(lambda a, b: a | b, hits)


def _with_total(df: DataFrame) -> DataFrame:
    return df.withColumn("total", df.select(F.count(F.lit(1))).scalar())


def _page(df: DataFrame, order: list[Column], limit: int, offset: int) -> DataFrame:
    out = df.orderBy(*order)
    if offset:
        out = out.offset(offset)
    return out.limit(limit)


def _sort_dir(c: str, order: str) -> Column:
    return F.col(c).desc_nulls_last() if order.lower() == "desc" else F.col(c).asc_nulls_first()


def _names(w: Warehouse) -> DataFrame:
    return w.dim_driver.select("driver_ref", "full_name", "code", "nationality")


def _teams(w: Warehouse) -> DataFrame:
    return w.dim_constructor.select("constructor_ref", F.col("name").alias("constructor_name"),
                                    F.col("nationality").alias("constructor_nationality"))


def _season_final(standings: DataFrame) -> DataFrame:
    """(season, final_round): the largest standings round of each season."""
    return standings.groupBy("season").agg(F.max("round").alias("round"))


def _at_final_round(standings: DataFrame) -> DataFrame:
    return standings.join(_season_final(standings), ["season", "round"], "left_semi")


# ---------------------------------------------------------------- overview
def races_by_season(w: Warehouse) -> DataFrame:
    return w.dim_race.groupBy("season").agg(
        F.count(F.lit(1)).alias("races"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date")).orderBy("season")


def champions(w: Warehouse, limit: int = 10) -> DataFrame:
    """Leaders of the driver and constructor standings after each season's last round."""
    d = (_at_final_round(w.driver_standings).filter(F.col("position") == 1)
         .groupBy("season").agg(F.min(F.struct("driver_ref", "points")).alias("d")))
    c = (_at_final_round(w.constructor_standings).filter(F.col("position") == 1)
         .groupBy("season").agg(F.min(F.struct("constructor_ref", "points")).alias("c")))
    out = (d.join(c, "season")
           .select("season", F.col("d.driver_ref").alias("driver_ref"),
                   F.col("d.points").alias("driver_points"),
                   F.col("c.constructor_ref").alias("constructor_ref"),
                   F.col("c.points").alias("constructor_points"))
           .join(_names(w).select("driver_ref", F.col("full_name").alias("driver")),
                 "driver_ref", "left")
           .join(_teams(w).select("constructor_ref", F.col("constructor_name").alias(
               "constructor")), "constructor_ref", "left"))
    return out.select("season", "driver_ref", "driver", "driver_points", "constructor_ref",
                      "constructor", "constructor_points") \
              .orderBy(F.col("season").desc()).limit(limit)


def top_drivers(w: Warehouse, season: int | None = None, limit: int = 10) -> DataFrame:
    r = w.results if season is None else w.results.filter(F.col("season") == season)
    agg = r.groupBy("driver_ref").agg(
        points().alias("points"), wins().alias("wins"), podiums().alias("podiums"),
        F.count(F.lit(1)).alias("races"), F.avg("position").alias("avg_finish"))
    return (agg.join(_names(w), "driver_ref", "left")
            .select("driver_ref", F.col("full_name").alias("name"), "code", "points", "wins",
                    "podiums", "races", "avg_finish")
            .orderBy(F.col("points").desc(), F.col("wins").desc_nulls_last(), "driver_ref")
            .limit(limit))


def constructor_points_by_season(w: Warehouse, seasons_back: int = 8,
                                 top_n: int = 6) -> DataFrame:
    newest = w.dim_race.select(F.max("season")).scalar()
    r = w.results.filter(F.col("season") >= newest - seasons_back + 1)
    agg = (r.groupBy("season", "constructor_ref")
           .agg(points().alias("points"), wins().alias("wins"))
           .filter(F.col("points") > 0))
    return (agg.join(_teams(w), "constructor_ref", "left")
            .select("season", "constructor_ref", F.col("constructor_name").alias("constructor"),
                    "points", "wins")
            .orderBy("season", F.col("points").desc(), "constructor_ref")
            .limit(40 * top_n))


def points_progression(w: Warehouse, season: int | None = None, top_drivers_n: int = 8,
                       top_constructors_n: int = 6) -> DataFrame:
    """Cumulative points per round of the season's leaders, carried forward."""
    if season is None:
        season = w.dim_race.agg(F.max("season")).first()[0]
    kinds = [("driver", w.driver_standings, "driver_ref", top_drivers_n),
             ("constructor", w.constructor_standings, "constructor_ref", top_constructors_n)]
    season_rows = [st.filter(F.col("season") == season)
                   .select("round", F.col(ref).alias("ref"), "points", F.lit(kind).alias("kind"))
                   for kind, st, ref, _ in kinds]
    all_rounds = season_rows[0].select("round").union(season_rows[1].select("round")).distinct()
    leaders = []
    for (kind, _, _, n), rows in zip(kinds, season_rows):
        last = rows.agg(F.max("round")).scalar()
        top = (rows.filter(F.col("round") == last)
               .groupBy("ref").agg(F.max("points").alias("p"))
               .orderBy(F.col("p").desc(), "ref").limit(n))
        leaders.append(top.select(F.lit(kind).alias("kind"), "ref"))
    entities = leaders[0].unionByName(leaders[1])
    # The axis is (leader, round): at most top_drivers_n + top_constructors_n leaders.
    # Rounds <= 0 stay on the axis while filling, so an earlier standing carries forward.
    axis = all_rounds.join(F.broadcast(entities), how="cross")
    snaps = reduce(DataFrame.unionByName, season_rows).join(entities, ["kind", "ref"],
                                                           "left_semi")
    snap = snaps.groupBy("kind", "ref", "round").agg(F.max("points").alias("p"))
    w_fill = (Window.partitionBy("kind", "ref").orderBy("round")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (axis.join(snap, ["kind", "ref", "round"], "left")
            .withColumn("points", F.coalesce(F.last("p", ignorenulls=True).over(w_fill),
                                             F.lit(0.0)))
            .filter(F.col("round") > 0)
            .select("kind", "ref", "round", "points"))


def recent_races(w: Warehouse, limit: int = 8) -> DataFrame:
    win = w.results.filter(F.col("position") == 1).select("season", "round", "driver_ref",
                                                          "constructor_ref")
    race = w.dim_race.select("season", "round", F.col("name").alias("race"), "date",
                             "circuit_ref")
    circ = w.dim_circuit.select("circuit_ref", F.col("name").alias("circuit"))
    out = (win.join(race, ["season", "round"])
           .join(circ, "circuit_ref", "left")
           .join(_names(w).select("driver_ref", F.col("full_name").alias("winner")),
                 "driver_ref", "left")
           .join(_teams(w).select("constructor_ref", F.col("constructor_name").alias(
               "constructor")), "constructor_ref", "left"))
    return out.select("season", "round", "race", "date", "circuit", "driver_ref", "winner",
                      "constructor") \
              .orderBy(F.col("date").desc_nulls_last(), F.col("season").desc(),
                       F.col("round").desc(), "driver_ref").limit(limit)


# ---------------------------------------------------------------- drivers
_DRIVER_SORT = {"name": "full_name", "wins": "wins", "points": "points", "races": "races",
                "podiums": "podiums"}


def driver_list(w: Warehouse, season: int | None = None, constructor_ref: str | None = None,
                search: str | None = None, sort: str = "points", order: str = "desc",
                limit: int = 50, offset: int = 0) -> DataFrame:
    if sort not in _DRIVER_SORT:
        raise ValueError(f"unknown sort '{sort}'; allowed: {sorted(_DRIVER_SORT)}")
    r = w.results
    if season is not None:
        r = r.filter(F.col("season") == season)
    if constructor_ref is not None:
        r = r.filter(F.col("constructor_ref") == constructor_ref)
    r = r.join(_teams(w).select("constructor_ref", "constructor_name"), "constructor_ref", "left")
    agg = r.groupBy("driver_ref").agg(
        F.count(F.lit(1)).alias("races"), wins().alias("wins"), podiums().alias("podiums"),
        points().alias("points"),
        F.array_join(F.array_sort(F.collect_set("constructor_name")), ", ").alias("teams"))
    matches = (_names(w).join(agg, "driver_ref")
               .filter(text_match(search, "full_name", "code", "driver_ref")))
    out = _with_total(matches)
    order_by = [_sort_dir(_DRIVER_SORT[sort], order), F.col("full_name").asc(),
                F.col("driver_ref").asc()]
    return _page(out, order_by, limit, offset).select(
        "driver_ref", "full_name", "code", "nationality", "races", "wins", "podiums", "points",
        "teams", "total")


def driver_career(w: Warehouse, driver_ref: str) -> DataFrame:
    r = w.results.filter(F.col("driver_ref") == driver_ref)
    agg = r.agg(
        F.count(F.lit(1)).alias("races"), wins().alias("wins"), podiums().alias("podiums"),
        points().alias("points"), dnfs().alias("dnfs"),
        F.count_if(F.col("fastest_lap_rank") == 1).alias("fastest_laps"),
        F.sum("position_gain").alias("total_position_gain"),
        F.max("position_gain").alias("best_gain"),
        F.min("season").alias("first_season"), F.max("season").alias("last_season"))
    poles = (w.qualifying.filter((F.col("driver_ref") == driver_ref) & (F.col("position") == 1))
             .agg(F.count(F.lit(1)).alias("poles")))
    d = _names(w).filter(F.col("driver_ref") == driver_ref)
    return (d.crossJoin(agg).crossJoin(poles).select(
        "driver_ref", "full_name", "races", "wins", "podiums", "points", "dnfs", "fastest_laps",
        "poles", F.col("total_position_gain").cast("bigint").alias("total_position_gain"),
        "best_gain", pct(F.col("wins"), F.col("races"), 2).alias("win_rate"),
        pct(F.col("podiums"), F.col("races"), 2).alias("podium_rate"),
        "first_season", "last_season"))


def driver_seasons(w: Warehouse, driver_ref: str) -> DataFrame:
    r = (w.results.filter(F.col("driver_ref") == driver_ref)
         .join(_teams(w).select("constructor_ref", "constructor_name"), "constructor_ref", "left"))
    agg = r.groupBy("season").agg(
        F.count(F.lit(1)).alias("races"), wins().alias("wins"), podiums().alias("podiums"),
        points().alias("points"), avg_finish().alias("avg_finish"),
        F.array_join(F.array_sort(F.collect_set("constructor_name")), ", ").alias("teams"))
    final = (_at_final_round(w.driver_standings).filter(F.col("driver_ref") == driver_ref)
             .groupBy("season").agg(F.min("position").alias("championship_position")))
    return agg.join(final, "season", "left").select(
        "season", "races", "wins", "podiums", "points", "avg_finish", "teams",
        "championship_position").orderBy("season")


def quali_vs_finish(w: Warehouse, driver_ref: str) -> DataFrame:
    q = w.qualifying.filter(F.col("driver_ref") == driver_ref).select(
        "season", "round", F.col("position").alias("quali_position"))
    r = w.results.filter(F.col("driver_ref") == driver_ref).select(
        "season", "round", "grid", F.col("position").alias("finish"), "position_gain", "points")
    return q.join(r, ["season", "round"]).select(
        "season", "round", "quali_position", "grid", "finish", "position_gain", "points") \
        .orderBy("season", "round")


def wins_by_circuit(w: Warehouse, entity: str, ref: str) -> DataFrame:
    col = {"driver": "driver_ref", "constructor": "constructor_ref"}.get(entity)
    if col is None:
        raise ValueError("entity must be 'driver' or 'constructor'")
    won = w.results.filter((F.col(col) == ref) & (F.col("position") == 1))
    circ = w.dim_circuit.select("circuit_ref", F.col("name").alias("circuit"))
    return (won.join(w.dim_race.select("season", "round", "circuit_ref"), ["season", "round"])
            .join(circ, "circuit_ref")
            .groupBy("circuit_ref", "circuit").agg(F.count(F.lit(1)).alias("wins"))
            .orderBy(F.col("wins").desc(), "circuit", "circuit_ref").limit(10))


def compare_drivers(w: Warehouse, driver_refs: list[str]) -> DataFrame:
    chosen: list[str] = []
    for r in driver_refs:
        if r not in chosen:
            chosen.append(r)
    chosen = chosen[:6]
    s = w.star.filter(F.col("driver_ref").isin(chosen))
    agg = s.groupBy("driver_ref").agg(F.first("driver_name").alias("full_name"),
                                      *standard_measures())
    return agg.select("driver_ref", "full_name", "races", "wins", "podiums", "points",
                      "avg_finish", "avg_grid", "dnfs", "dnf_rate", "avg_position_gain",
                      "avg_pit_stops")


# ---------------------------------------------------------------- constructors
_TEAM_SORT = {"name": "name", "wins": "wins", "points": "points", "races": "races",
              "podiums": "podiums"}


def constructor_list(w: Warehouse, season: int | None = None, search: str | None = None,
                     sort: str = "points", order: str = "desc", limit: int = 50,
                     offset: int = 0) -> DataFrame:
    if sort not in _TEAM_SORT:
        raise ValueError(f"unknown sort '{sort}'; allowed: {sorted(_TEAM_SORT)}")
    r = w.results if season is None else w.results.filter(F.col("season") == season)
    agg = r.groupBy("constructor_ref").agg(
        F.countDistinct("season", "round").alias("races"), F.count(F.lit(1)).alias("entries"),
        wins().alias("wins"), podiums().alias("podiums"), points().alias("points"),
        F.countDistinct("driver_ref").alias("drivers"),
        F.min("season").alias("first_season"), F.max("season").alias("last_season"))
    teams = w.dim_constructor.select("constructor_ref", "name", "nationality")
    matches = teams.join(agg, "constructor_ref").filter(
        text_match(search, "name", "constructor_ref"))
    out = _with_total(matches)
    order_by = [_sort_dir(_TEAM_SORT[sort], order), F.col("name").asc(),
                F.col("constructor_ref").asc()]
    return _page(out, order_by, limit, offset).select(
        "constructor_ref", "name", "nationality", "races", "entries", "wins", "podiums",
        "points", "drivers", "first_season", "last_season", "total")


def constructor_seasons(w: Warehouse, constructor_ref: str) -> DataFrame:
    r = w.results.filter(F.col("constructor_ref") == constructor_ref)
    agg = r.groupBy("season").agg(
        F.countDistinct("round").alias("races"), F.count(F.lit(1)).alias("entries"),
        wins().alias("wins"), podiums().alias("podiums"), points().alias("points"),
        F.countDistinct("driver_ref").alias("drivers"))
    final = (_at_final_round(w.constructor_standings)
             .filter(F.col("constructor_ref") == constructor_ref)
             .groupBy("season").agg(F.min("position").alias("championship_position")))
    return agg.join(final, "season", "left").select(
        "season", "races", "entries", "wins", "podiums", "points", "drivers",
        "championship_position").orderBy("season")


def constructor_contribution(w: Warehouse, constructor_ref: str) -> DataFrame:
    r = w.results.filter(F.col("constructor_ref") == constructor_ref)
    per = r.groupBy("season", "driver_ref").agg(
        F.count(F.lit(1)).alias("races"), F.sum("points").alias("_p"), wins().alias("wins"))
    team = r.groupBy("season").agg(F.sum("points").alias("_team"))
    return (per.join(team, "season").join(_names(w), "driver_ref", "left")
            .select("season", "driver_ref", "full_name", "races",
                    F.round(F.col("_p"), 2).alias("points"), "wins",
                    F.when(F.col("_team") != 0, F.round(F.col("_p") * 100.0 / F.col("_team"), 1))
                     .alias("share_pct"))
            .orderBy("season", "driver_ref"))


# ---------------------------------------------------------------- circuits
def circuit_list(w: Warehouse, search: str | None = None, country: str | None = None,
                 limit: int = 50, offset: int = 0) -> DataFrame:
    races = w.dim_race.groupBy("circuit_ref").agg(
        F.count(F.lit(1)).alias("races"), F.min("season").alias("first_season"),
        F.max("season").alias("last_season"))
    c = w.dim_circuit.select("circuit_ref", "name", "location", "country")
    if country is not None:
        c = c.filter(F.col("country") == country)
    matches = (c.filter(text_match(search, "name", "location", "country"))
               .join(races, "circuit_ref", "left")
               .withColumn("races", F.coalesce(F.col("races"), F.lit(0)).cast("bigint")))
    out = _with_total(matches)
    return _page(out, [F.col("name").asc(), F.col("circuit_ref").asc()], limit, offset).select(
        "circuit_ref", "name", "location", "country", "races", "first_season", "last_season",
        "total")


def _at_circuit(w: Warehouse, df: DataFrame, circuit_ref: str) -> DataFrame:
    races = w.dim_race.filter(F.col("circuit_ref") == circuit_ref).select("season", "round")
    return df.join(races, ["season", "round"], "left_semi")


def circuit_leaders(w: Warehouse, circuit_ref: str, top: int = 10) -> DataFrame:
    r = _at_circuit(w, w.results, circuit_ref)
    parts = []
    for kind, ref, labels, label_col in (
            ("driver", "driver_ref", _names(w), "full_name"),
            ("constructor", "constructor_ref", _teams(w), "constructor_name")):
        agg = r.groupBy(ref).agg(
            F.count(F.lit(1)).alias("starts"),
            F.count_if(F.col("position") == 1).alias("wins"),
            F.count_if(F.col("position") <= 3).alias("podiums"),
            points().alias("points"))
        ranked = (agg.join(labels.select(ref, label_col), ref, "left")
                  .orderBy(F.col("wins").desc(), F.col("points").desc(), F.col(ref).asc())
                  .limit(top))
        parts.append(ranked.select(F.lit(kind).alias("kind"), F.col(ref).alias("ref"),
                                   F.col(label_col).alias("label"), "starts", "wins", "podiums",
                                   "points"))
    return parts[0].unionByName(parts[1])


def circuit_winners(w: Warehouse, circuit_ref: str) -> DataFrame:
    """Winners at a circuit, newest first."""
    won = _at_circuit(w, w.results.filter(F.col("position") == 1), circuit_ref)
    return (won.join(_names(w).select("driver_ref", "full_name"), "driver_ref", "left")
            .join(_teams(w).select("constructor_ref", "constructor_name"), "constructor_ref",
                  "left")
            .select("season", "round", "driver_ref", F.col("full_name").alias("driver"),
                    F.col("constructor_name").alias("constructor"))
            .orderBy(F.col("season").desc(), F.col("round").desc(), "driver_ref"))


def circuit_lap_pit_stats(w: Warehouse, circuit_ref: str) -> DataFrame:
    laps = _at_circuit(w, w.laps, circuit_ref).filter(F.col("lap_milliseconds").isNotNull())
    pits = _at_circuit(w, w.pit_stops, circuit_ref).filter(F.col("duration").isNotNull())
    lap_stats = laps.agg(
        F.min(F.struct("lap_milliseconds", "season", "round", "driver_ref")).alias("rec"),
        F.count(F.lit(1)).alias("laps"),
        F.round(F.avg("lap_milliseconds"), 0).alias("avg_lap_ms"))
    d = F.col("duration").cast("double")
    pit_stats = pits.agg(F.count(F.lit(1)).alias("pit_stops"),
                         F.round(F.avg(d), 3).alias("avg_pit_s"),
                         F.round(F.min(d), 3).alias("fastest_pit_s"))
    return lap_stats.crossJoin(pit_stats).select(
        F.col("rec.lap_milliseconds").alias("record_ms"),
        F.col("rec.driver_ref").alias("record_driver_ref"),
        F.col("rec.season").alias("record_season"), F.col("rec.round").alias("record_round"),
        "laps", "avg_lap_ms", "pit_stops", "avg_pit_s", "fastest_pit_s")


# ---------------------------------------------------------------- races
def _winner_names(w: Warehouse) -> DataFrame:
    return (w.results.filter(F.col("position") == 1)
            .join(_names(w).select("driver_ref", "full_name"), "driver_ref", "left")
            .groupBy("season", "round")
            .agg(F.array_join(F.array_sort(F.collect_list("full_name")), ", ").alias("winner")))


def race_list(w: Warehouse, season: int | None = None, circuit_ref: str | None = None,
              search: str | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    races = w.dim_race.select("season", "round", "name", "date", "circuit_ref")
    if season is not None:
        races = races.filter(F.col("season") == season)
    if circuit_ref is not None:
        races = races.filter(F.col("circuit_ref") == circuit_ref)
    races = races.join(w.dim_circuit.select("circuit_ref", F.col("name").alias("circuit")),
                       "circuit_ref", "left")
    matches = races.filter(text_match(search, "name", "circuit"))
    entries = w.results.groupBy("season", "round").agg(F.count(F.lit(1)).alias("entries"))
    out = (_with_total(matches).join(entries, ["season", "round"], "left")
           .join(_winner_names(w), ["season", "round"], "left")
           .withColumn("entries", F.coalesce(F.col("entries"), F.lit(0)).cast("bigint")))
    return _page(out, [F.col("season").desc(), F.col("round").desc()], limit, offset).select(
        "season", "round", "name", "date", "circuit", "entries", "winner", "total")


def _race(df: DataFrame, race: tuple[int, int]) -> DataFrame:
    return df.filter((F.col("season") == race[0]) & (F.col("round") == race[1]))


def race_classification(w: Warehouse, race: tuple[int, int]) -> DataFrame:
    r = (_race(w.results, race)
         .join(_names(w).select("driver_ref", F.col("full_name").alias("driver")), "driver_ref",
               "left")
         .join(_teams(w).select("constructor_ref", F.col("constructor_name").alias(
             "constructor")), "constructor_ref", "left"))
    order = Window.partitionBy("season", "round").orderBy(
        F.col("position").asc_nulls_last(), "grid", "driver_ref")
    return r.select(
        "driver_ref", "driver", "constructor", "grid", "position", "position_text", "points",
        "laps", "status", "time_milliseconds", "fastest_lap_rank", "fastest_lap_seconds",
        "position_gain", "pit_stop_count",
        F.row_number().over(order).cast("int").alias("sort_order"))


def race_summary(w: Warehouse, race: tuple[int, int]) -> DataFrame:
    """One row: entries, retirements, stops, gainers, losers, biggest gain, fastest lap.

    Counts are sums of 0/1 flags, so a race without rows gives entries 0 and NULLs.
    """
    r = _race(w.results, race)

    def flags(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0))

    return r.agg(
        F.count(F.lit(1)).alias("entries"),
        flags(F.col("position").isNull()).alias("dnfs"),
        F.round(F.avg("pit_stop_count"), 2).alias("avg_pit_stops"),
        flags(F.col("position_gain") > 0).alias("gainers"),
        flags(F.col("position").isNotNull() & (F.col("position") > F.col("grid")))
         .alias("losers"),
        F.max("position_gain").alias("biggest_gain"),
        F.min("fastest_lap_seconds").alias("fastest_lap_seconds"))


def position_changes(w: Warehouse, season: int | None = None, limit: int = 10) -> DataFrame:
    r = w.results.filter(F.col("position_gain").isNotNull())
    if season is not None:
        r = r.filter(F.col("season") == season)
    r = r.join(_names(w).select("driver_ref", F.col("full_name").alias("driver")), "driver_ref",
               "left")
    cols = ["season", "round", "driver_ref", "driver", "grid", "position", "position_gain"]
    tie = [F.col("season").desc(), F.col("round").desc(), F.col("driver_ref").asc()]
    gains = (r.filter(F.col("position_gain") > 0)
             .orderBy(F.col("position_gain").desc(), *tie).limit(limit)
             .select(F.lit("gain").alias("direction"), *cols))
    losses = (r.filter(F.col("position_gain") < 0)
              .orderBy(F.col("position_gain").asc(), *tie).limit(limit)
              .select(F.lit("loss").alias("direction"), *cols))
    return gains.unionByName(losses)


def race_qualifying_sheet(w: Warehouse, race: tuple[int, int]) -> DataFrame:
    q = _race(w.qualifying, race)
    r = _race(w.results, race).select("driver_ref", "grid", F.col("position").alias("finish"),
                                      "points")
    return (q.join(r, "driver_ref", "left")
            .join(_names(w).select("driver_ref", F.col("full_name").alias("driver")),
                  "driver_ref", "left")
            .join(_teams(w).select("constructor_ref", F.col("constructor_name").alias(
                "constructor")), "constructor_ref", "left")
            .select("driver_ref", "driver", "constructor", "position", "q1", "q2", "q3",
                    "q1_seconds", "q2_seconds", "q3_seconds", "grid", "finish", "points")
            .orderBy("position", "driver_ref"))


def race_pit_stop_sheet(w: Warehouse, race: tuple[int, int]) -> DataFrame:
    p = _race(w.of_race(race, pit_stops_min_season=race[0]).pit_stops, race)
    order = Window.partitionBy("season", "round").orderBy(
        F.col("duration").asc_nulls_first(), "driver_ref", "stop_number")
    return (p.join(_names(w).select("driver_ref", F.col("full_name").alias("driver")),
                   "driver_ref", "left")
            .select("driver_ref", "driver", "stop_number", "lap", "duration", "duration_ms",
                    F.row_number().over(order).cast("int").alias("sort_order")))


def driver_recent_results(w: Warehouse, driver_ref: str, limit: int = 15) -> DataFrame:
    r = w.results.filter(F.col("driver_ref") == driver_ref)
    race = w.dim_race.select("season", "round", F.col("name").alias("race"), "date")
    return (r.join(race, ["season", "round"])
            .join(_teams(w).select("constructor_ref", F.col("constructor_name").alias(
                "constructor")), "constructor_ref", "left")
            .orderBy(F.col("season").desc(), F.col("round").desc()).limit(limit)
            .select("season", "round", "race", "date", "constructor", "grid", "position",
                    "position_text", "points", "status"))


def seasons_overview(w: Warehouse) -> DataFrame:
    races = w.dim_race.groupBy("season").agg(
        F.count(F.lit(1)).alias("races"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    results = w.results.groupBy("season").agg(F.count(F.lit(1)).alias("results"))
    return (races.join(results, "season", "left")
            .select("season", "races",
                    F.coalesce(F.col("results"), F.lit(0)).cast("bigint").alias("results"),
                    "first_date", "last_date").orderBy("season"))


def _decade(c: str = "season") -> Column:
    return (F.floor(F.col(c) / 10) * 10).cast("int")


def decade_trends(w: Warehouse) -> DataFrame:
    races = w.dim_race.groupBy(_decade().alias("decade")).agg(F.count(F.lit(1)).alias("races"))
    res = w.results.groupBy(_decade().alias("decade")).agg(
        F.count(F.lit(1)).alias("entries"), F.round(F.avg("position_gain"), 2).alias("avg_gain"),
        pct(dnfs(), F.count(F.lit(1)), 1).alias("dnf_pct"))
    return (races.join(res, "decade", "full")
            .select("decade", F.coalesce(F.col("races"), F.lit(0)).cast("bigint").alias("races"),
                    F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
                    "avg_gain", "dnf_pct").orderBy("decade"))


# ---------------------------------------------------------------- qualifying
def quali_join(w: Warehouse, season: int | None = None) -> DataFrame:
    """Qualifying rows beside the same driver's result of the race (inner)."""
    q = w.qualifying.select("season", "round", "driver_ref", F.col("position").alias("quali_pos"))
    r = w.results.select("season", "round", "driver_ref", F.col("position").alias("finish"),
                         "grid", "points", "position_gain")
    j = q.join(r, ["season", "round", "driver_ref"])
    return j if season is None else j.filter(F.col("season") == season)


def quali_correlation(w: Warehouse, season: int | None = None) -> DataFrame:
    j = quali_join(w, season).withColumn(
        "_c", F.col("finish").isNotNull())
    c = j.filter("_c")
    stats = c.agg(pearson("quali_pos", "finish").alias("r_quali_finish"),
                  pearson("grid", "finish").alias("r_grid_finish"),
                  F.count(F.lit(1)).alias("classified"))
    return j.agg(F.count(F.lit(1)).alias("sample")).crossJoin(stats).select(
        "sample", "classified", "r_quali_finish", "r_grid_finish")


QUALI_BUCKETS = (("1-3", 1, 3), ("4-6", 4, 6), ("7-10", 7, 10), ("11-15", 11, 15),
                 ("16-20", 16, 20), ("21+", 21, 60))


def _bucket(c: str) -> Column:
    out = None
    for label, lo, hi in QUALI_BUCKETS:
        cond = F.col(c).between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def quali_buckets(w: Warehouse, season: int | None = None) -> DataFrame:
    j = quali_join(w, season).withColumn("bucket", _bucket("quali_pos")).filter(
        F.col("bucket").isNotNull())
    cl = F.col("finish").isNotNull()
    n_cl = F.count_if(cl)
    has = n_cl > 0
    agg = j.groupBy("bucket").agg(
        n_cl.alias("races"),
        F.round(F.avg(F.when(cl, F.col("finish"))), 2).alias("avg_finish"),
        F.when(has, F.round(F.count_if(F.col("finish") == 1) / n_cl, 4)).alias("win_rate"),
        F.when(has, F.round(F.count_if(F.col("finish") <= 3) / n_cl, 4)).alias("podium_rate"),
        F.when(has, F.round(F.sum(F.when(cl, F.col("points"))) / n_cl, 2))
         .alias("points_per_race"),
        F.when(has, F.round(F.coalesce(F.avg(F.when(cl, F.col("position_gain"))), F.lit(0.0)),
                            2)).alias("avg_gain"),
        F.count(F.lit(1)).alias("entries"),
        F.round(F.count_if(~cl) / F.count(F.lit(1)), 4).alias("dnf_rate"))
    order = F.when(F.col("bucket") == "21+", 21).otherwise(
        F.split(F.col("bucket"), "-").getItem(0).cast("int"))
    return agg.orderBy(order).select("bucket", "races", "avg_finish", "win_rate", "podium_rate",
                                     "points_per_race", "avg_gain", "entries", "dnf_rate")


def top_qualifiers(w: Warehouse, season: int | None = None, min_races: int = 5,
                   limit: int = 15) -> DataFrame:
    q = w.qualifying if season is None else w.qualifying.filter(F.col("season") == season)
    agg = (q.groupBy("driver_ref").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("position").alias("_avg"),
        F.count_if(F.col("position") == 1).alias("poles"), F.min("position").alias("best_quali"))
        .filter(F.col("sessions") >= min_races))
    return (agg.join(_names(w), "driver_ref", "left")
            .select("driver_ref", F.col("full_name").alias("name"), "code", "sessions",
                    F.round("_avg", 2).alias("avg_quali_pos"), "poles", "best_quali")
            .orderBy("avg_quali_pos", "driver_ref").limit(limit))


# ---------------------------------------------------------------- pit stops
def timed_stops(w: Warehouse, season: int | None = None, constructor_ref: str | None = None,
                circuit_ref: str | None = None) -> DataFrame:
    """Pit stops with a duration, optionally for one season, team or circuit."""
    p = w.pit_stops.filter(F.col("duration").isNotNull())
    if season is not None:
        p = p.filter(F.col("season") == season)
    if constructor_ref is not None:
        p = p.filter(F.col("constructor_ref") == constructor_ref)
    if circuit_ref is not None:
        p = _at_circuit(w, p, circuit_ref)
    return p.withColumn("_d", F.col("duration").cast("double"))


def pit_summary(w: Warehouse, **flt) -> DataFrame:
    p = timed_stops(w, **flt)
    return p.agg(F.count(F.lit(1)).alias("stops"),
                 F.countDistinct("season", "round").alias("races"),
                 F.round(F.avg("_d"), 3).alias("avg_duration"),
                 F.round(F.min("_d"), 3).alias("fastest"),
                 F.round(F.avg("lap"), 1).alias("avg_lap"))


def pit_fastest(w: Warehouse, limit: int = 20, **flt) -> DataFrame:
    p = timed_stops(w, **flt)
    top = p.orderBy(F.col("duration").asc(), F.col("season").desc(), F.col("round").desc(),
                    "driver_ref", "stop_number").limit(limit)
    return (top.join(w.dim_race.select("season", "round", F.col("name").alias("race")),
                     ["season", "round"], "left")
            .join(_names(w).select("driver_ref", F.col("full_name").alias("driver")),
                  "driver_ref", "left")
            .join(_teams(w).select("constructor_ref", F.col("constructor_name").alias(
                "constructor")), "constructor_ref", "left")
            .select("season", "round", "race", "driver_ref", "driver", "constructor",
                    "stop_number", "lap", "duration")
            .orderBy(F.col("duration").asc(), F.col("season").desc(), F.col("round").desc(),
                     "driver_ref", "stop_number"))


def pit_by_race(w: Warehouse, limit: int = 60, **flt) -> DataFrame:
    p = timed_stops(w, **flt)
    per = p.groupBy("season", "round").agg(
        F.count(F.lit(1)).alias("stops"), F.round(F.avg("_d"), 3).alias("avg_duration"),
        F.min("_d").alias("fastest"))
    return (per.orderBy(F.col("season").desc(), F.col("round").desc()).limit(limit)
            .join(w.dim_race.select("season", "round", F.col("name").alias("race")),
                  ["season", "round"], "left")
            .select("season", "round", "race", "stops", "avg_duration", "fastest")
            .orderBy(F.col("season").desc(), F.col("round").desc()))


def pit_by_constructor(w: Warehouse, min_stops: int = 20, **flt) -> DataFrame:
    p = timed_stops(w, **flt)
    per = (p.groupBy("constructor_ref").agg(
        F.count(F.lit(1)).alias("stops"), F.avg("_d").alias("_avg"),
        F.countDistinct("season", "round").alias("races"))
        .filter(F.col("stops") >= min_stops))
    return (per.join(_teams(w).select("constructor_ref", F.col("constructor_name").alias("name")),
                     "constructor_ref", "left")
            .orderBy("_avg", "constructor_ref")
            .select("constructor_ref", "name", "stops", F.round("_avg", 3).alias("avg_duration"),
                    "races"))


def _stop_pairs(w: Warehouse, stops: DataFrame) -> DataFrame:
    per = stops.groupBy("season", "round", "driver_ref").agg(
        F.round(F.avg("_d"), 3).alias("x"))
    res = w.results.filter(F.col("position").isNotNull()).select(
        "season", "round", "driver_ref", F.col("position").cast("double").alias("y"))
    return per.join(res, ["season", "round", "driver_ref"])


def pit_duration_correlation(w: Warehouse, **flt) -> DataFrame:
    pairs = _stop_pairs(w, timed_stops(w, **flt))
    return pairs.agg(F.count(F.lit(1)).alias("sample"), pearson("x", "y").alias("r"))


def pit_histogram(w: Warehouse, **flt) -> DataFrame:
    p = timed_stops(w, **flt).filter(F.col("_d") < 90)
    return (p.groupBy((F.floor(F.col("_d") * 2) / 2).cast("double").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("stops")).orderBy("bucket"))


# ---------------------------------------------------------------- laps
def lap_time_profile(w: Warehouse, min_season: int | None = None) -> DataFrame:
    wl = w if min_season is None else w.with_floors(laps_min_season=min_season)
    laps = wl.laps.filter(F.col("lap_milliseconds").isNotNull())
    return laps.groupBy("season", "round", "driver_ref").agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("lap_milliseconds").alias("best_ms"),
        F.round(F.avg("lap_milliseconds"), 2).alias("avg_ms"),
        F.min(F.struct("lap_milliseconds", "lap")).getField("lap").alias("best_lap"))
