"""Reference SQL (DuckDB dialect) for analytics over the star, used to test the plans.

Each statement rebuilds the facts and dimensions from the landed tables (views
under their own names) with the reference SQL of the fact and dimension
builders, then states the analytic directly.
"""

from __future__ import annotations

from chequer.operators.dimensions_sql import (
    BUILD_DIM_CIRCUIT_SQL,
    BUILD_DIM_CONSTRUCTOR_SQL,
    BUILD_DIM_DRIVER_SQL,
    BUILD_DIM_RACE_SQL,
)
from chequer.operators.facts_sql import (
    LAP_FACT_CTE,
    _int,
    _t,
    _lap_ms as _lap_ms_sql,
    LOAD_CONSTRUCTOR_STANDINGS_SQL,
    LOAD_DRIVER_STANDINGS_SQL,
    LOAD_LAPS_SQL,
    PIT_FACT_CTE,
    QUALIFYING_FACT_CTE,
    RESULTS_FACT_CTE,
)

STAR_CTE = f"""{RESULTS_FACT_CTE}, {PIT_FACT_CTE}, {QUALIFYING_FACT_CTE},
res AS (SELECT *, CASE WHEN grid > 0 AND position > 0 THEN grid - position END
          AS position_gain FROM results_fact),
pitc AS (SELECT season, "round", driver_ref, count(*) AS n FROM p_fact GROUP BY ALL),
R AS (SELECT res.*, CAST(coalesce(pitc.n, 0) AS INTEGER) AS pit_stop_count
      FROM res LEFT JOIN pitc USING (season, "round", driver_ref)),
Q AS (SELECT season, "round", driver_ref, constructor_ref, pos AS position FROM q_newest),
dim_race AS ({BUILD_DIM_RACE_SQL}),
dim_driver AS ({BUILD_DIM_DRIVER_SQL}),
dim_constructor AS ({BUILD_DIM_CONSTRUCTOR_SQL}),
dim_circuit AS ({BUILD_DIM_CIRCUIT_SQL}),
star AS (
  SELECT R.*, d.full_name AS driver_name, d.code AS driver_code,
         c.name AS constructor_name, ci.circuit_ref, ci.name AS circuit_name
  FROM R JOIN dim_race dr USING (season, "round")
         JOIN dim_driver d USING (driver_ref)
         JOIN dim_constructor c USING (constructor_ref)
         JOIN dim_circuit ci ON ci.circuit_ref = dr.circuit_ref
)"""

_WINS = "sum(CASE WHEN position = 1 THEN 1 WHEN position IS NULL THEN NULL ELSE 0 END)"
_PODIUMS = "sum(CASE WHEN position <= 3 THEN 1 WHEN position IS NULL THEN NULL ELSE 0 END)"

# Races per season with first and last date.
RACES_BY_SEASON_SQL = f"""
WITH {STAR_CTE}
SELECT season, count(*) AS races, min(date) AS first_date, max(date) AS last_date
FROM dim_race GROUP BY season
"""

# Seasons with races, loaded result rows and date span.
SEASONS_OVERVIEW_SQL = f"""
WITH {STAR_CTE},
rc AS (SELECT season, count(*) AS results FROM R GROUP BY season)
SELECT d.season, count(*) AS races, coalesce(any_value(rc.results), 0) AS results,
       min(d.date) AS first_date, max(d.date) AS last_date
FROM dim_race d LEFT JOIN rc USING (season) GROUP BY d.season
"""

# Per decade: races, entries, mean gain and retirement share.
DECADE_TRENDS_SQL = f"""
WITH {STAR_CTE},
a AS (SELECT CAST(floor(season / 10) * 10 AS INTEGER) AS decade, count(*) AS races
      FROM dim_race GROUP BY 1),
b AS (SELECT CAST(floor(season / 10) * 10 AS INTEGER) AS decade, count(*) AS entries,
             round(avg(position_gain), 2) AS avg_gain,
             round(100.0 * count(*) FILTER (WHERE position IS NULL) / count(*), 1) AS dnf_pct
      FROM R GROUP BY 1)
SELECT coalesce(a.decade, b.decade) AS decade, coalesce(a.races, 0) AS races,
       coalesce(b.entries, 0) AS entries, b.avg_gain, b.dnf_pct
FROM a FULL JOIN b ON a.decade = b.decade
"""

# Ten drivers with most points over all seasons.
TOP_DRIVERS_SQL = f"""
WITH {STAR_CTE},
t AS (SELECT driver_ref, round(sum(points), 2) AS points, {_WINS} AS wins,
             {_PODIUMS} AS podiums, count(*) AS races, avg(position) AS avg_finish
      FROM R GROUP BY driver_ref)
SELECT t.driver_ref, d.full_name AS name, d.code, t.points, t.wins, t.podiums, t.races,
       t.avg_finish
FROM t LEFT JOIN dim_driver d USING (driver_ref)
ORDER BY points DESC, wins DESC NULLS LAST, driver_ref LIMIT 10
"""

# The results cube rolled up to driver, constructor and season, top 500 by points.
OLAP_ROLLUP_SQL = f"""
WITH {STAR_CTE}
SELECT driver_ref, driver_name, driver_code, constructor_ref, constructor_name, season,
       count(*) AS races, {_WINS} AS wins, {_PODIUMS} AS podiums,
       round(sum(points), 2) AS points, round(avg(position), 2) AS avg_finish,
       round(avg(nullif(grid, 0)), 2) AS avg_grid,
       count(*) FILTER (WHERE position IS NULL) AS dnfs,
       round(count(*) FILTER (WHERE position IS NULL) / count(*), 3) AS dnf_rate,
       round(avg(position_gain), 2) AS avg_position_gain,
       round(avg(pit_stop_count), 2) AS avg_pit_stops
FROM star
GROUP BY driver_ref, driver_name, driver_code, constructor_ref, constructor_name, season
ORDER BY points DESC, driver_ref, constructor_ref, season LIMIT 500
"""

# Score and label of every result row.
PERFORMANCE_SCORES_SQL = f"""
WITH {STAR_CTE},
s AS (
  SELECT season, "round", driver_ref,
         CASE WHEN position IS NOT NULL THEN round(
           0.60 * (1 - (position - 1) / (greatest(count(position) OVER w, 2) - 1))
           + 0.40 * CASE WHEN max(points) OVER w = 0 THEN 0.0
                         ELSE points / max(points) OVER w END, 4) END AS score
  FROM R WINDOW w AS (PARTITION BY season, "round"))
SELECT *, CASE WHEN score >= 0.75 THEN 'EXCELLENT' WHEN score >= 0.50 THEN 'STRONG'
               WHEN score >= 0.25 THEN 'AVERAGE' ELSE 'POOR' END AS label
FROM s
"""

_J = """J AS (SELECT qq.position AS quali_pos, rr.position AS finish, rr.grid, rr.points,
             rr.position_gain
      FROM Q qq JOIN R rr USING (season, "round", driver_ref))"""


def _r(x: str, y: str) -> str:
    return (f"CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 3 "
            f"AND stddev_pop({x}) > 0 AND stddev_pop({y}) > 0 "
            f"THEN round(corr({x}, {y}), 4) END")


# Sample sizes and correlations of qualifying and grid with the finish.
QUALI_CORRELATION_SQL = f"""
WITH {STAR_CTE}, {_J}
SELECT (SELECT count(*) FROM J) AS sample, count(*) AS classified,
       {_r('quali_pos', 'finish')} AS r_quali_finish, {_r('grid', 'finish')} AS r_grid_finish
FROM J WHERE finish IS NOT NULL
"""

# Outcome statistics per qualifying-position bucket.
QUALI_BUCKETS_SQL = f"""
WITH {STAR_CTE}, {_J},
b AS (SELECT *, CASE WHEN quali_pos BETWEEN 1 AND 3 THEN '1-3'
                     WHEN quali_pos BETWEEN 4 AND 6 THEN '4-6'
                     WHEN quali_pos BETWEEN 7 AND 10 THEN '7-10'
                     WHEN quali_pos BETWEEN 11 AND 15 THEN '11-15'
                     WHEN quali_pos BETWEEN 16 AND 20 THEN '16-20'
                     WHEN quali_pos BETWEEN 21 AND 60 THEN '21+' END AS bucket FROM J)
SELECT bucket,
       count(*) FILTER (WHERE finish IS NOT NULL) AS races,
       round(avg(finish), 2) AS avg_finish,
       round(count(*) FILTER (WHERE finish = 1)
             / nullif(count(*) FILTER (WHERE finish IS NOT NULL), 0), 4) AS win_rate,
       round(count(*) FILTER (WHERE finish <= 3)
             / nullif(count(*) FILTER (WHERE finish IS NOT NULL), 0), 4) AS podium_rate,
       round(sum(points) FILTER (WHERE finish IS NOT NULL)
             / nullif(count(*) FILTER (WHERE finish IS NOT NULL), 0), 2) AS points_per_race,
       CASE WHEN count(*) FILTER (WHERE finish IS NOT NULL) > 0 THEN
         round(coalesce(avg(position_gain) FILTER (WHERE finish IS NOT NULL), 0), 2)
       END AS avg_gain,
       count(*) AS entries,
       round(count(*) FILTER (WHERE finish IS NULL) / count(*), 4) AS dnf_rate
FROM b WHERE bucket IS NOT NULL GROUP BY bucket
"""

_STOPS = "S AS (SELECT *, CAST(duration AS DOUBLE) AS d FROM p_fact WHERE duration IS NOT NULL)"

# Headline pit-stop figures.
PIT_SUMMARY_SQL = f"""
WITH {STAR_CTE}, {_STOPS}
SELECT count(*) AS stops, count(DISTINCT (season, "round")) AS races,
       round(avg(d), 3) AS avg_duration, round(min(d), 3) AS fastest,
       round(avg(lap), 1) AS avg_lap
FROM S
"""

# Pit-stop durations below ninety seconds in half-second bins.
PIT_HISTOGRAM_SQL = f"""
WITH {STAR_CTE}, {_STOPS}
SELECT floor(d * 2) / 2 AS bucket, count(*) AS stops FROM S WHERE d < 90 GROUP BY 1
"""

# Lap statistics per race and driver.
LAP_TIME_PROFILE_SQL = f"""
WITH laps AS ({LOAD_LAPS_SQL})
SELECT season, "round", driver_ref, count(*) AS laps, min(lap_milliseconds) AS best_ms,
       round(avg(lap_milliseconds), 2) AS avg_ms,
       min(lap) FILTER (WHERE lap_milliseconds = best) AS best_lap
FROM (SELECT *, min(lap_milliseconds) OVER (PARTITION BY season, "round", driver_ref) AS best
      FROM laps WHERE lap_milliseconds IS NOT NULL)
GROUP BY season, "round", driver_ref
"""

# Result rows whose stored gain disagrees with grid - position.
GAIN_CONSISTENCY_SQL = f"""
WITH {STAR_CTE}
SELECT season, "round", driver_ref, grid, position, position_gain FROM R
WHERE (position_gain IS NOT NULL AND position_gain IS DISTINCT FROM grid - position)
   OR (grid > 0 AND position > 0 AND position_gain IS NULL)
"""

# Mean gain of classified drivers starting outside the top ten.
INSIGHT_MIDFIELD_GAIN_SQL = f"""
WITH {STAR_CTE}
SELECT count(*) AS n, round(avg(position_gain), 2) AS avg_gain FROM R
WHERE grid > 10 AND position IS NOT NULL AND position_gain IS NOT NULL
"""

# Paged circuit list (first page of 50) with race counts.
CIRCUIT_LIST_SQL = f"""
WITH {STAR_CTE},
rc AS (SELECT circuit_ref, count(*) AS races, min(season) AS first_season,
              max(season) AS last_season FROM dim_race GROUP BY circuit_ref)
SELECT c.circuit_ref, c.name, c.location, c.country, coalesce(rc.races, 0) AS races,
       rc.first_season, rc.last_season, count(*) OVER () AS total
FROM dim_circuit c LEFT JOIN rc USING (circuit_ref)
ORDER BY c.name, c.circuit_ref LIMIT 50
"""

# Leaders of the final standings of each season, newest ten seasons.
CHAMPIONS_SQL = """
WITH ds AS ({drivers}), cs AS ({teams}),
dfin AS (SELECT season, max("round") AS r FROM ds GROUP BY season),
cfin AS (SELECT season, max("round") AS r FROM cs GROUP BY season),
dch AS (SELECT ds.season, min((ds.driver_ref, ds.points)) AS d FROM ds JOIN dfin
          ON ds.season = dfin.season AND ds."round" = dfin.r
        WHERE ds.position = 1 GROUP BY ds.season),
cch AS (SELECT cs.season, min((cs.constructor_ref, cs.points)) AS c FROM cs JOIN cfin
          ON cs.season = cfin.season AND cs."round" = cfin.r
        WHERE cs.position = 1 GROUP BY cs.season),
dd AS ({dim_driver}), dc AS ({dim_constructor})
SELECT dch.season, dch.d[1] AS driver_ref, dd.full_name AS driver, dch.d[2] AS driver_points,
       cch.c[1] AS constructor_ref, dc.name AS constructor, cch.c[2] AS constructor_points
FROM dch JOIN cch USING (season)
LEFT JOIN dd ON dd.driver_ref = dch.d[1]
LEFT JOIN dc ON dc.constructor_ref = cch.c[1]
ORDER BY season DESC LIMIT 10
"""
CHAMPIONS_SQL = CHAMPIONS_SQL.format(
    drivers=LOAD_DRIVER_STANDINGS_SQL, teams=LOAD_CONSTRUCTOR_STANDINGS_SQL,
    dim_driver=BUILD_DIM_DRIVER_SQL, dim_constructor=BUILD_DIM_CONSTRUCTOR_SQL)

# First page of the driver list, sorted by points.
DRIVER_LIST_SQL = f"""
WITH {STAR_CTE},
t AS (SELECT R.driver_ref, count(*) AS races, {_WINS} AS wins, {_PODIUMS} AS podiums,
             round(sum(points), 2) AS points,
             string_agg(DISTINCT c.name, ', ' ORDER BY c.name) AS teams
      FROM R LEFT JOIN dim_constructor c USING (constructor_ref) GROUP BY R.driver_ref)
SELECT d.driver_ref, d.full_name, d.code, d.nationality, t.races, t.wins, t.podiums,
       t.points, t.teams, count(*) OVER () AS total
FROM dim_driver d JOIN t USING (driver_ref)
ORDER BY t.points DESC NULLS LAST, d.full_name, d.driver_ref LIMIT 50
"""

# First page of the constructor list, sorted by points.
CONSTRUCTOR_LIST_SQL = f"""
WITH {STAR_CTE},
t AS (SELECT constructor_ref, count(DISTINCT (season, "round")) AS races, count(*) AS entries,
             {_WINS} AS wins, {_PODIUMS} AS podiums, round(sum(points), 2) AS points,
             count(DISTINCT driver_ref) AS drivers, min(season) AS first_season,
             max(season) AS last_season
      FROM R GROUP BY constructor_ref)
SELECT c.constructor_ref, c.name, c.nationality, t.races, t.entries, t.wins, t.podiums,
       t.points, t.drivers, t.first_season, t.last_season, count(*) OVER () AS total
FROM dim_constructor c JOIN t USING (constructor_ref)
ORDER BY t.points DESC NULLS LAST, c.name, c.constructor_ref LIMIT 50
"""

_WINNER_NAMES = """wn AS (SELECT season, "round", string_agg(d.full_name, ', ' ORDER BY d.full_name)
                       AS winner
             FROM R LEFT JOIN dim_driver d USING (driver_ref) WHERE position = 1
             GROUP BY season, "round")"""

# First page of the race list, newest first.
RACE_LIST_SQL = f"""
WITH {STAR_CTE}, {_WINNER_NAMES},
e AS (SELECT season, "round", count(*) AS entries FROM R GROUP BY ALL)
SELECT dr.season, dr."round", dr.name, dr.date, c.name AS circuit,
       coalesce(e.entries, 0) AS entries, wn.winner, count(*) OVER () AS total
FROM dim_race dr LEFT JOIN dim_circuit c USING (circuit_ref)
LEFT JOIN e USING (season, "round") LEFT JOIN wn USING (season, "round")
ORDER BY dr.season DESC, dr."round" DESC LIMIT 50
"""

# The eight most recent winning rows with race, circuit, driver and team names.
RECENT_RACES_SQL = f"""
WITH {STAR_CTE}
SELECT f.season, f."round", dr.name AS race, dr.date, c.name AS circuit, f.driver_ref,
       d.full_name AS winner, k.name AS constructor
FROM R f JOIN dim_race dr USING (season, "round")
LEFT JOIN dim_circuit c ON c.circuit_ref = dr.circuit_ref
LEFT JOIN dim_driver d ON d.driver_ref = f.driver_ref
LEFT JOIN dim_constructor k ON k.constructor_ref = f.constructor_ref
WHERE f.position = 1
ORDER BY dr.date DESC NULLS LAST, f.season DESC, f."round" DESC, f.driver_ref LIMIT 8
"""

# Ten largest gains and ten largest losses.
POSITION_CHANGES_SQL = f"""
WITH {STAR_CTE},
g AS (SELECT R.*, d.full_name AS driver FROM R LEFT JOIN dim_driver d USING (driver_ref)
      WHERE position_gain IS NOT NULL)
(SELECT 'gain' AS direction, season, "round", driver_ref, driver, grid, position, position_gain
 FROM g WHERE position_gain > 0
 ORDER BY position_gain DESC, season DESC, "round" DESC, driver_ref LIMIT 10)
UNION ALL
(SELECT 'loss', season, "round", driver_ref, driver, grid, position, position_gain
 FROM g WHERE position_gain < 0
 ORDER BY position_gain, season DESC, "round" DESC, driver_ref LIMIT 10)
"""

# The twenty fastest timed pit stops.
PIT_FASTEST_SQL = f"""
WITH {STAR_CTE}, {_STOPS}
SELECT S.season, S."round", dr.name AS race, S.driver_ref, d.full_name AS driver,
       c.name AS constructor, S.stop_number, S.lap, S.duration
FROM S LEFT JOIN dim_race dr USING (season, "round")
LEFT JOIN dim_driver d ON d.driver_ref = S.driver_ref
LEFT JOIN dim_constructor c ON c.constructor_ref = S.constructor_ref
ORDER BY S.duration, S.season DESC, S."round" DESC, S.driver_ref, S.stop_number LIMIT 20
"""

# Stops and mean duration of the sixty newest races with timed stops.
PIT_BY_RACE_SQL = f"""
WITH {STAR_CTE}, {_STOPS}
SELECT S.season, S."round", any_value(dr.name) AS race, count(*) AS stops,
       round(avg(d), 3) AS avg_duration, min(d) AS fastest
FROM S LEFT JOIN dim_race dr USING (season, "round")
GROUP BY S.season, S."round" ORDER BY S.season DESC, S."round" DESC LIMIT 60
"""

# Mean stop time per constructor with at least twenty timed stops.
PIT_BY_CONSTRUCTOR_SQL = f"""
WITH {STAR_CTE}, {_STOPS},
t AS (SELECT constructor_ref, count(*) AS stops, avg(d) AS a,
             count(DISTINCT (season, "round")) AS races
      FROM S GROUP BY constructor_ref HAVING count(*) >= 20)
SELECT t.constructor_ref, c.name, t.stops, round(t.a, 3) AS avg_duration, t.races
FROM t LEFT JOIN dim_constructor c USING (constructor_ref) ORDER BY t.a, t.constructor_ref
"""

_PAIRS = """pairs AS (
  SELECT round(avg(S.d), 3) AS x, any_value(rr.position) AS y
  FROM S JOIN R rr USING (season, "round", driver_ref)
  WHERE rr.position IS NOT NULL GROUP BY S.season, S."round", S.driver_ref)"""

# Correlation of a drive's mean stop time with its finishing position.
PIT_DURATION_CORRELATION_SQL = f"""
WITH {STAR_CTE}, {_STOPS}, {_PAIRS}
SELECT count(*) AS sample, {_r('x', 'y')} AS r FROM pairs
"""

# The same correlation over stops shorter than ninety seconds.
INSIGHT_PIT_CORRELATION_SQL = f"""
WITH {STAR_CTE}, S0 AS (SELECT *, CAST(duration AS DOUBLE) AS d FROM p_fact
                        WHERE duration IS NOT NULL),
S AS (SELECT * FROM S0 WHERE d < 90), {_PAIRS}
SELECT count(*) AS n, {_r('x', 'y')} AS r FROM pairs
"""

# Highest mean gain over at least fifty starts.
INSIGHT_BEST_GAINER_SQL = f"""
WITH {STAR_CTE},
t AS (SELECT driver_ref, avg(position_gain) AS a, count(*) AS races FROM R
      WHERE position_gain IS NOT NULL AND grid > 0 GROUP BY driver_ref HAVING count(*) >= 50)
SELECT t.driver_ref, d.full_name AS driver, round(t.a, 2) AS avg_gain, t.races
FROM t LEFT JOIN dim_driver d USING (driver_ref) ORDER BY t.a DESC, t.driver_ref LIMIT 1
"""

# Best constructor win rate at one circuit.
INSIGHT_VENUE_DOMINANCE_SQL = f"""
WITH {STAR_CTE},
t AS (SELECT f.constructor_ref, dr.circuit_ref, count(*) AS entries,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM R f JOIN dim_race dr USING (season, "round") GROUP BY ALL
      HAVING count(*) FILTER (WHERE position = 1) >= 5 AND count(*) >= 8)
SELECT t.constructor_ref, c.name AS constructor, t.circuit_ref, ci.name AS circuit, t.wins,
       t.entries, round(t.wins / t.entries, 3) AS win_rate
FROM t LEFT JOIN dim_constructor c USING (constructor_ref)
LEFT JOIN dim_circuit ci USING (circuit_ref)
ORDER BY t.wins / t.entries DESC, t.wins DESC, t.constructor_ref, t.circuit_ref LIMIT 1
"""

# Retirement share per decade with first and last decade marked.
INSIGHT_RELIABILITY_TREND_SQL = f"""
WITH {STAR_CTE},
t AS (SELECT CAST(floor(season / 10) * 10 AS INTEGER) AS decade, count(*) AS entries,
             round(100.0 * count(*) FILTER (WHERE position IS NULL) / count(*), 1) AS dnf_pct
      FROM R GROUP BY 1)
SELECT decade, entries, dnf_pct, decade = min(decade) OVER () AS is_first,
       decade = max(decade) OVER () AS is_last FROM t
"""

# Mean stops per race by season.
INSIGHT_STOPS_TREND_SQL = f"""
WITH {STAR_CTE},
t AS (SELECT season, "round", count(*) AS stops FROM p_fact GROUP BY ALL)
SELECT season, count(*) AS races, round(avg(stops), 2) AS avg_stops FROM t GROUP BY season
"""

# Races newest first with entries, points, retirements and winner names.
OLAP_DRILL_RACE_SQL = f"""
WITH {STAR_CTE},
w AS (SELECT season, "round", string_agg(driver_name, ', ' ORDER BY driver_name) AS winner
      FROM star WHERE position = 1 GROUP BY ALL),
t AS (SELECT s.season, s."round", any_value(dr.name) AS race_name, any_value(dr.date) AS date,
             any_value(s.circuit_name) AS circuit, count(*) AS entries,
             round(sum(points), 2) AS points, count(*) FILTER (WHERE position IS NULL) AS dnfs
      FROM star s JOIN dim_race dr USING (season, "round") GROUP BY ALL)
SELECT t.season, t."round", printf('%d R%d — %s', t.season, t."round", t.race_name)
         AS race_label, t.date, t.circuit, t.entries, t.points, t.dnfs, w.winner
FROM t LEFT JOIN w USING (season, "round")
ORDER BY t.season DESC, t."round" DESC LIMIT 500
"""

# Drivers with constructor name, top 500 by points.
OLAP_DRILL_DRIVER_SQL = f"""
WITH {STAR_CTE}
SELECT R.driver_ref, any_value(d.full_name) AS driver_name, any_value(d.code) AS driver_code,
       c.name AS constructor, count(*) AS races, {_WINS} AS wins, {_PODIUMS} AS podiums,
       round(sum(points), 2) AS points, round(avg(position), 2) AS avg_finish,
       round(avg(nullif(grid, 0)), 2) AS avg_grid,
       count(*) FILTER (WHERE position IS NULL) AS dnfs,
       round(avg(position_gain), 2) AS avg_position_gain
FROM R JOIN dim_driver d USING (driver_ref) JOIN dim_constructor c USING (constructor_ref)
GROUP BY R.driver_ref, c.name
ORDER BY points DESC, R.driver_ref, c.name LIMIT 500
"""

# Qualifying averages of drivers with at least five sessions.
TOP_QUALIFIERS_SQL = f"""
WITH {STAR_CTE},
t AS (SELECT driver_ref, count(*) AS sessions, avg(position) AS a,
             count(*) FILTER (WHERE position = 1) AS poles, min(position) AS best_quali
      FROM Q GROUP BY driver_ref HAVING count(*) >= 5)
SELECT t.driver_ref, d.full_name AS name, d.code, t.sessions,
       round(t.a, 2) AS avg_quali_pos, t.poles, t.best_quali
FROM t LEFT JOIN dim_driver d USING (driver_ref) ORDER BY t.a, t.driver_ref LIMIT 15
"""

# Points and wins per constructor over the eight newest seasons, chart order.
CONSTRUCTOR_POINTS_BY_SEASON_SQL = f"""
WITH {STAR_CTE},
t AS (SELECT season, constructor_ref, round(sum(points), 2) AS points, {_WINS} AS wins
      FROM R WHERE season >= (SELECT max(season) FROM dim_race) - 8 + 1
      GROUP BY ALL HAVING round(sum(points), 2) > 0)
SELECT t.season, t.constructor_ref, c.name AS constructor, t.points, t.wins
FROM t LEFT JOIN dim_constructor c USING (constructor_ref)
ORDER BY t.season, t.points DESC, t.constructor_ref LIMIT 240
"""

_MEASURES = f"""count(*) AS races, {_WINS} AS wins, {_PODIUMS} AS podiums,
       round(sum(points), 2) AS points, round(avg(position), 2) AS avg_finish,
       round(avg(nullif(grid, 0)), 2) AS avg_grid,
       count(*) FILTER (WHERE position IS NULL) AS dnfs,
       round(count(*) FILTER (WHERE position IS NULL) / count(*), 3) AS dnf_rate,
       round(avg(position_gain), 2) AS avg_position_gain,
       round(avg(pit_stop_count), 2) AS avg_pit_stops"""

# Sub-cube by season and constructor (top 500) plus the TOTAL row.
OLAP_DICE_SQL = f"""
WITH {STAR_CTE}
(SELECT season, constructor_ref, constructor_name, {_MEASURES}
 FROM star GROUP BY season, constructor_ref, constructor_name
 ORDER BY points DESC, season, constructor_ref LIMIT 500)
UNION ALL
SELECT NULL, 'TOTAL', NULL, count(*), {_WINS}, {_PODIUMS}, round(sum(points), 2),
       NULL, NULL, NULL, NULL, NULL, NULL
FROM R
"""

# Calendar roll-up with subtotals at every level.
OLAP_HIERARCHY_TIME_SQL = f"""
WITH {STAR_CTE},
s AS (SELECT star.*, year(dr.date) AS year, quarter(dr.date) AS quarter,
             month(dr.date) AS month, day(dr.date) AS day
      FROM star JOIN dim_race dr USING (season, "round") WHERE dr.date IS NOT NULL)
SELECT CAST(4 - grouping(year) - grouping(quarter) - grouping(month) - grouping(day) AS INTEGER)
         AS level, year, quarter, month, day, {_MEASURES}
FROM s GROUP BY ROLLUP (year, quarter, month, day)
"""

# Place roll-up with subtotals at every level.
OLAP_HIERARCHY_GEO_SQL = f"""
WITH {STAR_CTE},
s AS (SELECT star.*, c.country, c.location FROM star JOIN dim_circuit c USING (circuit_ref))
SELECT CAST(3 - grouping(country) - grouping(location) - grouping(circuit_ref) AS INTEGER)
         AS level, country, location, circuit_ref, {_MEASURES}
FROM s GROUP BY ROLLUP (country, location, circuit_ref)
"""

# Non-null share of every non-key column of the results fact.
COLUMN_COMPLETENESS_SQL = f"""
WITH {STAR_CTE},
u AS (UNPIVOT (SELECT count(*) AS total, count(constructor_ref) AS constructor_ref,
                      count(grid) AS grid, count(position) AS position,
                      count(position_text) AS position_text, count(points) AS points,
                      count(laps) AS laps, count(status) AS status,
                      count(time_milliseconds) AS time_milliseconds,
                      count(fastest_lap_rank) AS fastest_lap_rank,
                      count(fastest_lap_seconds) AS fastest_lap_seconds,
                      count(position_gain) AS position_gain FROM res)
      ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE non_null)
SELECT column_name, non_null, total,
       CASE WHEN total > 0 THEN round(100.0 * non_null / total, 2) END AS completeness_pct
FROM u
"""

# Fact rows without a dimension member, per fact and dimension.
ORPHAN_FACTS_SQL = f"""
WITH {STAR_CTE},
f AS (SELECT 'fact_race_result' AS fact_table, season, "round", driver_ref, constructor_ref
      FROM R
      UNION ALL
      SELECT 'fact_qualifying', season, "round", driver_ref, constructor_ref FROM Q),
j AS (SELECT f.*, dr.season IS NOT NULL AS has_race, dr.circuit_ref,
             f.driver_ref IN (SELECT driver_ref FROM dim_driver) AS has_driver,
             f.constructor_ref IN (SELECT constructor_ref FROM dim_constructor) AS has_team,
             dr.circuit_ref IN (SELECT circuit_ref FROM dim_circuit) AS has_circuit
      FROM f LEFT JOIN dim_race dr USING (season, "round"))
SELECT fact_table, dimension, orphans FROM (
  SELECT fact_table,
         count(*) FILTER (WHERE NOT has_race) AS race,
         count(*) FILTER (WHERE NOT coalesce(has_driver, false)) AS driver,
         count(*) FILTER (WHERE NOT coalesce(has_team, false)) AS constructor,
         count(*) FILTER (WHERE NOT coalesce(has_circuit, false)) AS circuit
  FROM j GROUP BY fact_table)
UNPIVOT (orphans FOR dimension IN (race, driver, constructor, circuit))
"""

# Newest usable page per path and offset.
LATEST_PAGES_SQL = f"""
WITH u AS (
  SELECT path, coalesce({_int('page_offset')}, 0) AS page_offset, fetch_id, fetched_at,
         {_int('total')} AS total, row_count
  FROM fetch_log WHERE status_code = 200 AND total IS NOT NULL)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY path, page_offset
                               ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM u)
WHERE rn = 1
"""

# Season with the closest final driver standings.
INSIGHT_CLOSEST_TITLE_SQL = """
WITH ds AS ({drivers}), dd AS ({dim_driver}),
fin AS (SELECT season, max("round") AS r FROM ds GROUP BY season HAVING max("round") > 3),
top AS (SELECT ds.*, row_number() OVER (PARTITION BY ds.season
                                        ORDER BY position, driver_ref) AS k
        FROM ds JOIN fin ON ds.season = fin.season AND ds."round" = fin.r),
two AS (SELECT season, max(points) FILTER (WHERE k = 1) - max(points) FILTER (WHERE k = 2)
               AS gap, any_value(driver_ref) FILTER (WHERE k = 1) AS leader_ref,
               any_value(driver_ref) FILTER (WHERE k = 2) AS runner_up_ref
        FROM top WHERE k <= 2 GROUP BY season HAVING count(*) = 2)
SELECT two.season, two.gap, two.leader_ref, two.runner_up_ref, a.full_name AS leader,
       b.full_name AS runner_up
FROM two LEFT JOIN dd a ON a.driver_ref = two.leader_ref
LEFT JOIN dd b ON b.driver_ref = two.runner_up_ref
ORDER BY gap, season DESC LIMIT 1
""".format(drivers=LOAD_DRIVER_STANDINGS_SQL, dim_driver=BUILD_DIM_DRIVER_SQL)

# Performance labels overall and for the fifteen newest seasons.
SCORE_DISTRIBUTION_SQL = f"""
WITH s AS ({PERFORMANCE_SCORES_SQL}),
seasons AS (SELECT DISTINCT season FROM s ORDER BY season DESC LIMIT 15)
SELECT NULL::INTEGER AS season, label, count(*) AS results,
       round(100.0 * count(*) / (SELECT count(*) FROM s), 1) AS pct
FROM s GROUP BY label
UNION ALL
SELECT season, label, count(*),
       round(100.0 * count(*) / any_value(n), 1)
FROM (SELECT *, count(*) OVER (PARTITION BY season) AS n FROM s
      WHERE season IN (SELECT season FROM seasons))
GROUP BY season, label
"""

# Career score per driver over at least ten scored races.
DRIVER_SCORE_CAREER_SQL = f"""
WITH s AS ({PERFORMANCE_SCORES_SQL}), dd AS ({BUILD_DIM_DRIVER_SQL}),
t AS (SELECT driver_ref, count(*) AS scored, round(avg(score), 4) AS avg_score,
             round(100.0 * count(*) FILTER (WHERE label = 'EXCELLENT') / count(*), 1)
               AS excellent_pct
      FROM s WHERE score IS NOT NULL GROUP BY driver_ref HAVING count(*) >= 10)
SELECT t.driver_ref, dd.full_name AS driver, t.scored, t.avg_score,
       CASE WHEN t.avg_score >= 0.75 THEN 'EXCELLENT' WHEN t.avg_score >= 0.50 THEN 'STRONG'
            WHEN t.avg_score >= 0.25 THEN 'AVERAGE' ELSE 'POOR' END AS label, t.excellent_pct
FROM t LEFT JOIN dd USING (driver_ref)
"""

# Pit-stop count of every result row.
REFRESH_PIT_STOP_COUNT_SQL = f"""
WITH {STAR_CTE}
SELECT season, "round", driver_ref, pit_stop_count FROM R
"""

_BUSIEST_DRIVER = ('(SELECT driver_ref FROM R GROUP BY driver_ref '
                   'ORDER BY count(*) DESC, driver_ref LIMIT 1)')
_BUSIEST_TEAM = ('(SELECT constructor_ref FROM R GROUP BY constructor_ref '
                 'ORDER BY count(*) DESC, constructor_ref LIMIT 1)')
_BUSIEST_CIRCUIT = ('(SELECT dr.circuit_ref FROM R f JOIN dim_race dr USING (season, "round") '
                    'WHERE dr.circuit_ref IS NOT NULL GROUP BY dr.circuit_ref '
                    'ORDER BY count(*) DESC, dr.circuit_ref LIMIT 1)')
_NEWEST_RACE = '(SELECT max(season * 100000 + "round") FROM R)'

# Qualifying vs finish correlation with its strength label.
INSIGHT_QUALI_CORRELATION_SQL = f"""
WITH {STAR_CTE}, {_J},
c AS (SELECT count(*) AS n, {_r('quali_pos', 'finish')} AS r FROM J WHERE finish IS NOT NULL)
SELECT n, r, CASE WHEN r >= 0.6 THEN 'strong' WHEN r >= 0.35 THEN 'moderate' ELSE 'weak' END
         AS strength, round(100 * (1 - r * r), 1) AS unexplained_pct
FROM c
"""

# Career summary of the driver with most result rows.
DRIVER_CAREER_SQL = f"""
WITH {STAR_CTE},
me AS (SELECT * FROM R WHERE driver_ref = {_BUSIEST_DRIVER}),
poles AS (SELECT count(*) AS poles FROM Q
          WHERE driver_ref = {_BUSIEST_DRIVER} AND position = 1),
a AS (SELECT count(*) AS races, {_WINS} AS wins, {_PODIUMS} AS podiums,
             round(sum(points), 2) AS points, count(*) FILTER (WHERE position IS NULL) AS dnfs,
             count(*) FILTER (WHERE fastest_lap_rank = 1) AS fastest_laps,
             sum(position_gain) AS total_position_gain, max(position_gain) AS best_gain,
             min(season) AS first_season, max(season) AS last_season FROM me)
SELECT d.driver_ref, d.full_name, a.races, a.wins, a.podiums, a.points, a.dnfs,
       a.fastest_laps, poles.poles, a.total_position_gain, a.best_gain,
       round(100.0 * a.wins / nullif(a.races, 0), 2) AS win_rate,
       round(100.0 * a.podiums / nullif(a.races, 0), 2) AS podium_rate,
       a.first_season, a.last_season
FROM dim_driver d, a, poles WHERE d.driver_ref = {_BUSIEST_DRIVER}
"""

# Seasons of the constructor with most result rows.
CONSTRUCTOR_SEASONS_SQL = """
WITH {star}, cs AS ({teams}),
me AS (SELECT * FROM R WHERE constructor_ref = {team}),
fin AS (SELECT season, max("round") AS r FROM cs GROUP BY season),
pos AS (SELECT cs.season, min(cs.position) AS championship_position FROM cs JOIN fin
          ON cs.season = fin.season AND cs."round" = fin.r
        WHERE cs.constructor_ref = {team} GROUP BY cs.season)
SELECT season, count(DISTINCT "round") AS races, count(*) AS entries, {wins} AS wins,
       {podiums} AS podiums, round(sum(points), 2) AS points,
       count(DISTINCT driver_ref) AS drivers, any_value(pos.championship_position)
         AS championship_position
FROM me LEFT JOIN pos USING (season) GROUP BY season
""".format(star=STAR_CTE, teams=LOAD_CONSTRUCTOR_STANDINGS_SQL, team=_BUSIEST_TEAM,
           wins=_WINS, podiums=_PODIUMS)

# Most successful drivers and constructors at the busiest circuit.
CIRCUIT_LEADERS_SQL = f"""
WITH {STAR_CTE},
here AS (SELECT f.* FROM R f JOIN dim_race dr USING (season, "round")
         WHERE dr.circuit_ref = {_BUSIEST_CIRCUIT}),
drv AS (SELECT 'driver' AS kind, h.driver_ref AS ref, any_value(d.full_name) AS label,
               count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
               count(*) FILTER (WHERE position <= 3) AS podiums,
               round(sum(points), 2) AS points
        FROM here h LEFT JOIN dim_driver d USING (driver_ref) GROUP BY h.driver_ref
        ORDER BY wins DESC, points DESC, ref LIMIT 10),
team AS (SELECT 'constructor' AS kind, h.constructor_ref AS ref, any_value(c.name) AS label,
                count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
                count(*) FILTER (WHERE position <= 3) AS podiums,
                round(sum(points), 2) AS points
         FROM here h LEFT JOIN dim_constructor c USING (constructor_ref)
         GROUP BY h.constructor_ref ORDER BY wins DESC, points DESC, ref LIMIT 10)
SELECT * FROM drv UNION ALL SELECT * FROM team
"""

# Result sheet of the newest race.
RACE_CLASSIFICATION_SQL = f"""
WITH {STAR_CTE}
SELECT f.driver_ref, d.full_name AS driver, c.name AS constructor, f.grid, f.position,
       f.position_text, f.points, f.laps, f.status, f.time_milliseconds, f.fastest_lap_rank,
       f.fastest_lap_seconds, f.position_gain, f.pit_stop_count,
       CAST(row_number() OVER (ORDER BY f.position NULLS LAST, f.grid, f.driver_ref)
            AS INTEGER) AS sort_order
FROM R f LEFT JOIN dim_driver d USING (driver_ref)
LEFT JOIN dim_constructor c USING (constructor_ref)
WHERE f.season * 100000 + f."round" = {_NEWEST_RACE}
"""

# One-row summary of the newest race.
RACE_SUMMARY_SQL = f"""
WITH {STAR_CTE}
SELECT count(*) AS entries, sum(CASE WHEN position IS NULL THEN 1 ELSE 0 END) AS dnfs,
       round(avg(pit_stop_count), 2) AS avg_pit_stops,
       sum(CASE WHEN position_gain > 0 THEN 1 ELSE 0 END) AS gainers,
       sum(CASE WHEN position IS NOT NULL AND position > grid THEN 1 ELSE 0 END) AS losers,
       max(position_gain) AS biggest_gain, min(fastest_lap_seconds) AS fastest_lap_seconds
FROM R WHERE season * 100000 + "round" = {_NEWEST_RACE}
"""

# Items of every result row.
RACE_BASKETS_SQL = f"""
WITH {STAR_CTE},
tp AS (SELECT season, constructor_ref,
              row_number() OVER (PARTITION BY season ORDER BY sum(points) DESC,
                                 constructor_ref) AS rk
       FROM R GROUP BY season, constructor_ref),
b AS (SELECT f.*, qq.position AS qp, tp.rk
      FROM R f LEFT JOIN Q qq ON qq.season = f.season AND qq."round" = f."round"
                              AND qq.driver_ref = f.driver_ref
      LEFT JOIN tp ON tp.season = f.season AND tp.constructor_ref = f.constructor_ref)
SELECT season, "round", driver_ref, list_sort(list_distinct(list_filter([
  CASE WHEN qp IS NULL THEN NULL WHEN qp <= 3 THEN 'Q_TOP3' WHEN qp <= 10 THEN 'Q_4_10'
       WHEN qp <= 20 THEN 'Q_11_20' ELSE 'Q_21P' END,
  CASE WHEN grid <= 0 THEN NULL WHEN grid = 1 THEN 'GRID_POLE' WHEN grid <= 3 THEN 'GRID_TOP3'
       WHEN grid <= 10 THEN 'GRID_4_10' WHEN grid <= 20 THEN 'GRID_11_20' ELSE 'GRID_21P' END,
  CASE WHEN rk IS NULL THEN NULL WHEN rk <= 3 THEN 'CTOR_TIER1' WHEN rk <= 10 THEN 'CTOR_TIER2'
       ELSE 'CTOR_TIER3' END,
  CASE WHEN pit_stop_count = 0 THEN 'PIT_NONE' WHEN pit_stop_count = 1 THEN 'PIT_ONE'
       ELSE 'PIT_TWO_PLUS' END,
  CASE WHEN position = 1 THEN 'OUT_WIN' WHEN position <= 3 THEN 'OUT_PODIUM'
       WHEN points > 0 THEN 'OUT_POINTS' ELSE 'OUT_NO_SCORE' END,
  CASE WHEN position_gain > 0 THEN 'GAINED' WHEN position_gain < 0 THEN 'LOST'
       WHEN position_gain = 0 THEN 'NO_CHANGE' END,
  CASE WHEN position IS NULL THEN 'DNF' ELSE 'CLASSIFIED' END,
  CASE WHEN fastest_lap_rank IS NULL THEN NULL WHEN fastest_lap_rank <= 5 THEN 'FL_FAST'
       ELSE 'FL_SLOW' END], lambda x: x IS NOT NULL))) AS items
FROM b
"""

# The twenty-five most frequent basket items.
ITEM_FREQUENCY_SQL = f"""
WITH b AS ({RACE_BASKETS_SQL}), n AS (SELECT count(*) AS n FROM b)
SELECT item, count(*) AS transactions, round(count(*) / any_value(n.n), 4) AS support
FROM (SELECT unnest(items) AS item FROM b), n GROUP BY item
ORDER BY transactions DESC, item LIMIT 25
"""

_NEWEST_QUALI = '(SELECT max(season * 100000 + "round") FROM Q)'
_NEWEST_PIT = '(SELECT max(season * 100000 + "round") FROM p_fact)'

# Season record of the driver with most result rows, with final championship place.
DRIVER_SEASONS_SQL = """
WITH {star}, ds AS ({drivers}),
me AS (SELECT f.*, c.name AS team FROM R f LEFT JOIN dim_constructor c USING (constructor_ref)
       WHERE f.driver_ref = {drv}),
fin AS (SELECT season, max("round") AS r FROM ds GROUP BY season),
pos AS (SELECT ds.season, min(ds.position) AS championship_position FROM ds JOIN fin
          ON ds.season = fin.season AND ds."round" = fin.r
        WHERE ds.driver_ref = {drv} GROUP BY ds.season)
SELECT season, count(*) AS races, {wins} AS wins, {podiums} AS podiums,
       round(sum(points), 2) AS points, round(avg(position), 2) AS avg_finish,
       string_agg(DISTINCT team, ', ' ORDER BY team) AS teams,
       any_value(pos.championship_position) AS championship_position
FROM me LEFT JOIN pos USING (season) GROUP BY season
""".format(star=STAR_CTE, drivers=LOAD_DRIVER_STANDINGS_SQL, drv=_BUSIEST_DRIVER,
           wins=_WINS, podiums=_PODIUMS)

# Each driver's share of the busiest constructor's points per season.
CONSTRUCTOR_CONTRIBUTION_SQL = f"""
WITH {STAR_CTE},
me AS (SELECT * FROM R WHERE constructor_ref = {_BUSIEST_TEAM}),
team AS (SELECT season, sum(points) AS tp FROM me GROUP BY season),
per AS (SELECT season, driver_ref, count(*) AS races, sum(points) AS p, {_WINS} AS wins
        FROM me GROUP BY ALL)
SELECT per.season, per.driver_ref, d.full_name, per.races, round(per.p, 2) AS points,
       per.wins, CASE WHEN team.tp <> 0 THEN round(100.0 * per.p / team.tp, 1) END AS share_pct
FROM per JOIN team USING (season) LEFT JOIN dim_driver d USING (driver_ref)
"""

# Circuits where the busiest driver won most often.
WINS_BY_CIRCUIT_SQL = f"""
WITH {STAR_CTE}
SELECT ci.circuit_ref, ci.name AS circuit, count(*) AS wins
FROM R f JOIN dim_race dr USING (season, "round") JOIN dim_circuit ci USING (circuit_ref)
WHERE f.driver_ref = {_BUSIEST_DRIVER} AND f.position = 1
GROUP BY ci.circuit_ref, ci.name ORDER BY wins DESC, circuit, circuit_ref LIMIT 10
"""

# Measure set of the six drivers with most points.
COMPARE_DRIVERS_SQL = f"""
WITH {STAR_CTE},
top AS (SELECT driver_ref FROM R GROUP BY driver_ref
        ORDER BY round(sum(points), 2) DESC, {_WINS} DESC NULLS LAST, driver_ref LIMIT 6)
SELECT driver_ref, any_value(driver_name) AS full_name, {_MEASURES}
FROM star WHERE driver_ref IN (SELECT driver_ref FROM top) GROUP BY driver_ref
"""

# Qualifying beside grid and finish for the busiest driver.
QUALI_VS_FINISH_SQL = f"""
WITH {STAR_CTE}
SELECT qq.season, qq."round", qq.position AS quali_position, f.grid, f.position AS finish,
       f.position_gain, f.points
FROM Q qq JOIN R f ON f.season = qq.season AND f."round" = qq."round"
                   AND f.driver_ref = qq.driver_ref
WHERE qq.driver_ref = {_BUSIEST_DRIVER}
"""

# Fifteen newest results of the busiest driver.
DRIVER_RECENT_RESULTS_SQL = f"""
WITH {STAR_CTE}
SELECT f.season, f."round", dr.name AS race, dr.date, c.name AS constructor, f.grid,
       f.position, f.position_text, f.points, f.status
FROM R f JOIN dim_race dr USING (season, "round")
LEFT JOIN dim_constructor c ON c.constructor_ref = f.constructor_ref
WHERE f.driver_ref = {_BUSIEST_DRIVER}
ORDER BY f.season DESC, f."round" DESC LIMIT 15
"""

# Qualifying sheet of the newest qualifying session with race results beside it.
RACE_QUALIFYING_SHEET_SQL = f"""
WITH {STAR_CTE},
qs AS (SELECT * FROM q_newest WHERE season * 100000 + "round" = {_NEWEST_QUALI})
SELECT qs.driver_ref, d.full_name AS driver, c.name AS constructor, qs.pos AS position,
       substr(qs.t1, 1, 16) AS q1, substr(qs.t2, 1, 16) AS q2, substr(qs.t3, 1, 16) AS q3,
       round({_lap_ms_sql('qs.t1')} / 1000.0, 3) AS q1_seconds,
       round({_lap_ms_sql('qs.t2')} / 1000.0, 3) AS q2_seconds,
       round({_lap_ms_sql('qs.t3')} / 1000.0, 3) AS q3_seconds,
       f.grid, f.position AS finish, f.points
FROM qs LEFT JOIN R f ON f.season = qs.season AND f."round" = qs."round"
                      AND f.driver_ref = qs.driver_ref
LEFT JOIN dim_driver d ON d.driver_ref = qs.driver_ref
LEFT JOIN dim_constructor c ON c.constructor_ref = qs.constructor_ref
"""

# Pit stops of the newest race with stops, by duration (untimed first).
RACE_PIT_STOP_SHEET_SQL = f"""
WITH {STAR_CTE}
SELECT p.driver_ref, d.full_name AS driver, p.stop_number, p.lap, p.duration,
       CAST(round(p.duration * 1000) AS INTEGER) AS duration_ms,
       CAST(row_number() OVER (ORDER BY p.duration NULLS FIRST, p.driver_ref, p.stop_number)
            AS INTEGER) AS sort_order
FROM p_fact p LEFT JOIN dim_driver d USING (driver_ref)
WHERE p.season * 100000 + p."round" = {_NEWEST_PIT}
"""

# Lap record, lap statistics and pit statistics at the busiest circuit.
CIRCUIT_LAP_PIT_STATS_SQL = f"""
WITH {STAR_CTE}, L AS ({LOAD_LAPS_SQL}),
here AS (SELECT season, "round" FROM dim_race WHERE circuit_ref = {_BUSIEST_CIRCUIT}),
lp AS (SELECT * FROM L JOIN here USING (season, "round") WHERE lap_milliseconds IS NOT NULL),
ps AS (SELECT CAST(duration AS DOUBLE) AS d FROM p_fact JOIN here USING (season, "round")
       WHERE duration IS NOT NULL),
rec AS (SELECT lap_milliseconds, driver_ref, season, "round" FROM lp
        ORDER BY lap_milliseconds, season, "round", driver_ref LIMIT 1)
SELECT (SELECT lap_milliseconds FROM rec) AS record_ms,
       (SELECT driver_ref FROM rec) AS record_driver_ref,
       (SELECT season FROM rec) AS record_season, (SELECT "round" FROM rec) AS record_round,
       (SELECT count(*) FROM lp) AS laps,
       (SELECT round(avg(lap_milliseconds), 0) FROM lp) AS avg_lap_ms,
       (SELECT count(*) FROM ps) AS pit_stops,
       (SELECT round(avg(d), 3) FROM ps) AS avg_pit_s,
       (SELECT round(min(d), 3) FROM ps) AS fastest_pit_s
"""

# Slice on the busiest driver: totals and a breakdown by season.
OLAP_SLICE_SQL = f"""
WITH {STAR_CTE},
m AS (SELECT * FROM star WHERE driver_ref = {_BUSIEST_DRIVER}
                           OR driver_name = {_BUSIEST_DRIVER}),
b AS (SELECT CAST(season AS VARCHAR) AS group_ref, CAST(season AS VARCHAR) AS group_value,
             count(*) AS entries, NULL::BIGINT AS races, {_WINS} AS wins,
             round(sum(points), 2) AS points, round(avg(position), 2) AS avg_finish
      FROM m GROUP BY season ORDER BY points DESC, season LIMIT 200)
SELECT 'TOTAL' AS group_ref, NULL AS group_value, count(*) AS entries,
       count(DISTINCT (season, "round")) AS races, {_WINS} AS wins,
       round(sum(points), 2) AS points, round(avg(position), 2) AS avg_finish FROM m
UNION ALL SELECT * FROM b
"""

# Fastest lap, biggest gain and most points in a race.
INSIGHT_RECORDS_SQL = f"""
WITH {STAR_CTE}, L AS ({LOAD_LAPS_SQL}),
a AS (SELECT 'fastest_lap' AS record, CAST(lap_milliseconds AS DOUBLE) AS value, season,
             "round", driver_ref FROM L WHERE lap_milliseconds IS NOT NULL
      ORDER BY value, season, "round", driver_ref LIMIT 1),
b AS (SELECT 'biggest_gain', CAST(position_gain AS DOUBLE) AS value, season, "round",
             driver_ref FROM R WHERE position_gain IS NOT NULL
      ORDER BY value DESC, season, "round", driver_ref LIMIT 1),
c AS (SELECT 'top_points', points AS value, season, "round", driver_ref FROM R
      ORDER BY value DESC, season, "round", driver_ref LIMIT 1),
u AS (SELECT * FROM a UNION ALL SELECT * FROM b UNION ALL SELECT * FROM c)
SELECT u.record, u.value, u.season, u."round", u.driver_ref, d.full_name AS driver,
       dr.name AS race
FROM u LEFT JOIN dim_driver d USING (driver_ref) LEFT JOIN dim_race dr USING (season, "round")
"""

# Cumulative standings of the newest season's eight leading drivers and six teams,
# carried forward over rounds without a standing.
POINTS_PROGRESSION_SQL = """
WITH ds AS ({drivers}), cs AS ({teams}), dr AS ({races}),
season AS (SELECT max(season) AS s FROM dr),
rows_ AS (SELECT 'driver' AS kind, driver_ref AS ref, "round", points FROM ds
          WHERE season = (SELECT s FROM season)
          UNION ALL
          SELECT 'constructor', constructor_ref, "round", points FROM cs
          WHERE season = (SELECT s FROM season)),
last_ AS (SELECT kind, max("round") AS r FROM rows_ GROUP BY kind),
lead AS (SELECT kind, ref FROM (
           SELECT r.kind, r.ref, row_number() OVER (PARTITION BY r.kind
                                                    ORDER BY max(r.points) DESC, r.ref) AS k
           FROM rows_ r JOIN last_ l ON r.kind = l.kind AND r."round" = l.r
           GROUP BY r.kind, r.ref)
         WHERE (kind = 'driver' AND k <= 8) OR (kind = 'constructor' AND k <= 6)),
rounds AS (SELECT DISTINCT "round" FROM rows_),
axis AS (SELECT lead.kind, lead.ref, rounds."round" FROM lead, rounds),
snap AS (SELECT kind, ref, "round", max(points) AS p FROM rows_ GROUP BY ALL)
SELECT kind, ref, "round", points FROM (
  SELECT a.kind, a.ref, a."round",
         coalesce(last_value(s.p IGNORE NULLS) OVER (
           PARTITION BY a.kind, a.ref ORDER BY a."round"
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS points
  FROM axis a LEFT JOIN snap s USING (kind, ref, "round"))
WHERE "round" > 0
""".format(drivers=LOAD_DRIVER_STANDINGS_SQL, teams=LOAD_CONSTRUCTOR_STANDINGS_SQL,
           races=BUILD_DIM_RACE_SQL)

_PIVOT_CELLS = f"""
cols AS (SELECT CAST(season AS VARCHAR) AS col_ref, CAST(season AS VARCHAR) AS col_label
         FROM star GROUP BY season ORDER BY count(*) DESC, CAST(season AS VARCHAR) LIMIT 30),
inside AS (SELECT * FROM star WHERE CAST(season AS VARCHAR) IN (SELECT col_ref FROM cols)),
rws AS (SELECT constructor_ref AS row_ref, any_value(constructor_name) AS row_label
        FROM inside GROUP BY constructor_ref
        ORDER BY sum(points) DESC NULLS LAST, constructor_ref LIMIT 30),
cells AS (SELECT constructor_ref AS row_ref, CAST(season AS VARCHAR) AS col_ref,
                 round(sum(points), 2) AS v FROM inside GROUP BY ALL),
long AS (SELECT rws.row_ref, rws.row_label, cols.col_ref, cols.col_label,
                coalesce(cells.v, 0.0) AS value
         FROM rws CROSS JOIN cols LEFT JOIN cells USING (row_ref, col_ref))"""

# Points by constructor (rows) and season (columns), long form.
OLAP_PIVOT_SQL = f"""
WITH {STAR_CTE}, {_PIVOT_CELLS}
SELECT * FROM long
"""

# Row, column and grand totals of the points pivot.
OLAP_PIVOT_TOTALS_SQL = f"""
WITH {STAR_CTE}, {_PIVOT_CELLS}
SELECT 'row' AS axis, row_ref AS ref, round(sum(value), 2) AS total FROM long GROUP BY row_ref
UNION ALL
SELECT 'col', col_ref, round(sum(value), 2) FROM long GROUP BY col_ref
UNION ALL
SELECT 'grand', 'ALL', round(coalesce(sum(value), 0), 2) FROM long
"""

# Scheduled races of the newest season without results.
MISSING_ROUNDS_SQL = f"""
WITH {STAR_CTE}
SELECT season, "round", race_ref FROM dim_race
WHERE season = (SELECT max(season) FROM dim_race)
  AND (season, "round") NOT IN (SELECT (season, "round") FROM R)
"""

# Row counts of the eleven warehouse tables and their total.
TABLE_INVENTORY_SQL = f"""
WITH {STAR_CTE}, L AS ({LOAD_LAPS_SQL}),
ds AS ({LOAD_DRIVER_STANDINGS_SQL}), cs AS ({LOAD_CONSTRUCTOR_STANDINGS_SQL}),
dd AS (SELECT DISTINCT date FROM dim_race WHERE date IS NOT NULL),
t AS (SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dd) AS rows
      UNION ALL SELECT 'dim_driver', (SELECT count(*) FROM dim_driver)
      UNION ALL SELECT 'dim_constructor', (SELECT count(*) FROM dim_constructor)
      UNION ALL SELECT 'dim_circuit', (SELECT count(*) FROM dim_circuit)
      UNION ALL SELECT 'dim_race', (SELECT count(*) FROM dim_race)
      UNION ALL SELECT 'fact_race_result', (SELECT count(*) FROM R)
      UNION ALL SELECT 'fact_qualifying', (SELECT count(*) FROM Q)
      UNION ALL SELECT 'fact_lap', (SELECT count(*) FROM L)
      UNION ALL SELECT 'fact_pit_stop', (SELECT count(*) FROM p_fact)
      UNION ALL SELECT 'fact_driver_standing', (SELECT count(*) FROM ds)
      UNION ALL SELECT 'fact_constructor_standing', (SELECT count(*) FROM cs))
SELECT * FROM t UNION ALL SELECT 'total', sum(rows) FROM t
"""

# Expected page offsets of each path without a usable page.
PAGE_GAPS_SQL = f"""
WITH u AS (
  SELECT path, coalesce({_int('page_offset')}, 0) AS page_offset, {_int('total')} AS total,
         {_int('page_limit')} AS page_limit
  FROM fetch_log WHERE status_code = 200 AND total IS NOT NULL),
p AS (SELECT path, max(total) AS total, max(page_limit) AS page_limit FROM u GROUP BY path
      HAVING max(page_limit) > 0 AND max(total) > 0),
e AS (SELECT path, total, page_limit, unnest(range(0, total, page_limit)) AS page_offset
      FROM p)
SELECT path, CAST(page_offset AS INTEGER) AS page_offset, total, page_limit FROM e
WHERE (path, page_offset) NOT IN (SELECT (path, page_offset) FROM u)
"""

def _std_round(table: str) -> str:
    return f"coalesce(nullif({_int('list_round')}, 0), requested_round, 0)"


# Natural keys landing on more than one row, per landed table.
DUPLICATE_KEYS_SQL = f"""
WITH k AS (
  SELECT 'race_results' AS table_name,
         concat_ws('|', season, "round", {_t('driver_ref')}) AS natural_key
  FROM race_results
  WHERE {_t('driver_ref')} IS NOT NULL AND {_t('constructor_ref')} IS NOT NULL
  UNION ALL
  SELECT 'qualifying_rows', concat_ws('|', season, "round", {_t('driver_ref')})
  FROM qualifying_rows WHERE {_t('driver_ref')} IS NOT NULL
  UNION ALL
  SELECT 'pit_rows', concat_ws('|', season, "round", {_t('driver_ref')},
                               {_int('stop')})
  FROM pit_rows WHERE {_t('driver_ref')} IS NOT NULL AND {_int('stop')} IS NOT NULL
  UNION ALL
  SELECT 'lap_timings', concat_ws('|', season, "round", {_t('driver_ref')},
                                  {_int('lap_number')})
  FROM lap_timings
  WHERE {_t('driver_ref')} IS NOT NULL AND {_int('lap_number')} >= 1
  UNION ALL
  SELECT 'driver_standings_rows', concat_ws('|', season, {_std_round('d')},
                                            {_t('driver_ref')})
  FROM driver_standings_rows WHERE {_t('driver_ref')} IS NOT NULL
  UNION ALL
  SELECT 'team_standings_rows', concat_ws('|', season, {_std_round('t')},
                                          {_t('constructor_ref')})
  FROM team_standings_rows WHERE {_t('constructor_ref')} IS NOT NULL)
SELECT table_name, natural_key, count(*) AS copies FROM k GROUP BY ALL HAVING count(*) > 1
"""

_FEATURES = ("avg_finish", "avg_quali", "win_rate", "podium_rate", "dnf_rate",
             "points_per_race", "avg_position_gain", "avg_lap_seconds")

# Median-imputed, standardised career features of drivers with at least fifteen starts.
DRIVER_CLUSTER_FEATURES_SQL = f"""
WITH {STAR_CTE}, L AS ({LOAD_LAPS_SQL}),
raw AS (
  SELECT driver_ref, count(*) AS races, avg(position) AS avg_finish,
         100.0 * {_WINS} / count(*) AS win_rate, 100.0 * {_PODIUMS} / count(*) AS podium_rate,
         100.0 * count(*) FILTER (WHERE position IS NULL) / count(*) AS dnf_rate,
         sum(points) / count(*) AS points_per_race, avg(position_gain) AS avg_position_gain
  FROM R GROUP BY driver_ref HAVING count(*) >= 15),
f AS (SELECT raw.*, qa.avg_quali, la.avg_lap_seconds FROM raw
      LEFT JOIN (SELECT driver_ref, avg(position) AS avg_quali FROM Q GROUP BY 1) qa
        USING (driver_ref)
      LEFT JOIN (SELECT driver_ref, avg(lap_milliseconds) / 1000.0 AS avg_lap_seconds
                 FROM L GROUP BY 1) la USING (driver_ref)),
med AS (SELECT {", ".join(f"median({c}) AS m_{c}" for c in _FEATURES)} FROM f),
imp AS (SELECT driver_ref, races,
               {", ".join(f"coalesce({c}, m_{c}, 0.0) AS {c}" for c in _FEATURES)}
        FROM f, med),
mom AS (SELECT {", ".join(f"avg({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}" for c in _FEATURES)}
        FROM imp)
SELECT driver_ref, races,
       {", ".join(f"CASE WHEN sd_{c} > 0 THEN ({c} - mu_{c}) / sd_{c} ELSE 0.0 END AS z_{c}"
                  for c in _FEATURES)}
FROM imp, mom
"""

# Lap rows of the newest race with timings (laps from 1996), driver and team names.
OLAP_DRILL_LAP_SQL = f"""
WITH {STAR_CTE},
{LAP_FACT_CTE.replace("season >= 2015", "season >= 1996")},
lf AS (SELECT l.*, f.constructor_ref FROM l_newest l JOIN R f
         ON l.season = f.season AND l."round" = f."round" AND l.driver_ref = f.driver_ref),
one AS (SELECT * FROM lf WHERE season * 100000 + "round" =
          (SELECT max(season * 100000 + "round") FROM lf))
SELECT one.driver_ref, one.lap, 'LAP ' || one.lap AS lap_name,
       CASE WHEN one.pos BETWEEN 0 AND 60 THEN one.pos END AS position,
       substr(one.lt, 1, 16) AS lap_time, CAST({_lap_ms_sql('one.lt')} AS INTEGER)
         AS lap_milliseconds, d.full_name AS driver, c.name AS constructor
FROM one LEFT JOIN dim_driver d USING (driver_ref)
LEFT JOIN dim_constructor c USING (constructor_ref)
ORDER BY one.driver_ref, one.lap LIMIT 2000
"""

# Winners at the circuit with most result rows.
CIRCUIT_WINNERS_SQL = f"""
WITH {STAR_CTE}
SELECT f.season, f."round", f.driver_ref, d.full_name AS driver, c.name AS constructor
FROM R f JOIN dim_race dr USING (season, "round")
LEFT JOIN dim_driver d ON d.driver_ref = f.driver_ref
LEFT JOIN dim_constructor c ON c.constructor_ref = f.constructor_ref
WHERE f.position = 1 AND dr.circuit_ref = {_BUSIEST_CIRCUIT}
"""

# Qualifying positions of every grid, race by race.
QUALI_BY_ROUND_SQL = f"""
WITH {STAR_CTE}
SELECT Q.season, Q."round", dr.name AS race_name, Q.driver_ref, d.full_name AS driver, Q.position
FROM Q LEFT JOIN dim_race dr ON dr.season = Q.season AND dr."round" = Q."round"
LEFT JOIN dim_driver d ON d.driver_ref = Q.driver_ref
"""


def _not_in_race(landed: str) -> str:
    return (f"NOT EXISTS (SELECT 1 FROM results_fact r WHERE r.season = {landed}.season "
            f"AND r.\"round\" = {landed}.\"round\" AND r.driver_ref = {_t(f'{landed}.driver_ref')})")


_BAD_POSITION = f"coalesce({_int('position')} NOT BETWEEN 0 AND 60, true)"

# Landed rows that a full load rejects, by stage and first reason that holds.
QUARANTINE_SUMMARY_SQL = f"""
WITH {RESULTS_FACT_CTE},
judged AS (
  SELECT 'results' AS stage, CASE WHEN {_t('driver_ref')} IS NULL THEN 'missing driver'
         WHEN {_t('constructor_ref')} IS NULL THEN 'missing constructor' END AS reason
  FROM race_results
  UNION ALL
  SELECT 'qualifying', CASE WHEN {_t('driver_ref')} IS NULL THEN 'missing driver'
         WHEN {_BAD_POSITION} THEN 'invalid position' END
  FROM qualifying_rows
  UNION ALL
  SELECT 'pitstops', CASE WHEN {_not_in_race('pit_rows')} THEN 'unknown driver'
         WHEN {_int('stop')} IS NULL OR {_int('lap')} IS NULL THEN 'invalid stop or lap' END
  FROM pit_rows WHERE season >= 2011
  UNION ALL
  SELECT 'laps', CASE WHEN {_not_in_race('lap_timings')} THEN 'unknown driver'
         WHEN coalesce({_int('lap_number')} < 1, true) THEN 'invalid lap' END
  FROM lap_timings WHERE season >= 2015
  UNION ALL
  SELECT 'standings', CASE WHEN {_BAD_POSITION} THEN 'invalid position' END
  FROM (SELECT season, position FROM driver_standings_rows
        UNION ALL SELECT season, position FROM team_standings_rows) WHERE season >= 1980
)
SELECT stage, reason, count(*) AS "rows" FROM judged WHERE reason IS NOT NULL GROUP BY ALL
"""

# Each driver's best lap of every race, quickest first within the race.
RACE_FASTEST_LAPS_SQL = f"""
WITH {STAR_CTE}
SELECT f.season, f."round", f.driver_ref, d.full_name AS driver, d.code, c.name AS constructor, f.fastest_lap_rank,
       CASE WHEN starts_with(n.flt, '{{') THEN
         {_t("json_extract_string(CASE WHEN starts_with(n.flt, '{') THEN n.flt END, '$.time')")}
         ELSE n.flt END AS fastest_lap_time,
       f.fastest_lap_seconds, nullif(round(n.fl_speed, 3), 0) AS fastest_lap_speed,
       CAST(row_number() OVER (PARTITION BY f.season, f."round" ORDER BY f.fastest_lap_seconds, f.driver_ref) AS INTEGER) AS sort_order
FROM results_fact f JOIN newest n ON n.season = f.season AND n."round" = f."round" AND n.driver_ref = f.driver_ref
LEFT JOIN dim_driver d ON d.driver_ref = f.driver_ref
LEFT JOIN dim_constructor c ON c.constructor_ref = f.constructor_ref
WHERE f.fastest_lap_seconds IS NOT NULL
"""
