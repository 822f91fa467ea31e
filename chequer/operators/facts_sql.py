"""Reference SQL (DuckDB dialect) for the results fact, used to test the Spark plan.

The SQL is written from the cleaning rules, independently of the DataFrame
code: landed tables are views under their own names, and the statement returns
the results fact columns.
"""

from __future__ import annotations


def _t(x: str) -> str:
    """Cleaned text: collapse white space, trim, null-like text to NULL."""
    c = f"trim(regexp_replace({x}, '\\s+', ' ', 'g'))"
    return (f"(CASE WHEN lower({c}) IN ('', 'null', 'n/a', '-', '\\n') THEN NULL "
            f"ELSE {c} END)")


def _num(x: str) -> str:
    t = _t(x)
    return (f"(CASE WHEN regexp_full_match({t}, "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def _int(x: str) -> str:
    return f"TRY_CAST(trunc({_num(x)}) AS INTEGER)"


def _lap_ms(t: str) -> str:
    """Lap-time text already cleaned: m:ss.SSS or plain seconds, in ms."""
    rx = "'([0-9]+):([0-9]{2})\\.([0-9]{1,3})'"
    clock = (f"(CAST(regexp_extract({t}, {rx}, 1) AS BIGINT) * 60000 + "
             f"CAST(regexp_extract({t}, {rx}, 2) AS BIGINT) * 1000 + "
             f"CAST(rpad(regexp_extract({t}, {rx}, 3), 3, '0') AS BIGINT))")
    plain = (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
             f"THEN CAST(round(CAST({t} AS DOUBLE) * 1000) AS BIGINT) END)")
    return f"(CASE WHEN regexp_full_match({t}, {rx}) THEN {clock} ELSE {plain} END)"


def _race_ms(t: str) -> str:
    whole = "'[+-]?[0-9]+'"
    num = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"
    p = [f"split_part({t}, ':', {i})" for i in (1, 2, 3)]

    def sec(x):
        return (f"(CASE WHEN regexp_full_match({x}, {num}) THEN "
                f"CAST(round(CAST({x} AS DOUBLE) * 1000) AS BIGINT) END)")

    def w(x):
        return f"(CASE WHEN regexp_full_match({x}, {whole}) THEN CAST({x} AS BIGINT) END)"

    n = f"len(string_split({t}, ':'))"
    js = f"json_extract_string(CASE WHEN starts_with({t}, '{{') THEN {t} END, '$.millis')"
    return (f"(CASE WHEN starts_with({t}, '{{') THEN TRY_CAST(trunc({_num(js)}) AS BIGINT) "
            f"WHEN {n} = 3 THEN {w(p[0])} * 3600000 + {w(p[1])} * 60000 + {sec(p[2])} "
            f"WHEN {n} = 2 THEN {w(p[0])} * 60000 + {sec(p[1])} "
            f"ELSE {sec(t)} END)")


QUOTE = "'"


def _fl_seconds(t: str) -> str:
    only_json = f"CASE WHEN starts_with({t}, '{{') THEN {t} END"
    ms_text = f"json_extract_string({only_json}, {QUOTE}$.milliseconds{QUOTE})"
    js_ms = f"TRY_CAST(trunc({_num(ms_text)}) AS BIGINT)"
    js_time = _t(f"json_extract_string({only_json}, '$.time')")
    ms = f"(CASE WHEN starts_with({t}, '{{') THEN {js_ms} ELSE {_lap_ms(t)} END)"
    text = f"(CASE WHEN starts_with({t}, '{{') THEN {js_time} ELSE {t} END)"
    return (f"(CASE WHEN {ms} IS NOT NULL AND {ms} <> 0 THEN round({ms} / 1000.0, 3) "
            f"ELSE round({_lap_ms(text)} / 1000.0, 3) END)")


def _landed_order(*columns: str) -> str:
    """Sort key over landed values: in turn, nulls first, text by code point."""
    return "[" + ", ".join(f"coalesce('1' || {c}, '')" for c in columns) + "]"


RESULT_ORDER = _landed_order(
    "driver_ref", "constructor_ref", "car_number", "grid", "position", "position_text", "points",
    "laps", "status", "race_time", "CASE WHEN fastest_lap IS NOT NULL THEN '' END",
    "fastest_lap.rank", "fastest_lap.lap", "fastest_lap.time", "fastest_lap.avg_speed")

RESULTS_FACT_CTE = f"""
cleaned AS (
  SELECT fetch_id, fetched_at, season, "round",
         {_t('driver_ref')} AS driver_ref,
         {_t('constructor_ref')} AS constructor_ref,
         {_int('grid')} AS g,
         {_int('position')} AS p,
         substr({_t('position_text')}, 1, 4) AS position_text,
         {_num('points')} AS pts,
         {_int('laps')} AS lp,
         {_t('status')} AS st,
         {_t('race_time')} AS rt,
         {_int('fastest_lap.rank')} AS fastest_lap_rank,
         {_t('fastest_lap.time')} AS flt,
         {_num('fastest_lap.avg_speed')} AS fl_speed,
         {RESULT_ORDER} AS landed_order
  FROM race_results
),
accepted AS (
  SELECT * FROM cleaned WHERE driver_ref IS NOT NULL AND constructor_ref IS NOT NULL
),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY season, "round", driver_ref
                                 ORDER BY fetched_at DESC, fetch_id DESC, landed_order) AS rn
    FROM accepted) WHERE rn = 1
),
results_fact AS (
  SELECT season, "round", driver_ref, constructor_ref,
         CASE WHEN g BETWEEN 0 AND 60 THEN g ELSE 0 END AS grid,
         CASE WHEN position_text IS NOT NULL AND NOT regexp_full_match(position_text, '[0-9]+')
              THEN NULL WHEN p BETWEEN 0 AND 60 THEN p END AS position,
         position_text,
         round(coalesce(pts, 0.0), 2) AS points,
         coalesce(lp, 0) AS laps,
         coalesce(st, CASE WHEN position_text IS NOT NULL
                            AND NOT regexp_full_match(position_text, '[0-9]+')
                           THEN 'Retired' ELSE 'Unknown' END) AS status,
         {_race_ms('rt')} AS time_milliseconds,
         fastest_lap_rank,
         {_fl_seconds('flt')} AS fastest_lap_seconds
  FROM newest
)"""

# The cleaned results fact: one row per (season, round, driver_ref).
LOAD_RACE_RESULTS_SQL = f"""
WITH {RESULTS_FACT_CTE}
SELECT season, "round", driver_ref, constructor_ref, grid, position, position_text, points,
       laps, status, time_milliseconds, fastest_lap_rank, fastest_lap_seconds,
       CASE WHEN grid > 0 AND position > 0 THEN grid - position END AS position_gain
FROM results_fact
"""

# Per-season totals of the results fact.
OLAP_DRILL_SEASON_SQL = f"""
WITH {RESULTS_FACT_CTE}
SELECT season, count(DISTINCT "round") AS races, count(*) AS entries,
       sum(CASE WHEN position = 1 THEN 1 WHEN position IS NULL THEN NULL ELSE 0 END) AS wins,
       round(sum(points), 2) AS points, round(avg(position), 2) AS avg_finish,
       count(*) FILTER (WHERE position IS NULL) AS dnfs
FROM results_fact GROUP BY season
"""

# Races whose results do not have exactly one winner.
WINNER_CHECK_SQL = f"""
WITH {RESULTS_FACT_CTE}
SELECT season, "round", count(*) FILTER (WHERE position = 1) AS winners, count(*) AS entries
FROM results_fact GROUP BY season, "round"
HAVING count(*) FILTER (WHERE position = 1) <> 1
"""

# Pole sitters that were classified, and how many of them won.
INSIGHT_POLE_CONVERSION_SQL = f"""
WITH {RESULTS_FACT_CTE}
SELECT count(*) AS poles, count(*) FILTER (WHERE position = 1) AS conversions,
       CASE WHEN count(*) > 0
            THEN round(100.0 * count(*) FILTER (WHERE position = 1) / count(*), 1) END
         AS conversion_pct
FROM results_fact WHERE grid = 1 AND position IS NOT NULL
"""


def _newest(source: str, key: str) -> str:
    """Rows of ``source`` that are the newest copy of their key (ties left open)."""
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM {source}) WHERE rn = 1")


QUALIFYING_FACT_CTE = f"""
q_clean AS (
  SELECT fetch_id, fetched_at, season, "round", {_t('driver_ref')} AS driver_ref,
         {_t('constructor_ref')} AS constructor_ref, {_int('position')} AS pos,
         {_t('q1')} AS t1, {_t('q2')} AS t2, {_t('q3')} AS t3
  FROM qualifying_rows
),
q_accepted AS (SELECT * FROM q_clean WHERE driver_ref IS NOT NULL AND pos BETWEEN 0 AND 60),
q_newest AS ({_newest('q_accepted', 'season, "round", driver_ref')})"""

# The cleaned qualifying fact.
LOAD_QUALIFYING_SQL = f"""
WITH {QUALIFYING_FACT_CTE}
SELECT season, "round", driver_ref, constructor_ref, pos AS position,
       substr(t1, 1, 16) AS q1, substr(t2, 1, 16) AS q2, substr(t3, 1, 16) AS q3,
       round({_lap_ms('t1')} / 1000.0, 3) AS q1_seconds,
       round({_lap_ms('t2')} / 1000.0, 3) AS q2_seconds,
       round({_lap_ms('t3')} / 1000.0, 3) AS q3_seconds
FROM q_newest
"""

PIT_FACT_CTE = f"""
p_clean AS (
  SELECT fetch_id, fetched_at, season, "round", {_t('driver_ref')} AS driver_ref,
         {_int('stop')} AS stop_number, {_int('lap')} AS lap,
         trim(split_part({_t('duration')}, '(', 1)) AS head
  FROM pit_rows WHERE season >= 2011
),
p_accepted AS (SELECT * FROM p_clean
               WHERE driver_ref IS NOT NULL AND stop_number IS NOT NULL AND lap IS NOT NULL),
p_newest AS ({_newest('p_accepted', 'season, "round", driver_ref, stop_number')}),
p_fact AS (
  SELECT p.season, p."round", p.driver_ref, p.stop_number, r.constructor_ref, p.lap,
         CAST(coalesce(round({_num('p.head')}, 3), round({_lap_ms('p.head')} / 1000.0, 3))
              AS DECIMAL(8,3)) AS duration
  FROM p_newest p JOIN results_fact r
    ON p.season = r.season AND p."round" = r."round" AND p.driver_ref = r.driver_ref
)"""

# The cleaned pit-stop fact (seasons from 2011), tied to the result's constructor.
LOAD_PIT_STOPS_SQL = f"""
WITH {RESULTS_FACT_CTE}, {PIT_FACT_CTE}
SELECT *, CAST(round(duration * 1000) AS INTEGER) AS duration_ms FROM p_fact
"""

LAP_FACT_CTE = f"""
l_clean AS (
  SELECT fetch_id, fetched_at, season, "round", {_t('driver_ref')} AS driver_ref,
         {_int('lap_number')} AS lap, {_int('position')} AS pos, {_t('lap_time')} AS lt
  FROM lap_timings WHERE season >= 2015
),
l_accepted AS (SELECT * FROM l_clean WHERE driver_ref IS NOT NULL AND lap >= 1),
l_newest AS ({_newest('l_accepted', 'season, "round", driver_ref, lap')})"""

# The cleaned lap fact (seasons from 2015), tied to the result's constructor.
LOAD_LAPS_SQL = f"""
WITH {RESULTS_FACT_CTE}, {LAP_FACT_CTE}
SELECT l.season, l."round", l.driver_ref, l.lap, r.constructor_ref,
       CASE WHEN l.pos BETWEEN 0 AND 60 THEN l.pos END AS position,
       substr(l.lt, 1, 16) AS lap_time, CAST({_lap_ms('l.lt')} AS INTEGER) AS lap_milliseconds
FROM l_newest l JOIN results_fact r
  ON l.season = r.season AND l."round" = r."round" AND l.driver_ref = r.driver_ref
"""


def _standings_sql(table: str, ref: str, extra: str) -> str:
    rnd = (f"coalesce(nullif({_int('list_round')}, 0), requested_round, 0)")
    return f"""
WITH s_clean AS (
  SELECT fetch_id, fetched_at, season, {rnd} AS "round", {_t(ref)} AS {ref},
         {_int('position')} AS pos, {_num('points')} AS pts, {_int('wins')} AS w{extra}
  FROM {table} WHERE season >= 1980
),
s_accepted AS (SELECT * FROM s_clean WHERE {ref} IS NOT NULL AND pos BETWEEN 0 AND 60),
s_newest AS ({_newest('s_accepted', f'season, "round", {ref}')})
SELECT season, "round", {ref}{', constructor_ref' if extra else ''},
       round(coalesce(pts, 0.0), 2) AS points, pos AS position, coalesce(w, 0) AS wins
FROM s_newest
"""


# The cleaned driver-standing fact (seasons from 1980); the team is the last one listed.
LOAD_DRIVER_STANDINGS_SQL = _standings_sql(
    "driver_standings_rows", "driver_ref",
    f",\n         CASE WHEN len(constructors) > 0 THEN "
    f"{_t('list_extract(constructors, -1).constructor_ref')} END AS constructor_ref")

# The cleaned constructor-standing fact (seasons from 1980).
LOAD_CONSTRUCTOR_STANDINGS_SQL = _standings_sql("team_standings_rows", "constructor_ref", "")
