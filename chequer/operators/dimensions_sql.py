"""Reference SQL (DuckDB dialect) for the dimensions, used to test the Spark plans.

Written from the dimension rules, independently of the DataFrame code, over the
landed tables as views under their own names.
"""

from __future__ import annotations

from chequer.operators.facts_sql import _int, _num, _t


def _date(x: str) -> str:
    t = _t(x)
    return ("CAST(coalesce(" + ", ".join(f"try_strptime({t}, '{f}')"
                                         for f in ("%Y-%m-%d", "%d/%m/%Y", "%Y/%m/%d"))
            + ") AS DATE)")


def _title(x: str) -> str:
    """Slug to label: underscores to spaces, each word capitalised."""
    return (f"array_to_string(list_transform(string_split(replace({x}, '_', ' '), ' '), "
            f"lambda w: upper(w[1]) || lower(w[2:])), ' ')")


_RACE_FIRST = """
r_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY season, "round"
                                 ORDER BY fetched_at, fetch_id) AS rn
    FROM race_calendar) WHERE rn = 1
)"""

# Race dimension: the earliest listing of each (season, round).
BUILD_DIM_RACE_SQL = f"""
WITH {_RACE_FIRST}
SELECT season, "round", printf('%d-%02d', season, "round") AS race_ref,
       coalesce({_t('race_name')}, printf('%d Round %d', season, "round")) AS name,
       {_date('race_date')} AS date,
       CAST(strftime({_date('race_date')}, '%Y%m%d') AS INTEGER) AS date_id,
       {_t('circuit.circuit_ref')} AS circuit_ref, {_t('url')} AS url
FROM r_first
"""

# Date dimension: one row per distinct race date.
BUILD_DIM_DATE_SQL = f"""
WITH {_RACE_FIRST}, d AS (SELECT DISTINCT {_date('race_date')} AS full_date FROM r_first)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id, full_date,
       year(full_date) AS year, quarter(full_date) AS quarter, month(full_date) AS month,
       monthname(full_date) AS month_name, day(full_date) AS day,
       isodow(full_date) - 1 AS day_of_week, dayname(full_date) AS day_name,
       weekofyear(full_date) AS week_of_year, isodow(full_date) >= 6 AS is_weekend
FROM d WHERE full_date IS NOT NULL
"""

# Circuit dimension: the earliest listing of each circuit ref.
BUILD_DIM_CIRCUIT_SQL = f"""
WITH c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, {_t('circuit.circuit_ref')} AS ref,
           row_number() OVER (PARTITION BY {_t('circuit.circuit_ref')}
                              ORDER BY fetched_at, fetch_id, season, "round") AS rn
    FROM race_calendar) WHERE rn = 1 AND ref IS NOT NULL
)
SELECT ref AS circuit_ref,
       coalesce({_t('circuit.circuit_name')}, {_title('ref')}) AS name,
       {_t('circuit.location.locality')} AS location,
       {_t('circuit.location.country')} AS country,
       TRY_CAST(round({_num('circuit.location.lat')}, 6) AS DECIMAL(9,6)) AS latitude,
       TRY_CAST(round({_num('circuit.location.long')}, 6) AS DECIMAL(9,6)) AS longitude,
       TRY_CAST(round({_num('circuit.location.alt')}, 2) AS DECIMAL(8,2)) AS altitude,
       {_t('circuit.url')} AS url
FROM c
"""

# Constructor dimension: refs from every source, attributes of the earliest listing.
BUILD_DIM_CONSTRUCTOR_SQL = f"""
WITH refs AS (
  SELECT {_t('constructor_ref')} AS ref FROM team_records
  UNION SELECT {_t('constructor_ref')} FROM race_results
  UNION SELECT {_t('constructor_ref')} FROM qualifying_rows
  UNION SELECT {_t('constructor_ref')} FROM team_standings_rows
  UNION SELECT {_t('t.constructor_ref')} FROM (
    SELECT unnest(constructors) AS t FROM driver_standings_rows)
),
first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {_t('constructor_ref')} AS ref, {_t('name')} AS name,
           {_t('nationality')} AS nationality, {_t('url')} AS url,
           row_number() OVER (PARTITION BY {_t('constructor_ref')}
                              ORDER BY fetched_at, fetch_id) AS rn
    FROM team_records) WHERE rn = 1
)
SELECT r.ref AS constructor_ref, coalesce(f.name, {_title('r.ref')}) AS name,
       f.nationality, f.url
FROM refs r LEFT JOIN first f ON f.ref = r.ref
WHERE r.ref IS NOT NULL
"""


def _newest_value(expr: str) -> str:
    return (f"max_by({expr}, struct_pack(a := fetched_at, b := fetch_id)) "
            f"FILTER (WHERE {expr} IS NOT NULL)")


# Driver dimension: refs from every source; each attribute its newest non-null value.
BUILD_DIM_DRIVER_SQL = f"""
WITH refs AS (
  SELECT {_t('driver_ref')} AS ref FROM driver_records
  UNION SELECT {_t('driver_ref')} FROM race_results
  UNION SELECT {_t('driver_ref')} FROM qualifying_rows
  UNION SELECT {_t('driver_ref')} FROM driver_standings_rows
),
attrs AS (
  SELECT {_t('driver_ref')} AS ref,
         {_newest_value(_t('given_name'))} AS given,
         {_newest_value(_t('family_name'))} AS family,
         {_newest_value(_t('code'))} AS code,
         {_newest_value(_int('permanent_number'))} AS number,
         {_newest_value(_date('date_of_birth'))} AS date_of_birth,
         {_newest_value(_t('nationality'))} AS nationality,
         {_newest_value(_t('url'))} AS url
  FROM driver_records GROUP BY 1
),
named AS (
  SELECT r.ref, coalesce(a.given, a.family, {_title('r.ref')}) AS forename,
         coalesce(a.family, a.given, {_title('r.ref')}) AS surname,
         a.code, a.number, a.date_of_birth, a.nationality, a.url
  FROM refs r LEFT JOIN attrs a ON a.ref = r.ref WHERE r.ref IS NOT NULL
)
SELECT ref AS driver_ref, forename, surname, trim(forename || ' ' || surname) AS full_name,
       code, number, date_of_birth, nationality, url
FROM named
"""
