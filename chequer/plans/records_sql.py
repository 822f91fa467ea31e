"""Reference SQL (DuckDB dialect) for driver records, corrections, the standings recount and race traces."""

from __future__ import annotations

from chequer.operators.dimensions_sql import BUILD_DIM_DRIVER_SQL
from chequer.operators.facts_sql import (
    LOAD_CONSTRUCTOR_STANDINGS_SQL,
    LOAD_DRIVER_STANDINGS_SQL,
    LOAD_LAPS_SQL,
    LOAD_PIT_STOPS_SQL,
    LOAD_RACE_RESULTS_SQL,
)

# Performance figures per driver, with exact decimal means.
DRIVER_KPIS_SQL = f"""
WITH R AS ({LOAD_RACE_RESULTS_SQL}), D AS ({BUILD_DIM_DRIVER_SQL}),
k AS (
  SELECT driver_ref, count(*) AS n, count(position) AS known, count(*) FILTER (position = 1) AS wins,
         count(*) FILTER (position <= 3) AS podiums, count(*) FILTER (grid = 1) AS poles,
         sum(CAST(points AS DECIMAL(18, 2))) AS points, sum(position) AS places,
         sum(grid) FILTER (grid <> 0) AS grids, count(*) FILTER (grid <> 0) AS started,
         sum(position_gain) AS gains, count(position_gain) AS gained
  FROM R GROUP BY driver_ref),
pct AS (SELECT *, 10000 * wins AS w, 10000 * podiums AS p, 10000 * poles AS g, 10000 * (n - known) AS d, 10000 * known AS f FROM k)
SELECT driver_ref, full_name, coalesce(n, 0) AS races,
       CASE WHEN known > 0 THEN (2 * w + n) // (2 * n) / 100.0 END AS win_pct,
       CASE WHEN known > 0 THEN (2 * p + n) // (2 * n) / 100.0 END AS podium_pct,
       (2 * g + n) // (2 * n) / 100.0 AS pole_pct, (2 * d + n) // (2 * n) / 100.0 AS dnf_pct,
       (2 * f + n) // (2 * n) / 100.0 AS reliability_pct,
       (CAST(200 * points AS BIGINT) + n) // (2 * n) / 100.0 AS points_per_race,
       (200 * places + known) // nullif(2 * known, 0) / 100.0 AS avg_finish,
       (200 * grids + started) // nullif(2 * started, 0) / 100.0 AS avg_grid,
       sign(gains) * ((200 * abs(gains) + gained) // nullif(2 * gained, 0)) / 100.0 AS avg_position_gain
FROM D LEFT JOIN pct USING (driver_ref)
"""

# Longest streaks by the difference of two row numbers.
DRIVER_STREAKS_SQL = f"""
WITH R AS ({LOAD_RACE_RESULTS_SQL}),
starts AS (SELECT *, row_number() OVER (PARTITION BY driver_ref ORDER BY season, "round") AS k,
                  count(*) OVER (PARTITION BY driver_ref) AS n FROM R),
fit AS (
  SELECT 'win' AS streak, * FROM starts WHERE position = 1 UNION ALL
  SELECT 'podium', * FROM starts WHERE position <= 3 UNION ALL
  SELECT 'points', * FROM starts WHERE points > 0 UNION ALL
  SELECT 'finish', * FROM starts WHERE position IS NOT NULL),
island AS (SELECT *, k - row_number() OVER (PARTITION BY driver_ref, streak ORDER BY k) AS i FROM fit),
runs AS (SELECT driver_ref, streak, count(*) AS length, min(k) AS a, max(k) AS z, any_value(n) AS n FROM island GROUP BY driver_ref, streak, i),
best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY driver_ref, streak ORDER BY length DESC, a) = 1)
SELECT b.driver_ref, streak, length, f.season AS first_season, f."round" AS first_round,
       l.season AS last_season, l."round" AS last_round, z = b.n AS running
FROM best b JOIN starts f ON f.driver_ref = b.driver_ref AND f.k = a JOIN starts l ON l.driver_ref = b.driver_ref AND l.k = z
"""

# Standings against running totals; a missing standing has null points.
STANDINGS_CHECK_SQL = f"""
WITH R AS ({LOAD_RACE_RESULTS_SQL}), DS AS ({LOAD_DRIVER_STANDINGS_SQL}), CS AS ({LOAD_CONSTRUCTOR_STANDINGS_SQL}),
s AS (SELECT 'driver' AS kind, season, "round", driver_ref AS ref, points, wins FROM DS WHERE "round" <> 0 UNION ALL
      SELECT 'constructor', season, "round", constructor_ref, points, wins FROM CS WHERE "round" <> 0),
scored AS (SELECT 'driver' AS kind, season, "round", driver_ref AS ref, points, position FROM R UNION ALL
      SELECT 'constructor', season, "round", constructor_ref, points, position FROM R),
asked AS (SELECT kind, season, "round", ref FROM s UNION
          SELECT kind, season, "round", ref FROM (SELECT DISTINCT kind, season, "round" FROM s) JOIN (SELECT DISTINCT kind, season, ref FROM scored) USING (kind, season)),
counted AS (
  SELECT a.kind, a.season, a."round", a.ref, CAST(coalesce(sum(CAST(c.points AS DECIMAL(18, 2))), 0) AS DOUBLE) AS counted_points,
         count(*) FILTER (c.position = 1) AS counted_wins
  FROM asked a LEFT JOIN scored c ON c.kind = a.kind AND c.season = a.season AND c.ref = a.ref AND c."round" <= a."round" GROUP BY ALL)
SELECT kind, season, "round", ref, s.points, counted_points, s.wins, counted_wins
FROM counted LEFT JOIN s USING (kind, season, "round", ref)
WHERE CASE WHEN s.points IS NULL THEN counted_points > 0 ELSE s.points <> counted_points OR s.wins <> counted_wins END
"""

# Race trace by self-joins on lap and place.
RACE_GAPS_SQL = f"""
WITH L AS ({LOAD_LAPS_SQL}),
e AS (SELECT a.season, a."round", a.driver_ref, a.lap, any_value(a.position) AS position,
             CASE WHEN count(b.lap_milliseconds) = a.lap THEN sum(b.lap_milliseconds) END AS elapsed_ms
      FROM L a JOIN L b ON b.season = a.season AND b."round" = a."round" AND b.driver_ref = a.driver_ref AND b.lap <= a.lap
      GROUP BY a.season, a."round", a.driver_ref, a.lap),
held AS (SELECT season, "round", lap, position, max(elapsed_ms) AS ms FROM e WHERE position IS NOT NULL GROUP BY ALL HAVING count(*) = 1)
SELECT e.season, e."round", driver_ref, e.lap, e.position, elapsed_ms, elapsed_ms - f.ms AS gap_ms, elapsed_ms - n.ms AS interval_ms
FROM e LEFT JOIN held f ON f.season = e.season AND f."round" = e."round" AND f.lap = e.lap AND f.position = 1
LEFT JOIN held n ON n.season = e.season AND n."round" = e."round" AND n.lap = e.lap AND n.position = e.position - 1 AND e.position > 1
"""

# Undercut attempts with correlated lookups of stops, places and lap times.
UNDERCUTS_SQL = f"""
WITH L AS ({LOAD_LAPS_SQL}), P AS ({LOAD_PIT_STOPS_SQL}),
s AS (SELECT DISTINCT season, "round", driver_ref, lap FROM P),
tries AS (
  SELECT s.season, s."round", s.driver_ref, s.lap AS stop_lap, b.driver_ref AS rival_ref,
         (SELECT min(x.lap) FROM s x WHERE x.season = s.season AND x."round" = s."round" AND x.driver_ref = b.driver_ref AND x.lap >= s.lap) AS rival_stop_lap
  FROM s JOIN L a ON a.season = s.season AND a."round" = s."round" AND a.driver_ref = s.driver_ref AND a.lap = s.lap - 1
  JOIN L b ON b.season = s.season AND b."round" = s."round" AND b.lap = s.lap - 1 AND b.position > 0 AND b.position = a.position - 1),
t AS (SELECT * FROM tries WHERE rival_stop_lap - stop_lap BETWEEN 1 AND 5),
sums AS (
  SELECT t.season, t."round", t.driver_ref, stop_lap, rival_ref, L.driver_ref AS who, sum(lap_milliseconds) AS ms, count(lap_milliseconds) AS n,
         max(position) FILTER (lap = rival_stop_lap + 1 AND position > 0) AS place
  FROM t JOIN L ON L.season = t.season AND L."round" = t."round" AND L.driver_ref IN (t.driver_ref, rival_ref) AND lap BETWEEN stop_lap AND rival_stop_lap + 1
  GROUP BY ALL)
SELECT t.*, a.place < b.place AS won,
       CASE WHEN a.n = rival_stop_lap - t.stop_lap + 2 AND b.n = a.n THEN b.ms - a.ms END AS time_gained_ms
FROM t LEFT JOIN sums a ON a.season = t.season AND a."round" = t."round" AND a.driver_ref = t.driver_ref AND a.stop_lap = t.stop_lap AND a.rival_ref = t.rival_ref AND a.who = t.driver_ref
LEFT JOIN sums b ON b.season = t.season AND b."round" = t."round" AND b.driver_ref = t.driver_ref AND b.stop_lap = t.stop_lap AND b.rival_ref = t.rival_ref AND b.who = t.rival_ref
"""
