-- Home and away mean points per driver with Welch's t.
WITH m(nat, home) AS (VALUES ('aldorian', 'aldoria'), ('brevanian', 'brevania'), ('calveran', 'calvera'),
  ('dorslander', 'dorsland'), ('estmarker', 'estmark'), ('fenwyrish', 'fenwyr'), ('galdovan', 'galdova'),
  ('hestrian', 'hestria'), ('isolandic', 'isoland'), ('jarvonian', 'jarvonia'), ('korvethi', 'korveth'),
  ('lunescan', 'lunesca')),
rows AS (
  SELECT r.driverId, r.points, m.home = lower(trim(ci.country)) AS is_home
  FROM results r JOIN races ra ON r.raceId = ra.raceId
  JOIN circuits ci ON ci.circuitId = ra.circuitId
  JOIN drivers d ON d.driverId = r.driverId
  JOIN m ON m.nat = lower(trim(d.nationality))
  WHERE lower(trim(ci.country)) IN (SELECT home FROM m)),
s AS (
  SELECT driverId, count(*) FILTER (WHERE is_home) AS home_starts, count(*) FILTER (WHERE NOT is_home) AS away_starts,
         avg(points) FILTER (WHERE is_home) AS home_avg, avg(points) FILTER (WHERE NOT is_home) AS away_avg,
         var_samp(points) FILTER (WHERE is_home) AS vh, var_samp(points) FILTER (WHERE NOT is_home) AS va
  FROM rows GROUP BY driverId)
SELECT driverId, home_starts, away_starts, home_avg, away_avg,
       CASE WHEN home_starts >= 2 AND away_starts >= 2 AND sqrt(vh / home_starts + va / away_starts) <> 0
            THEN (home_avg - away_avg) / sqrt(vh / home_starts + va / away_starts) END AS welch_t
FROM s
