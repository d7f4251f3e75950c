-- Each qualifying entry with what was known before the session.
WITH q AS (
  SELECT q.*, c.circuitId, c.year, c.date, c.round, CASE WHEN position IS NOT NULL THEN CAST(position <= 10 AS INTEGER) END AS in_q3
  FROM qualifying q JOIN races c USING (raceId)),
rates AS (
  SELECT qualifyId, avg(in_q3) OVER (PARTITION BY driverId ORDER BY date, round, raceId, qualifyId ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS q3_rate FROM q),
standings AS (
  SELECT 'd' AS kind, driverStandingsId AS id, raceId, driverId AS who, points FROM driver_standings
  UNION ALL SELECT 'c', constructorStandingsId, raceId, constructorId, points FROM constructor_standings),
scored AS (
  SELECT s.*, c.date, c.round, points - coalesce(lag(points) OVER (PARTITION BY kind, who, c.year ORDER BY c.date, c.round, s.raceId, id), 0) AS won
  FROM standings s JOIN races c USING (raceId)),
forms AS (
  SELECT *, sum(won) OVER (PARTITION BY kind, who ORDER BY date, round, raceId, id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS form FROM scored
  QUALIFY row_number() OVER (PARTITION BY kind, raceId, who ORDER BY id) = 1),
seasons AS (SELECT min(year) AS a, max(year) AS b FROM q WHERE year < 2022)
SELECT q.qualifyId, q.raceId, q.driverId, q.constructorId, q.circuitId, q.year, q.in_q3, r.q3_rate, d.form AS driver_form, t.form AS constructor_form,
       CASE WHEN b > a THEN (q.year - a) / CAST(b - a AS DOUBLE) END AS season_norm
FROM q CROSS JOIN seasons LEFT JOIN rates r USING (qualifyId)
LEFT JOIN forms d ON d.kind = 'd' AND d.raceId = q.raceId AND d.who = q.driverId
LEFT JOIN forms t ON t.kind = 'c' AND t.raceId = q.raceId AND t.who = q.constructorId
