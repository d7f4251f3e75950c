-- Each race entry with what was known before the race.
WITH r AS (
  SELECT r.*, c.circuitId, c.year, c.date, c.round FROM results r JOIN races c USING (raceId)),
q AS (
  SELECT *, CASE WHEN regexp_full_match(q1, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN CAST(split_part(q1, ':', 1) AS BIGINT) * 60000 + CAST(round(CAST(split_part(q1, ':', 2) AS DOUBLE) * 1000) AS BIGINT) END AS m1,
         CASE WHEN regexp_full_match(q2, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN CAST(split_part(q2, ':', 1) AS BIGINT) * 60000 + CAST(round(CAST(split_part(q2, ':', 2) AS DOUBLE) * 1000) AS BIGINT) END AS m2,
         CASE WHEN regexp_full_match(q3, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN CAST(split_part(q3, ':', 1) AS BIGINT) * 60000 + CAST(round(CAST(split_part(q3, ':', 2) AS DOUBLE) * 1000) AS BIGINT) END AS m3
  FROM qualifying),
gaps AS (
  SELECT raceId, driverId, qualifyId, position, least(m1, m2, m3) - min(least(m1, m2, m3)) OVER (PARTITION BY raceId) AS gap FROM q),
first_gap AS (SELECT * FROM gaps QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY qualifyId) = 1),
teams AS (
  SELECT raceId, constructorId, any_value(circuitId) AS circuitId, any_value(date) AS date, any_value(round) AS round,
         count(*) AS cars, count(*) FILTER (position BETWEEN 1 AND 3) AS podiums
  FROM r WHERE constructorId IS NOT NULL GROUP BY 1, 2),
rates AS (
  SELECT raceId, constructorId, sum(podiums) OVER w / sum(cars) OVER w AS rate FROM teams
  WINDOW w AS (PARTITION BY constructorId, circuitId ORDER BY date, round, raceId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
standings AS (SELECT s.*, c.year, c.date, c.round FROM driver_standings s JOIN races c USING (raceId)),
entries AS (
  SELECT raceId, driverId, lag(raceId) OVER (PARTITION BY driverId ORDER BY date, round, raceId) AS earlier
  FROM (SELECT DISTINCT raceId, driverId, date, round FROM r)),
stops AS (SELECT raceId, driverId, count(stop) AS n FROM pit_stops GROUP BY 1, 2)
SELECT r.resultId, r.raceId, r.driverId, r.constructorId, r.circuitId, r.year, CASE WHEN r.position BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS is_podium, r.grid,
       g.position AS qualifying_position, CAST(g.gap AS INTEGER) AS gap_best_ms, t.rate AS circuit_podium_rate,
       (SELECT arg_max(struct_pack(p := s.position), (s.date, s.round, s.raceId, s.driverStandingsId)) FROM standings s
        WHERE s.driverId = r.driverId AND s.year = r.year AND (s.date, s.round, s.raceId) < (r.date, r.round, r.raceId)).p AS pre_race_position,
       CASE WHEN e.earlier IS NOT NULL THEN coalesce(p.n, 0) END AS prior_pit_stops
FROM r LEFT JOIN first_gap g ON g.raceId = r.raceId AND g.driverId = r.driverId
LEFT JOIN rates t ON t.raceId = r.raceId AND t.constructorId = r.constructorId
LEFT JOIN entries e ON e.raceId = r.raceId AND e.driverId = r.driverId
LEFT JOIN stops p ON p.raceId = e.earlier AND p.driverId = r.driverId
