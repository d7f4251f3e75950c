-- Slope of lap time against lap for each stint.
WITH l AS (
  SELECT raceId, driverId, lap, min(coalesce(milliseconds, CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(time, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(time, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(time, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END)) AS ms
  FROM lap_times GROUP BY ALL HAVING ms IS NOT NULL),
p AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
s AS (
  SELECT l.*, EXISTS (SELECT 1 FROM p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap = l.lap) AS pit,
         CAST(1 + (SELECT count(*) FROM p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap < l.lap) AS INTEGER) AS stint
  FROM l WHERE raceId IN (SELECT raceId FROM pit_stops)),
t AS (
  SELECT raceId, driverId, stint, min(lap) AS first_lap, count(*) AS laps,
         CASE WHEN count(*) > 1 THEN regr_slope(ms, lap) END AS slope_ms
  FROM s WHERE NOT pit AND lap <> 1 GROUP BY ALL)
SELECT * FROM t
