-- Cost of 0 to 3 stops at each circuit.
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
  FROM s WHERE NOT pit AND lap <> 1 GROUP BY ALL),
wear AS (SELECT circuitId, median(slope_ms) AS slope_ms FROM t JOIN races USING (raceId) WHERE slope_ms IS NOT NULL GROUP BY ALL),
usual AS (SELECT raceId, driverId, avg(ms) AS mean_ms FROM s WHERE NOT pit AND lap <> 1 GROUP BY ALL),
loss AS (
  SELECT circuitId, median(ms - mean_ms) AS loss_ms
  FROM s JOIN usual USING (raceId, driverId) JOIN races USING (raceId) WHERE pit GROUP BY ALL),
length AS (
  SELECT circuitId, race_laps FROM (
    SELECT circuitId, max(lap) AS race_laps, row_number() OVER (PARTITION BY circuitId ORDER BY date DESC, round DESC, raceId DESC) AS place
    FROM s JOIN races USING (raceId) GROUP BY circuitId, raceId, date, round) WHERE place = 1),
plan AS (
  SELECT circuitId, stops, race_laps, slope_ms, loss_ms,
         stops * loss_ms + slope_ms * race_laps * (race_laps / (stops + 1) - 1) / 2 AS cost_ms
  FROM wear JOIN loss USING (circuitId) JOIN length USING (circuitId), (SELECT unnest([0, 1, 2, 3]) AS stops))
SELECT *, row_number() OVER (PARTITION BY circuitId ORDER BY cost_ms, stops) = 1 AS is_best FROM plan
