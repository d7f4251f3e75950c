-- Lap events: event time from race start plus cumulative lap time; pit flag.
WITH l AS (
  SELECT raceId, driverId, lap, min(coalesce(milliseconds, CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(time, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(time, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(time, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END)) AS lap_time_ms
  FROM lap_times WHERE coalesce(milliseconds, CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(time, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(time, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(time, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END) IS NOT NULL GROUP BY 1, 2, 3),
st AS (
  SELECT raceId, epoch_ms(CAST(date AS TIMESTAMP)) + (CAST(split_part(time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(time, ':', 2) AS BIGINT) * 60 + CAST(split_part(time, ':', 3) AS BIGINT)) * 1000 AS start_ms
  FROM races WHERE date IS NOT NULL AND regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')),
ev AS (
  SELECT l.raceId, l.driverId, l.lap, l.lap_time_ms,
         CAST(sum(l.lap_time_ms) OVER (PARTITION BY l.raceId, l.driverId ORDER BY l.lap) AS BIGINT) AS cumulative_ms, st.start_ms,
         EXISTS (SELECT 1 FROM pit_stops p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap = l.lap) AS pit_flag
  FROM l JOIN st ON st.raceId = l.raceId),
events AS (
  SELECT raceId, driverId, lap, lap_time_ms, cumulative_ms, make_timestamp((start_ms + cumulative_ms) * 1000) AS lap_timestamp, pit_flag FROM ev)
SELECT * FROM events
