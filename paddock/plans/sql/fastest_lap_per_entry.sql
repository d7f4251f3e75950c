-- Fastest lap per race and driver: earliest lap on a tie, then smallest time string.
WITH l AS (
  SELECT raceId, driverId, lap, time, coalesce(milliseconds, CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(time, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(time, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(time, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END) AS ms FROM lap_times)
SELECT raceId, driverId, lap AS fastest_lap_number, ms AS fastest_lap_ms, time AS fastest_lap_time
FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY ms, lap, time ASC NULLS LAST) AS rn
      FROM l WHERE ms IS NOT NULL)
WHERE rn = 1
