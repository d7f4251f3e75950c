-- Laps with one millisecond value each; rows with neither value dropped.
SELECT * FROM (
  SELECT raceId, driverId, lap, position, time, milliseconds,
         time IS NULL AS time_was_missing, milliseconds IS NULL AS milliseconds_was_missing,
         coalesce(milliseconds, CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(time, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(time, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(time, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END) AS lap_time_ms
  FROM lap_times) WHERE lap_time_ms IS NOT NULL
