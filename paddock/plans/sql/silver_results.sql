-- Results with flags, filled position and parsed durations.
SELECT resultId, raceId, driverId, constructorId, grid, coalesce(position, positionOrder) AS position, positionOrder,
       points, laps, time, milliseconds, fastestLap, fastestLapTime, statusId,
       coalesce(milliseconds, CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(time, ':', 1) AS HUGEINT) * 3600000 + CAST(split_part(time, ':', 2) AS INTEGER) * 60000 + CAST(substr(split_part(time, ':', 3), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(time, ':', 3), 4, 3) AS INTEGER) AS INTEGER) END) AS race_duration_ms,
       CASE WHEN regexp_full_match(fastestLapTime, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(fastestLapTime, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(fastestLapTime, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(fastestLapTime, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END AS fastest_lap_ms,
       position IS NULL AS position_was_missing, time IS NULL AS time_was_missing,
       milliseconds IS NULL AS milliseconds_was_missing, fastestLap IS NULL AS fastestLap_was_missing,
       rank IS NULL AS rank_was_missing, fastestLapTime IS NULL AS fastestLapTime_was_missing,
       fastestLapSpeed IS NULL AS fastestLapSpeed_was_missing
FROM results
