-- Best qualifying time against fastest race lap per race and driver.
WITH q AS (
  SELECT raceId, driverId, arg_min(least(CASE WHEN regexp_full_match(q1, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q1, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q1, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q1, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END, CASE WHEN regexp_full_match(q2, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q2, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q2, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q2, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END, CASE WHEN regexp_full_match(q3, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q3, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q3, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q3, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END), qualifyId) AS best_qualifying_ms
  FROM qualifying WHERE least(CASE WHEN regexp_full_match(q1, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q1, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q1, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q1, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END, CASE WHEN regexp_full_match(q2, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q2, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q2, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q2, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END, CASE WHEN regexp_full_match(q3, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q3, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q3, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q3, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END) IS NOT NULL GROUP BY 1, 2),
l AS (
  SELECT raceId, driverId, min(coalesce(milliseconds, CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(time, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(time, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(time, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END)) AS fastest_lap_ms
  FROM lap_times WHERE coalesce(milliseconds, CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(time, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(time, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(time, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END) IS NOT NULL GROUP BY 1, 2)
SELECT q.raceId, q.driverId, q.best_qualifying_ms, l.fastest_lap_ms, l.fastest_lap_ms - q.best_qualifying_ms AS pace_delta_ms
FROM q JOIN l ON q.raceId = l.raceId AND q.driverId = l.driverId
