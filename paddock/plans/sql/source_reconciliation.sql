-- Disagreements of results rows with the same car's laps and qualifying entry.
WITH l AS (
  SELECT raceId, driverId, lap, min(coalesce(milliseconds, CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(time, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(time, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(time, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END)) AS ms FROM lap_times GROUP BY ALL),
r AS (SELECT *, CASE WHEN regexp_full_match(fastestLapTime, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(fastestLapTime, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(fastestLapTime, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(fastestLapTime, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END AS fastest_ms FROM results),
q AS (
  SELECT raceId, driverId, constructorId FROM qualifying WHERE qualifyId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY qualifyId, constructorId NULLS FIRST) = 1),
found AS (
  SELECT resultId, 'laps' AS check_name, laps AS result_value,
         coalesce((SELECT max(lap) FROM l WHERE l.raceId = r.raceId AND l.driverId = r.driverId), 0) AS source_value
  FROM r WHERE raceId IN (SELECT raceId FROM lap_times WHERE raceId IS NOT NULL)
  UNION ALL
  SELECT resultId, 'race_time', milliseconds, (SELECT sum(ms) FROM l WHERE l.raceId = r.raceId AND l.driverId = r.driverId AND lap > 0)
  FROM r WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.raceId = r.raceId AND l.driverId = r.driverId AND lap > r.laps AND ms IS NOT NULL)
    AND laps = (SELECT count(*) FROM l WHERE l.raceId = r.raceId AND l.driverId = r.driverId AND lap BETWEEN 1 AND r.laps AND ms IS NOT NULL)
  UNION ALL
  SELECT resultId, 'fastest_lap', fastest_ms, (SELECT min(ms) FROM l WHERE l.raceId = r.raceId AND l.driverId = r.driverId) FROM r
  UNION ALL
  SELECT resultId, 'constructor', r.constructorId, q.constructorId FROM r JOIN q USING (raceId, driverId))
SELECT resultId, check_name, CAST(result_value AS BIGINT) AS result_value, CAST(source_value AS BIGINT) AS source_value
FROM found WHERE result_value <> source_value
