-- Whether the faster qualifier or the car with the better median lap finished ahead, over all pairs of cars.
WITH l AS (
  SELECT raceId, driverId, lap, min(coalesce(milliseconds, CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(time, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(time, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(time, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END)) AS ms FROM lap_times GROUP BY ALL),
pace AS (SELECT raceId, driverId, median(ms) AS pace FROM l WHERE ms IS NOT NULL GROUP BY ALL),
sessions AS (SELECT raceId, driverId, unnest([q1, q2, q3]) AS time FROM qualifying),
quali AS (SELECT raceId, driverId, min(CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(time, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(time, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(time, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END) AS quali FROM sessions GROUP BY ALL),
finish AS (SELECT raceId, driverId, min(position) AS finish FROM results WHERE position IS NOT NULL GROUP BY ALL),
cars AS (
  SELECT raceId, circuitId, finish, quali, pace
  FROM finish JOIN quali USING (raceId, driverId) JOIN pace USING (raceId, driverId) JOIN (SELECT DISTINCT raceId, circuitId FROM races) USING (raceId)),
totals AS (
  SELECT a.circuitId, count(*) AS pairs, count_if(a.quali < b.quali) AS quali_right, count_if(a.pace < b.pace) AS pace_right
  FROM cars a JOIN cars b ON a.raceId = b.raceId AND a.circuitId IS NOT DISTINCT FROM b.circuitId AND a.finish < b.finish AND a.quali <> b.quali AND a.pace <> b.pace
  GROUP BY ALL)
SELECT circuitId, pairs, CAST(quali_right AS BIGINT) AS quali_right, CAST(pace_right AS BIGINT) AS pace_right,
       CASE WHEN quali_right > pace_right THEN 'qualifying' WHEN quali_right < pace_right THEN 'pace' ELSE 'equal' END AS decider
FROM totals
