-- Each result enriched by left joins; repeated matches multiply rows.
WITH r AS (
  SELECT *, coalesce(position, positionOrder) AS pos_filled,
         coalesce(milliseconds, CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(time, ':', 1) AS HUGEINT) * 3600000 + CAST(split_part(time, ':', 2) AS INTEGER) * 60000 + CAST(substr(split_part(time, ':', 3), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(time, ':', 3), 4, 3) AS INTEGER) AS INTEGER) END) AS race_duration_ms, CASE WHEN regexp_full_match(fastestLapTime, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(fastestLapTime, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(fastestLapTime, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(fastestLapTime, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END AS fastest_lap_ms
  FROM results),
q AS (
  SELECT raceId, driverId, position AS qualifying_position, CASE WHEN regexp_full_match(q1, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q1, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q1, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q1, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END AS q1_ms, CASE WHEN regexp_full_match(q2, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q2, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q2, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q2, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END AS q2_ms,
         CASE WHEN regexp_full_match(q3, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q3, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q3, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q3, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END AS q3_ms, least(CASE WHEN regexp_full_match(q1, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q1, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q1, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q1, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END, CASE WHEN regexp_full_match(q2, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q2, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q2, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q2, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END, CASE WHEN regexp_full_match(q3, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q3, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q3, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q3, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END) AS best_qualifying_ms
  FROM qualifying),
p AS (
  SELECT raceId, driverId, count(stop) AS pit_stop_count, CAST(sum(milliseconds) AS BIGINT) AS total_pit_stop_ms,
         avg(milliseconds) AS avg_pit_stop_ms
  FROM pit_stops GROUP BY raceId, driverId)
SELECT r.raceId, ra.year, ra.round, ra.name AS race_name, ra.date, ra.circuitId, r.driverId, r.constructorId,
       r.grid, r.pos_filled AS position, r.positionOrder, r.points, r.laps, r.race_duration_ms, r.fastestLap,
       r.fastest_lap_ms, r.fastestLapSpeed, r.statusId, s.status, q.qualifying_position, q.q1_ms, q.q2_ms, q.q3_ms,
       q.best_qualifying_ms, ds.points AS driver_championship_points, ds.position AS driver_championship_position,
       ds.wins AS driver_wins_to_date, cs.points AS constructor_championship_points,
       cs.position AS constructor_championship_position, cs.wins AS constructor_wins_to_date,
       coalesce(p.pit_stop_count, 0) AS pit_stop_count, p.total_pit_stop_ms, p.avg_pit_stop_ms,
       r.position IS NULL AS position_was_missing, r.time IS NULL AS time_was_missing,
       r.milliseconds IS NULL AS milliseconds_was_missing
FROM r
LEFT JOIN races ra ON r.raceId = ra.raceId
LEFT JOIN q ON r.raceId = q.raceId AND r.driverId = q.driverId
LEFT JOIN driver_standings ds ON r.raceId = ds.raceId AND r.driverId = ds.driverId
LEFT JOIN constructor_standings cs ON r.raceId = cs.raceId AND r.constructorId = cs.constructorId
LEFT JOIN p ON r.raceId = p.raceId AND r.driverId = p.driverId
LEFT JOIN finish_status s ON r.statusId = s.statusId
