-- Places won and lost at the start, on track and around pit stops, by comparing all pairs of cars.
WITH p AS (
  SELECT raceId, driverId, lap, min(position) AS position FROM lap_times
  WHERE position > 0 AND raceId IN (SELECT raceId FROM pit_stops WHERE raceId IS NOT NULL) GROUP BY ALL),
m AS (
  SELECT n.raceId, n.driverId, n.lap, n.position AS now, b.position AS before,
         EXISTS (SELECT 1 FROM pit_stops s WHERE s.raceId = n.raceId AND s.driverId = n.driverId AND s.lap IN (n.lap, n.lap - 1)) AS stopped
  FROM p n JOIN p b ON b.raceId = n.raceId AND b.driverId = n.driverId AND b.lap = n.lap - 1),
passes AS (
  SELECT a.raceId, a.driverId AS winner, b.driverId AS loser, a.stopped OR b.stopped AS around_stop
  FROM m a JOIN m b ON a.raceId = b.raceId AND a.lap = b.lap AND a.before > b.before AND a.now < b.now),
sides AS (
  SELECT raceId, winner AS driverId, around_stop, 1 AS gained, 0 AS lost FROM passes
  UNION ALL SELECT raceId, loser, around_stop, 0, 1 FROM passes),
totals AS (
  SELECT raceId, driverId, sum(gained) FILTER (NOT around_stop) AS tg, sum(lost) FILTER (NOT around_stop) AS tl,
         sum(gained) FILTER (around_stop) AS sg, sum(lost) FILTER (around_stop) AS sl
  FROM sides GROUP BY ALL),
grid AS (SELECT raceId, driverId, min(grid) AS grid FROM results WHERE grid > 0 GROUP BY ALL),
cars AS (SELECT raceId, driverId, min(position) FILTER (lap = 1) AS first FROM p GROUP BY ALL)
SELECT raceId, driverId, CAST(grid - first AS INTEGER) AS start_gain,
       CAST(coalesce(tg, 0) AS BIGINT) AS track_gained, CAST(coalesce(tl, 0) AS BIGINT) AS track_lost,
       CAST(coalesce(sg, 0) AS BIGINT) AS stop_gained, CAST(coalesce(sl, 0) AS BIGINT) AS stop_lost
FROM cars LEFT JOIN totals USING (raceId, driverId) LEFT JOIN grid USING (raceId, driverId)
