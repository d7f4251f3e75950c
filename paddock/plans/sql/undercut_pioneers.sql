-- Undercut attempts, successes and first success year per constructor.
WITH pos AS (SELECT raceId, driverId, lap, min(position) AS position FROM lap_times WHERE position > 0 GROUP BY 1, 2, 3),
pits AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
att AS (
  SELECT a.raceId, a.driverId AS a, a.lap AS p, pb.driverId AS b
  FROM pits a
  JOIN pos pa ON pa.raceId = a.raceId AND pa.driverId = a.driverId AND pa.lap = a.lap - 1
  JOIN pos pb ON pb.raceId = a.raceId AND pb.lap = a.lap - 1 AND pb.position = pa.position - 1
  WHERE pb.driverId <> a.driverId),
bq AS (
  SELECT att.raceId, att.a, att.p, att.b, min(bp.lap) AS q
  FROM att JOIN pits bp ON bp.raceId = att.raceId AND bp.driverId = att.b AND bp.lap > att.p
  GROUP BY 1, 2, 3, 4),
scored AS (
  SELECT bq.*, coalesce(xa.position < xb.position, false) AS success
  FROM bq
  LEFT JOIN pos xa ON xa.raceId = bq.raceId AND xa.driverId = bq.a AND xa.lap = bq.q + 1
  LEFT JOIN pos xb ON xb.raceId = bq.raceId AND xb.driverId = bq.b AND xb.lap = bq.q + 1
  WHERE bq.q <= bq.p + 3),
team AS (SELECT raceId, driverId, min(constructorId) AS constructorId FROM results GROUP BY 1, 2)
SELECT t.constructorId, count(*) AS attempts, count(*) FILTER (WHERE success) AS successes,
       min(ra.year) FILTER (WHERE success) AS first_success_year
FROM scored s JOIN team t ON t.raceId = s.raceId AND t.driverId = s.a
LEFT JOIN races ra ON ra.raceId = s.raceId
WHERE t.constructorId IS NOT NULL
GROUP BY t.constructorId
