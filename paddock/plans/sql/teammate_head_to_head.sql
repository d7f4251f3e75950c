-- Pairs of drivers in the same car, per season.
WITH e AS (
  SELECT year, raceId, constructorId, driverId, min(positionOrder) AS finish, sum(points) AS points,
         (SELECT min(position) FROM qualifying q WHERE q.raceId = r.raceId AND q.driverId = r.driverId) AS quali
  FROM results r JOIN races USING (raceId) WHERE constructorId IS NOT NULL GROUP BY ALL)
SELECT a.year, a.constructorId, a.driverId AS d1, b.driverId AS d2, count(*) AS races,
       count(*) FILTER (a.finish < b.finish) AS d1_ahead, count(*) FILTER (b.finish < a.finish) AS d2_ahead,
       count(*) FILTER (a.quali < b.quali) AS d1_quali_ahead, count(*) FILTER (b.quali < a.quali) AS d2_quali_ahead,
       sum(a.points) AS d1_points, sum(b.points) AS d2_points
FROM e a JOIN e b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY ALL
