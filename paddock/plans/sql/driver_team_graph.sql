-- One edge per driver, constructor and season.
SELECT 'd' || CAST(r.driverId AS VARCHAR) AS src, 'c' || CAST(r.constructorId AS VARCHAR) AS dst, ra.year AS season,
       count(*) AS starts, sum(r.points) AS points, count(*) FILTER (WHERE r.position = 1) AS wins
FROM results r JOIN races ra ON r.raceId = ra.raceId
WHERE r.constructorId IS NOT NULL AND r.driverId IN (SELECT driverId FROM drivers)
GROUP BY 1, 2, 3
