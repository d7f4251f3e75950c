-- Degree and triangles per driver in the teammate graph (brute force).
WITH s AS (SELECT DISTINCT r.driverId, r.constructorId, ra.year FROM results r JOIN races ra ON r.raceId = ra.raceId
           WHERE r.constructorId IS NOT NULL),
e AS (SELECT DISTINCT a.driverId AS u, b.driverId AS v FROM s a JOIN s b
        ON a.constructorId = b.constructorId AND a.year = b.year AND a.driverId <> b.driverId),
deg AS (SELECT u AS driverId, count(*) AS degree FROM e GROUP BY u),
tri AS (SELECT e1.u AS driverId, count(*) / 2 AS triangles
        FROM e e1 JOIN e e2 ON e1.u = e2.u AND e1.v < e2.v JOIN e e3 ON e3.u = e1.v AND e3.v = e2.v GROUP BY e1.u)
SELECT deg.driverId, degree, CAST(coalesce(tri.triangles * 2, 0) AS BIGINT) AS triangles
FROM deg LEFT JOIN tri ON tri.driverId = deg.driverId
