-- Constructor pairs ranked by drivers in common.
WITH s AS (SELECT DISTINCT r.driverId, r.constructorId FROM results r JOIN races ra ON r.raceId = ra.raceId
           WHERE r.constructorId IS NOT NULL),
p AS (SELECT a.constructorId AS c1, b.constructorId AS c2, count(*) AS shared_drivers
      FROM s a JOIN s b ON a.driverId = b.driverId AND a.constructorId < b.constructorId GROUP BY 1, 2)
SELECT c1, c2, shared_drivers, CAST(rank() OVER (ORDER BY shared_drivers DESC) AS INTEGER) AS pair_rank FROM p
