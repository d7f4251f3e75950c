-- Circuits ranked by mean constructor points per race.
WITH t AS (
  SELECT r.raceId, r.constructorId, ra.circuitId, sum(r.points) AS total
  FROM results r JOIN races ra ON r.raceId = ra.raceId
  WHERE r.constructorId IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT circuitId, count(*) AS race_entries, avg(total) AS avg_points FROM t GROUP BY circuitId)
SELECT c.circuitId, ci.name AS circuit_name, race_entries, avg_points,
       CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS points_rank
FROM c LEFT JOIN circuits ci ON c.circuitId = ci.circuitId
