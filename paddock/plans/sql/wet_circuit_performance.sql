-- Constructor points at wet circuits (1, 2, 3) against their season mean.
SELECT r.constructorId, ra.year,
       avg(r.points) FILTER (WHERE ra.circuitId IN (1, 2, 3)) AS wet_avg, avg(r.points) AS season_avg,
       avg(r.points) FILTER (WHERE ra.circuitId IN (1, 2, 3)) - avg(r.points) AS delta
FROM results r JOIN races ra ON r.raceId = ra.raceId
WHERE r.constructorId IS NOT NULL
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE ra.circuitId IN (1, 2, 3)) > 0
