-- Podium share by grid slot and circuit.
SELECT ra.circuitId, r.grid, count(*) AS starts,
       count(*) FILTER (WHERE r.position BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (WHERE r.position BETWEEN 1 AND 3) / count(*) AS podium_rate
FROM results r JOIN races ra ON r.raceId = ra.raceId
WHERE r.grid > 0 GROUP BY 1, 2
