-- Starts, mean finish and places gained by circuit, era and grid slot.
SELECT ra.circuitId, CASE WHEN ra.year < 1977 THEN 'pre-turbo' WHEN ra.year BETWEEN 1977 AND 1988 THEN 'turbo' WHEN ra.year BETWEEN 1989 AND 2005 THEN 'V10' WHEN ra.year BETWEEN 2006 AND 2013 THEN 'V8' ELSE 'hybrid' END AS era, r.grid, count(*) AS starts, avg(r.positionOrder) AS avg_finish,
       avg(r.grid - r.positionOrder) AS avg_gain
FROM results r JOIN races ra ON r.raceId = ra.raceId
WHERE r.grid > 0 GROUP BY 1, 2, 3
