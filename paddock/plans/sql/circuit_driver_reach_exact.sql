-- Exact starts and distinct drivers per circuit (the bound for the approximate count).
SELECT ra.circuitId, count(*) AS starts, count(DISTINCT r.driverId) AS drivers
FROM results r JOIN races ra ON r.raceId = ra.raceId GROUP BY 1
