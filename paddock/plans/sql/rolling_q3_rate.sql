-- Top-ten rate over the driver's five previous sessions.
SELECT q.qualifyId, q.raceId, q.driverId,
       avg(CASE WHEN q.position IS NULL THEN NULL WHEN q.position <= 10 THEN 1 ELSE 0 END) OVER (
         PARTITION BY q.driverId ORDER BY ra.date, ra.round, q.raceId, q.qualifyId
         ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS q3_rate
FROM qualifying q JOIN races ra ON q.raceId = ra.raceId
