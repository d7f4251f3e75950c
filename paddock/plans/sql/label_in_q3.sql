-- Top-ten qualifying label (cutoff 10).
SELECT qualifyId, raceId, driverId, CASE WHEN position IS NULL THEN NULL WHEN position <= 10 THEN 1 ELSE 0 END AS in_q3
FROM qualifying
