-- Classified top-three finish label.
SELECT resultId, raceId, driverId, CASE WHEN position BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS is_podium FROM results
