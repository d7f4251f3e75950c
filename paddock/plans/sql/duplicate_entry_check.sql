-- Race and driver pairs with more than one results row.
SELECT raceId, driverId, count(*) AS result_rows FROM results
WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY raceId, driverId HAVING count(*) >= 2
