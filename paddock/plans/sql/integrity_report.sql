-- Orphan counts across race, driver, constructor and qualifying keys.
SELECT 'results_without_race' AS "check", count(*) AS failed_rows FROM results r
  WHERE r.raceId IS NULL OR r.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'results_without_driver', count(*) FROM results r
  WHERE r.driverId IS NULL OR r.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'results_without_constructor', count(*) FROM results r
  WHERE r.constructorId IS NULL OR r.constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
UNION ALL
SELECT 'qualifying_without_result_key', count(*) FROM qualifying q
  WHERE NOT EXISTS (SELECT 1 FROM results r WHERE r.raceId = q.raceId AND r.driverId = q.driverId)
