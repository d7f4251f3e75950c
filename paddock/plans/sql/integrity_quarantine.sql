-- Rejected results rows with the first failed key rule.
SELECT resultId, CASE WHEN raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) THEN 'race'
                      WHEN driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL) THEN 'driver'
                      WHEN constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL) THEN 'constructor'
                 END AS failed_check
FROM results
WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
   OR driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
   OR constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
