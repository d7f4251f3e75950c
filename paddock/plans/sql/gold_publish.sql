-- Rows per Gold table: the fact multiplies on repeated join matches.
SELECT 'fact_race_result' AS table_name, count(*) AS row_count
FROM results r
LEFT JOIN races ra ON r.raceId = ra.raceId
LEFT JOIN qualifying q ON r.raceId = q.raceId AND r.driverId = q.driverId
LEFT JOIN driver_standings ds ON r.raceId = ds.raceId AND r.driverId = ds.driverId
LEFT JOIN constructor_standings cs ON r.raceId = cs.raceId AND r.constructorId = cs.constructorId
LEFT JOIN finish_status s ON r.statusId = s.statusId
UNION ALL SELECT 'dim_driver', count(*) FROM drivers
UNION ALL SELECT 'dim_constructor', count(*) FROM constructors
UNION ALL SELECT 'dim_circuit', count(*) FROM circuits
