-- Rows per written table and layer.
SELECT 'bronze' AS layer, * FROM (
SELECT 'circuits' AS table_name, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'constructors' AS table_name, count(*) AS row_count FROM constructors
UNION ALL
SELECT 'drivers' AS table_name, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'finish_status' AS table_name, count(*) AS row_count FROM finish_status
UNION ALL
SELECT 'constructor_lineage' AS table_name, count(*) AS row_count FROM constructor_lineage
UNION ALL
SELECT 'races' AS table_name, count(*) AS row_count FROM races
UNION ALL
SELECT 'results' AS table_name, count(*) AS row_count FROM results
UNION ALL
SELECT 'qualifying' AS table_name, count(*) AS row_count FROM qualifying
UNION ALL
SELECT 'lap_times' AS table_name, count(*) AS row_count FROM lap_times
UNION ALL
SELECT 'pit_stops' AS table_name, count(*) AS row_count FROM pit_stops
UNION ALL
SELECT 'driver_standings' AS table_name, count(*) AS row_count FROM driver_standings
UNION ALL
SELECT 'constructor_standings' AS table_name, count(*) AS row_count FROM constructor_standings
)
UNION ALL
SELECT 'silver', * FROM (
SELECT 'circuits' AS table_name, count(*) AS row_count FROM circuits
UNION ALL
SELECT 'constructors' AS table_name, count(*) AS row_count FROM constructors
UNION ALL
SELECT 'drivers' AS table_name, count(*) AS row_count FROM drivers
UNION ALL
SELECT 'finish_status' AS table_name, count(*) AS row_count FROM finish_status
UNION ALL
SELECT 'constructor_lineage' AS table_name, count(*) AS row_count FROM constructor_lineage
UNION ALL
SELECT 'races' AS table_name, count(*) AS row_count FROM races
UNION ALL
SELECT 'results' AS table_name, count(*) AS row_count FROM results
UNION ALL
SELECT 'qualifying' AS table_name, count(*) AS row_count FROM qualifying
UNION ALL
SELECT 'lap_times' AS table_name, count(*) AS row_count FROM (SELECT * FROM lap_times WHERE coalesce(milliseconds, CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(time, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(time, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(time, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END) IS NOT NULL)
UNION ALL
SELECT 'pit_stops' AS table_name, count(*) AS row_count FROM pit_stops
UNION ALL
SELECT 'driver_standings' AS table_name, count(*) AS row_count FROM driver_standings
UNION ALL
SELECT 'constructor_standings' AS table_name, count(*) AS row_count FROM constructor_standings
)
UNION ALL
SELECT 'gold', * FROM (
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
)
