-- Rows landed per source table.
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
