-- Stops, total and mean stop time per race and driver.
SELECT raceId, driverId, count(stop) AS pit_stop_count, CAST(sum(milliseconds) AS BIGINT) AS total_pit_stop_ms,
       avg(milliseconds) AS avg_pit_stop_ms
FROM pit_stops GROUP BY raceId, driverId
