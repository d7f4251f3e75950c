-- Lap keys sent more than once and their number of distinct versions.
SELECT raceId, driverId, lap, count(*) AS lap_rows,
       count(DISTINCT (position, time, milliseconds)) AS versions
FROM lap_times GROUP BY raceId, driverId, lap HAVING count(*) >= 2
