-- Stops per entry and mean stop time by decade.
WITH p AS (SELECT raceId, driverId, count(stop) AS stops, coalesce(sum(milliseconds), 0) AS stop_ms
           FROM pit_stops GROUP BY 1, 2),
e AS (
  SELECT CAST(floor(ra.year / 10) * 10 AS INTEGER) AS decade, coalesce(p.stops, 0) AS stops,
         coalesce(p.stop_ms, 0) AS stop_ms
  FROM results r JOIN races ra ON r.raceId = ra.raceId
  LEFT JOIN p ON r.raceId = p.raceId AND r.driverId = p.driverId
  WHERE ra.year IS NOT NULL AND r.raceId IN (SELECT raceId FROM pit_stops)),
d AS (SELECT decade, count(*) AS entries, avg(stops) AS avg_stops,
             CASE WHEN sum(stops) > 0 THEN sum(stop_ms) / sum(stops) END AS avg_stop_ms
      FROM e GROUP BY decade)
SELECT decade, entries, avg_stops, avg_stop_ms, avg_stops - lag(avg_stops) OVER (ORDER BY decade) AS stops_change
FROM d
