-- Points per race from season-to-date standings and their sum over the three previous races.
WITH x AS (
  SELECT s.driverStandingsId, s.raceId, s.driverId, ra.year, ra.date, ra.round,
         s.points - coalesce(lag(s.points) OVER (PARTITION BY s.driverId, ra.year ORDER BY ra.date, ra.round, s.raceId, s.driverStandingsId), 0) AS race_points
  FROM driver_standings s JOIN races ra ON s.raceId = ra.raceId)
SELECT driverStandingsId, raceId, driverId, race_points,
       sum(race_points) OVER (PARTITION BY driverId ORDER BY date, round, raceId, driverStandingsId ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS points_form
FROM x
