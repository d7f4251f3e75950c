-- Points per race from season-to-date standings and their sum over the three previous races.
WITH x AS (
  SELECT s.constructorStandingsId, s.raceId, s.constructorId, ra.year, ra.date, ra.round,
         s.points - coalesce(lag(s.points) OVER (PARTITION BY s.constructorId, ra.year ORDER BY ra.date, ra.round, s.raceId, s.constructorStandingsId), 0) AS race_points
  FROM constructor_standings s JOIN races ra ON s.raceId = ra.raceId)
SELECT constructorStandingsId, raceId, constructorId, race_points,
       sum(race_points) OVER (PARTITION BY constructorId ORDER BY date, round, raceId, constructorStandingsId ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS points_form
FROM x
