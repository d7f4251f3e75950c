-- Latest earlier standings of the same season before each race.
WITH r AS (SELECT r.resultId, r.raceId, r.driverId, ra.year, ra.date, ra.round FROM results r JOIN races ra ON r.raceId = ra.raceId),
s AS (SELECT ds.driverStandingsId, ds.driverId, ds.position, ds.points, ra.year, ra.date, ra.round, ds.raceId
      FROM driver_standings ds JOIN races ra ON ds.raceId = ra.raceId),
c AS (
  SELECT r.resultId, s.position, s.points,
         row_number() OVER (PARTITION BY r.resultId ORDER BY s.date DESC, s.round DESC, s.raceId DESC, s.driverStandingsId DESC) AS rn
  FROM r JOIN s ON s.driverId = r.driverId AND s.year = r.year
   AND (s.date, s.round, s.raceId) < (r.date, r.round, r.raceId))
SELECT r.resultId, r.raceId, r.driverId, c.position AS pre_race_position, c.points AS pre_race_points
FROM r LEFT JOIN c ON c.resultId = r.resultId AND c.rn = 1
