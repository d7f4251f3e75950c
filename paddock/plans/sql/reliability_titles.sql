-- Seasons where the runner-up's mechanical failures exceed the title gap.
WITH fin AS (
  SELECT year, raceId FROM (
    SELECT ra.year, ra.raceId, row_number() OVER (PARTITION BY ra.year ORDER BY ra.date DESC, ra.round DESC, ra.raceId DESC) AS rn
    FROM races ra WHERE ra.raceId IN (SELECT raceId FROM driver_standings)) WHERE rn = 1),
c AS (SELECT f.year, arg_min(ds.driverId, ds.driverId) AS champion, arg_min(ds.points, ds.driverId) AS cp
      FROM fin f JOIN driver_standings ds ON ds.raceId = f.raceId AND ds.position = 1 GROUP BY f.year),
ru AS (SELECT f.year, arg_min(ds.driverId, ds.driverId) AS runner_up, arg_min(ds.points, ds.driverId) AS rp
       FROM fin f JOIN driver_standings ds ON ds.raceId = f.raceId AND ds.position = 2 GROUP BY f.year),
s AS (SELECT c.year, champion, runner_up, cp - rp AS gap FROM c JOIN ru ON c.year = ru.year),
rows AS (
  SELECT s.year, r.points, r.position,
         lower(trim(st.status)) IN ('engine', 'gearbox', 'transmission', 'clutch', 'hydraulics', 'electrical', 'radiator',
           'suspension', 'brakes', 'differential', 'overheating', 'mechanical', 'fuel pressure', 'oil leak', 'power unit',
           'turbo', 'water pressure', 'throttle', 'steering', 'exhaust', 'driveshaft', 'fire', 'wheel') AS mech
  FROM s JOIN races ra ON ra.year = s.year
  JOIN results r ON r.raceId = ra.raceId AND r.driverId = s.runner_up
  LEFT JOIN finish_status st ON st.statusId = r.statusId),
l AS (SELECT year, count(*) FILTER (WHERE mech) AS failures,
             coalesce(avg(points) FILTER (WHERE position IS NOT NULL), 0) AS mean_points FROM rows GROUP BY year)
SELECT s.year, champion, runner_up, gap, coalesce(failures, 0) AS failures,
       coalesce(failures, 0) * coalesce(mean_points, 0) AS points_lost,
       coalesce(failures, 0) * coalesce(mean_points, 0) > gap AS decided
FROM s LEFT JOIN l ON s.year = l.year
