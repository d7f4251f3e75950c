-- Mechanical failures per constructor and season.
SELECT r.constructorId, ra.year, count(*) AS starts,
       count(*) FILTER (WHERE lower(trim(s.status)) IN ('engine', 'gearbox', 'transmission', 'clutch', 'hydraulics',
         'electrical', 'radiator', 'suspension', 'brakes', 'differential', 'overheating', 'mechanical', 'fuel pressure',
         'oil leak', 'power unit', 'turbo', 'water pressure', 'throttle', 'steering', 'exhaust', 'driveshaft', 'fire',
         'wheel')) AS mechanical_failures,
       count(*) FILTER (WHERE lower(trim(s.status)) IN ('engine', 'gearbox', 'transmission', 'clutch', 'hydraulics',
         'electrical', 'radiator', 'suspension', 'brakes', 'differential', 'overheating', 'mechanical', 'fuel pressure',
         'oil leak', 'power unit', 'turbo', 'water pressure', 'throttle', 'steering', 'exhaust', 'driveshaft', 'fire',
         'wheel')) / count(*) AS failure_rate
FROM results r JOIN races ra ON r.raceId = ra.raceId
LEFT JOIN finish_status s ON s.statusId = r.statusId
WHERE r.constructorId IS NOT NULL
GROUP BY 1, 2
