-- Reference answer over the source tables: ten drivers with the most wins.
SELECT concat_ws(' ', d.forename, d.surname) AS driver_name,
       count(*)      AS race_wins,
       min(ra.year)  AS first_win,
       max(ra.year)  AS latest_win
FROM results r
JOIN drivers d ON r.driverId = d.driverId
LEFT JOIN races ra ON r.raceId = ra.raceId
WHERE r.positionOrder = 1
GROUP BY 1
ORDER BY race_wins DESC, latest_win DESC NULLS LAST, driver_name ASC
LIMIT 10
