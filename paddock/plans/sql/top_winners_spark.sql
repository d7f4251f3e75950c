-- Wins are counted per driver and season first, so only those counts meet the names.
WITH season_wins AS (
  SELECT driverId, year, count(*) AS wins
  FROM silver_results LEFT JOIN silver_races USING (raceId)
  WHERE positionOrder = 1
  GROUP BY driverId, year
)
SELECT driver_name, sum(wins) AS race_wins, min(year) AS first_win, max(year) AS latest_win
FROM season_wins JOIN driver_names USING (driverId)
GROUP BY driver_name
ORDER BY race_wins DESC, latest_win DESC NULLS LAST, driver_name
LIMIT 10
