-- The least (milliseconds, lap, time text) of every entry is its fastest lap: one aggregate, no ranking.
WITH entries AS (
  SELECT raceId, driverId, min(named_struct('ms', lap_time_ms, 'lap', lap, 'untimed', time IS NULL, 'text', time)) AS quickest
  FROM silver_lap_times
  WHERE lap_time_ms IS NOT NULL
  GROUP BY ALL
)
SELECT raceId, driverId, quickest.lap AS fastest_lap_number, quickest.ms AS fastest_lap_ms, quickest.text AS fastest_lap_time
FROM entries
