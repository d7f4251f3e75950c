-- Best race lap per circuit and season since 1989 with the change on the previous season.
WITH b AS (
  SELECT ra.circuitId, ra.year, min(CASE WHEN regexp_full_match(r.fastestLapTime, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(r.fastestLapTime, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(r.fastestLapTime, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(r.fastestLapTime, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END) AS best_ms
  FROM results r JOIN races ra ON r.raceId = ra.raceId
  WHERE ra.year >= 1989 AND CASE WHEN regexp_full_match(r.fastestLapTime, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(r.fastestLapTime, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(r.fastestLapTime, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(r.fastestLapTime, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END IS NOT NULL GROUP BY 1, 2)
SELECT circuitId, CASE WHEN year < 1977 THEN 'pre-turbo' WHEN year BETWEEN 1977 AND 1988 THEN 'turbo' WHEN year BETWEEN 1989 AND 2005 THEN 'V10' WHEN year BETWEEN 2006 AND 2013 THEN 'V8' ELSE 'hybrid' END AS era, year, best_ms,
       CAST(best_ms - lag(best_ms) OVER (PARTITION BY circuitId ORDER BY year) AS INTEGER) AS change_ms
FROM b
