-- Rolling Q3 rate at 0.5 against Q3 entry.
WITH q AS (
  SELECT CASE WHEN q.position IS NULL THEN NULL WHEN q.position <= 10 THEN 1 ELSE 0 END AS label,
         avg(CASE WHEN q.position IS NULL THEN NULL WHEN q.position <= 10 THEN 1 ELSE 0 END) OVER (
           PARTITION BY q.driverId ORDER BY ra.date, ra.round, q.raceId, q.qualifyId ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS score
  FROM qualifying q JOIN races ra ON q.raceId = ra.raceId)
SELECT label, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction, count(*) AS n
FROM q WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2
