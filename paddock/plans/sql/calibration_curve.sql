-- Ten equal-width bins of the rolling Q3 rate.
WITH q AS (
  SELECT CASE WHEN q.position IS NULL THEN NULL WHEN q.position <= 10 THEN 1 ELSE 0 END AS label,
         avg(CASE WHEN q.position IS NULL THEN NULL WHEN q.position <= 10 THEN 1 ELSE 0 END) OVER (
           PARTITION BY q.driverId ORDER BY ra.date, ra.round, q.raceId, q.qualifyId ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS score
  FROM qualifying q JOIN races ra ON q.raceId = ra.raceId),
p AS (SELECT label, score FROM q WHERE label IS NOT NULL AND score IS NOT NULL)
SELECT CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(score) AS mean_score, avg(label) AS observed
FROM p GROUP BY 1
