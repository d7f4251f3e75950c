-- Precision and recall at each distinct score threshold.
WITH q AS (
  SELECT CASE WHEN q.position IS NULL THEN NULL WHEN q.position <= 10 THEN 1 ELSE 0 END AS label,
         avg(CASE WHEN q.position IS NULL THEN NULL WHEN q.position <= 10 THEN 1 ELSE 0 END) OVER (
           PARTITION BY q.driverId ORDER BY ra.date, ra.round, q.raceId, q.qualifyId ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS score
  FROM qualifying q JOIN races ra ON q.raceId = ra.raceId),
p AS (SELECT label, score FROM q WHERE label IS NOT NULL AND score IS NOT NULL)
SELECT t.score AS threshold,
       (SELECT count(*) FROM p WHERE p.score >= t.score AND label = 1) AS tp,
       (SELECT count(*) FROM p WHERE p.score >= t.score AND label = 0) AS fp,
       (SELECT count(*) FROM p WHERE p.score >= t.score AND label = 1) / (SELECT count(*) FROM p WHERE p.score >= t.score) AS precision,
       (SELECT count(*) FROM p WHERE p.score >= t.score AND label = 1) / nullif((SELECT count(*) FROM p WHERE label = 1), 0) AS recall
FROM (SELECT DISTINCT score FROM p) t
