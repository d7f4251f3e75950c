-- Exact ROC AUC of the rolling Q3 rate by brute-force pair comparison.
WITH q AS (
  SELECT CASE WHEN q.position IS NULL THEN NULL WHEN q.position <= 10 THEN 1 ELSE 0 END AS label,
         avg(CASE WHEN q.position IS NULL THEN NULL WHEN q.position <= 10 THEN 1 ELSE 0 END) OVER (
           PARTITION BY q.driverId ORDER BY ra.date, ra.round, q.raceId, q.qualifyId ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS score
  FROM qualifying q JOIN races ra ON q.raceId = ra.raceId),
p AS (SELECT label, score FROM q WHERE label IS NOT NULL AND score IS NOT NULL)
SELECT (SELECT count(*) FROM p WHERE label = 1) AS positives, (SELECT count(*) FROM p WHERE label = 0) AS negatives,
       (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END)
        FROM p a JOIN p b ON a.label = 1 AND b.label = 0)
       / nullif((SELECT count(*) FROM p WHERE label = 1) * (SELECT count(*) FROM p WHERE label = 0), 0) AS auc
