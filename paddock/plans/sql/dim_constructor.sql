-- One row per constructor with span, distinct races and first-season era.
SELECT k.constructorId, k.constructorRef, k.name AS constructor_name, k.nationality, c.first_season, c.last_season,
       c.race_count, CASE WHEN c.first_season < 1977 THEN 'pre-turbo' WHEN c.first_season BETWEEN 1977 AND 1988 THEN 'turbo' WHEN c.first_season BETWEEN 1989 AND 2005 THEN 'V10' WHEN c.first_season BETWEEN 2006 AND 2013 THEN 'V8' ELSE 'hybrid' END AS era_classification
FROM constructors k
LEFT JOIN (SELECT r.constructorId, min(ra.year) AS first_season, max(ra.year) AS last_season,
                  count(DISTINCT r.raceId) AS race_count
           FROM results r LEFT JOIN races ra ON r.raceId = ra.raceId GROUP BY r.constructorId) c
  ON k.constructorId = c.constructorId
