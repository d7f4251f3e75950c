-- Lineage vertices with span, wins and valid edge degrees.
WITH e AS (SELECT DISTINCT fromConstructorId AS src, toConstructorId AS dst FROM constructor_lineage
           WHERE fromConstructorId IN (SELECT constructorId FROM constructors) AND toConstructorId IN (SELECT constructorId FROM constructors)),
sp AS (SELECT r.constructorId, min(ra.year) AS first_season, max(ra.year) AS last_season
       FROM results r LEFT JOIN races ra ON r.raceId = ra.raceId GROUP BY 1),
w AS (SELECT constructorId, count(*) AS total_wins FROM results WHERE position = 1 GROUP BY 1)
SELECT k.constructorId, k.name, k.nationality, sp.first_season, sp.last_season, coalesce(w.total_wins, 0) AS total_wins,
       (SELECT count(*) FROM e WHERE e.src = k.constructorId) AS out_edges,
       (SELECT count(*) FROM e WHERE e.dst = k.constructorId) AS in_edges
FROM constructors k LEFT JOIN sp ON sp.constructorId = k.constructorId LEFT JOIN w ON w.constructorId = k.constructorId
