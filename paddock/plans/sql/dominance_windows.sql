-- Runs of consecutive constructor titles with the next champion.
WITH fin AS (
  SELECT year, raceId FROM (
    SELECT ra.year, ra.raceId, row_number() OVER (PARTITION BY ra.year ORDER BY ra.date DESC, ra.round DESC, ra.raceId DESC) AS rn
    FROM races ra WHERE ra.raceId IN (SELECT raceId FROM constructor_standings)) WHERE rn = 1),
champ AS (
  SELECT f.year, min(cs.constructorId) AS constructorId
  FROM fin f JOIN constructor_standings cs ON cs.raceId = f.raceId AND cs.position = 1 GROUP BY f.year),
g AS (SELECT *, year - row_number() OVER (PARTITION BY constructorId ORDER BY year) AS grp FROM champ),
runs AS (SELECT constructorId, min(year) AS from_year, max(year) AS to_year FROM g GROUP BY constructorId, grp)
SELECT runs.constructorId, from_year, to_year, CAST(to_year - from_year + 1 AS INTEGER) AS seasons,
       n.constructorId AS next_champion
FROM runs LEFT JOIN champ n ON n.year = runs.to_year + 1
