-- Shortest directed hops from each founding team to its successors (recursive search).
WITH RECURSIVE e AS (
  SELECT DISTINCT fromConstructorId AS src, toConstructorId AS dst FROM constructor_lineage
  WHERE fromConstructorId IN (SELECT constructorId FROM constructors) AND toConstructorId IN (SELECT constructorId FROM constructors)),
roots AS (SELECT DISTINCT src AS id FROM e WHERE src NOT IN (SELECT dst FROM e)),
walk(source, target, hops) AS (
  SELECT id, id, 0 FROM roots
  UNION
  SELECT w.source, e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.target WHERE w.hops < 200)
SELECT source, target, CAST(min(hops) AS INTEGER) AS hops FROM walk WHERE source <> target GROUP BY 1, 2
