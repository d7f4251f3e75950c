-- Two-edge chains a -> b -> c over valid lineage edges.
WITH e AS (SELECT DISTINCT fromConstructorId AS src, toConstructorId AS dst FROM constructor_lineage
           WHERE fromConstructorId IN (SELECT constructorId FROM constructors) AND toConstructorId IN (SELECT constructorId FROM constructors))
SELECT DISTINCT e1.src AS a, e1.dst AS b, e2.dst AS c FROM e e1 JOIN e e2 ON e1.dst = e2.src WHERE e1.src <> e2.dst
