-- Train/test side of every model row.
SELECT 'q3' AS model, q.qualifyId AS row_id, ra.year, CASE WHEN ra.year IN (2022, 2023, 2024) THEN 'test' ELSE 'train' END AS split
FROM qualifying q JOIN races ra ON q.raceId = ra.raceId
UNION ALL
SELECT 'podium', r.resultId, ra.year, CASE WHEN ra.year IN (2022, 2023, 2024) THEN 'test' ELSE 'train' END
FROM results r JOIN races ra ON r.raceId = ra.raceId
