-- Qualifying gaps to the fastest time of the race.
WITH p AS (SELECT qualifyId, raceId, driverId, CASE WHEN regexp_full_match(q1, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q1, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q1, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q1, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END AS a, CASE WHEN regexp_full_match(q2, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q2, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q2, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q2, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END AS b, CASE WHEN regexp_full_match(q3, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q3, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q3, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q3, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END AS c,
                  least(CASE WHEN regexp_full_match(q1, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q1, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q1, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q1, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END, CASE WHEN regexp_full_match(q2, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q2, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q2, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q2, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END, CASE WHEN regexp_full_match(q3, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q3, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q3, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q3, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END) AS best FROM qualifying)
SELECT qualifyId, raceId, driverId,
       CAST(a - min(a) OVER (PARTITION BY raceId) AS INTEGER) AS gap_q1_ms,
       CAST(b - min(b) OVER (PARTITION BY raceId) AS INTEGER) AS gap_q2_ms,
       CAST(c - min(c) OVER (PARTITION BY raceId) AS INTEGER) AS gap_q3_ms,
       CAST(best - min(best) OVER (PARTITION BY raceId) AS INTEGER) AS gap_best_ms
FROM p
