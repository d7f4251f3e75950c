-- Qualifying with flags, parsed session times and the best of three.
SELECT qualifyId, raceId, driverId, constructorId, position, q1, q2, q3,
       q1 IS NULL AS q1_was_missing, q2 IS NULL AS q2_was_missing, q3 IS NULL AS q3_was_missing,
       CASE WHEN regexp_full_match(q1, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q1, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q1, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q1, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END AS q1_ms, CASE WHEN regexp_full_match(q2, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q2, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q2, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q2, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END AS q2_ms, CASE WHEN regexp_full_match(q3, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q3, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q3, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q3, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END AS q3_ms,
       least(CASE WHEN regexp_full_match(q1, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q1, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q1, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q1, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END, CASE WHEN regexp_full_match(q2, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q2, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q2, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q2, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END, CASE WHEN regexp_full_match(q3, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN TRY_CAST(TRY_CAST(split_part(q3, ':', 1) AS HUGEINT) * 60000 + CAST(substr(split_part(q3, ':', 2), 1, 2) AS INTEGER) * 1000 + CAST(substr(split_part(q3, ':', 2), 4, 3) AS INTEGER) AS INTEGER) END) AS best_qualifying_ms
FROM qualifying
