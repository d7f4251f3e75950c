-- Races in the Silver shape.
SELECT raceId, year, round, circuitId, name AS race_name, date FROM races
