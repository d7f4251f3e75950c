-- One row per driver with full name, career span and validity stamps.
SELECT d.driverId, d.driverRef, concat_ws(' ', d.forename, d.surname) AS driver_name, d.number, d.code, d.dob,
       d.nationality, c.career_start_year, c.career_end_year, c.race_count,
       DATE '1900-01-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date, true AS is_current
FROM drivers d
LEFT JOIN (SELECT r.driverId, min(ra.year) AS career_start_year, max(ra.year) AS career_end_year,
                  count(DISTINCT r.raceId) AS race_count
           FROM results r LEFT JOIN races ra ON r.raceId = ra.raceId GROUP BY r.driverId) c
  ON d.driverId = c.driverId
