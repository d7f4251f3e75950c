-- Circuit geography with a surface looked up by exact country.
SELECT circuitId, circuitRef, name AS circuit_name, location, country, lat, lng, alt,
       CASE country WHEN 'Aldoria' THEN 'street' WHEN 'Brevania' THEN 'mixed/permanent'
                    WHEN 'Calvera' THEN 'permanent' WHEN 'Dorsland' THEN 'permanent'
                    ELSE 'unknown / requires enrichment' END AS surface_type
FROM circuits
