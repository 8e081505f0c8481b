-- uses: location_places
SELECT * FROM location_places
UNION ALL
SELECT md5('S8:0.000000' || 'S8:0.000000' || 'S2:NA' || 'S2:NA'), 'NA', 'NA', 'NA', 0.0, 0.0
