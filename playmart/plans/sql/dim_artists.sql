-- uses: artist_groups
SELECT * FROM artist_groups
UNION ALL
SELECT md5('S15:NNNNNNNNNNNNNNN' || 'S2:NA'), 'NNNNNNNNNNNNNNN', 0.0, 0.0, 'NA', 'NA'
