WITH s AS (
    SELECT regexp_replace(state_code, '^\s+|\s+$', '', 'g') AS code,
           regexp_replace(state_name, '^\s+|\s+$', '', 'g') AS name
    FROM state_codes
), p AS (
    SELECT DISTINCT l.city, coalesce(s.code, 'NA') AS state_code, coalesce(s.name, 'NA') AS state_name,
           round(l.lat, 6) AS latitude, round(l.lon, 6) AS longitude
    FROM listen_events l LEFT JOIN s ON l.state = s.code
)
SELECT md5(CASE WHEN latitude IS NULL THEN 'N' ELSE 'S' || strlen(CAST(CAST(latitude AS DECIMAL(9,6)) AS VARCHAR)) || ':' || CAST(CAST(latitude AS DECIMAL(9,6)) AS VARCHAR) END
        || CASE WHEN longitude IS NULL THEN 'N' ELSE 'S' || strlen(CAST(CAST(longitude AS DECIMAL(9,6)) AS VARCHAR)) || ':' || CAST(CAST(longitude AS DECIMAL(9,6)) AS VARCHAR) END
        || CASE WHEN city IS NULL THEN 'N' ELSE 'S' || strlen(city) || ':' || city END
        || 'S' || strlen(state_name) || ':' || state_name) AS location_key,
       city, state_code, state_name, latitude, longitude
FROM p
