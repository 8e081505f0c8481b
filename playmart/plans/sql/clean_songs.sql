-- Catalogue rows with the artist name cleaned: double quotes removed, then pairs of backslashes.
SELECT *, replace(replace(artist_name, '"', ''), '\\', '') AS clean_artist FROM songs
