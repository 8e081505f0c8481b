WITH audience AS (
    SELECT DISTINCT artist, user_id FROM listen_events WHERE artist IS NOT NULL AND user_id IS NOT NULL
), sizes AS (
    SELECT artist, count(*) AS listeners FROM audience GROUP BY artist
), shared AS (
    SELECT a.artist, b.artist AS related_artist, count(*) AS shared_listeners
    FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.artist <> b.artist GROUP BY ALL
)
SELECT s.artist, row_number() OVER (PARTITION BY s.artist ORDER BY shared_listeners / (x.listeners + y.listeners - shared_listeners) DESC, related_artist) AS position,
       related_artist, shared_listeners / (x.listeners + y.listeners - shared_listeners) AS similarity, shared_listeners
FROM shared s JOIN sizes x ON x.artist = s.artist JOIN sizes y ON y.artist = related_artist
QUALIFY position <= 10
