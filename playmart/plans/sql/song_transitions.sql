WITH d AS (SELECT DISTINCT * FROM listen_events WHERE session_id IS NOT NULL),
t AS (
    SELECT artist AS from_artist, song AS from_song,
           lead(artist) OVER w AS to_artist, lead(song) OVER w AS to_song
    FROM d
    WINDOW w AS (PARTITION BY session_id ORDER BY ts, item_in_session NULLS LAST, user_id NULLS LAST,
                 first_name NULLS LAST, last_name NULLS LAST, gender NULLS LAST, registration NULLS LAST,
                 level NULLS LAST, user_agent NULLS LAST, city NULLS LAST, state NULLS LAST, zip NULLS LAST,
                 lat NULLS LAST, lon NULLS LAST, auth NULLS LAST, artist NULLS LAST, song NULLS LAST,
                 duration NULLS LAST)
)
SELECT from_artist, from_song, to_artist, to_song, count(*) AS count FROM t
WHERE from_artist IS NOT NULL AND from_song IS NOT NULL AND to_artist IS NOT NULL AND to_song IS NOT NULL
GROUP BY ALL
