-- uses: fact_streams
SELECT * FROM fact_streams
WHERE ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-03-02 00:00:00+00'
