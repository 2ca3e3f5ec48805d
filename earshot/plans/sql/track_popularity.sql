-- Tracks ranked by listeners, with the running share of all plays.
WITH train AS (
    SELECT * FROM plays_train WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count >= 1
),
tracks AS (
    SELECT track_id, count(DISTINCT user_id) AS listeners, sum(count)::BIGINT AS plays
    FROM train
    GROUP BY track_id
)
SELECT
    *,
    row_number() OVER ranking AS pos,
    sum(plays) OVER ranking / sum(plays) OVER () AS cumulative_share
FROM tracks
WINDOW ranking AS (ORDER BY listeners DESC, track_id)
