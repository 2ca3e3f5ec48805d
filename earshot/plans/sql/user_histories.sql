-- Each user's distinct tracks, most played first.
WITH train AS (
    SELECT * FROM plays_train WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count >= 1
),
pairs AS (
    SELECT user_id, track_id, sum(count) AS total FROM train GROUP BY ALL
)
SELECT
    user_id,
    list(track_id ORDER BY total DESC, track_id) AS tracks,
    count(*) AS n_tracks,
    sum(total)::BIGINT AS plays
FROM pairs
GROUP BY user_id
