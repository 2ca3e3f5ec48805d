-- Held-out rows by whether training saw their user and their track.
WITH held_out AS (
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
),
outcomes AS (
    SELECT
        *,
        EXISTS (FROM plays_train WHERE plays_train.user_id = held_out.user_id) AS user_seen,
        EXISTS (FROM plays_train WHERE plays_train.track_id = held_out.track_id) AS track_seen
    FROM held_out
)
SELECT
    split,
    CASE
        WHEN user_id IS NULL OR track_id IS NULL THEN 'null_id'
        WHEN NOT user_seen AND NOT track_seen THEN 'both_unseen'
        WHEN NOT user_seen THEN 'user_unseen'
        WHEN NOT track_seen THEN 'track_unseen'
        ELSE 'kept'
    END AS outcome,
    count(*) AS n_rows,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT track_id) AS n_tracks,
    count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM outcomes
GROUP BY split, outcome
