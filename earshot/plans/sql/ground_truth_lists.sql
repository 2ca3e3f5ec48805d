-- Each held-out user's true tracks, by their training numbers.
WITH held_out AS (
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
),
users AS (
    SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS user_idx
    FROM plays_train
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
tracks AS (
    SELECT track_id, row_number() OVER (ORDER BY count(*) DESC, track_id) - 1 AS track_idx
    FROM plays_train
    WHERE track_id IS NOT NULL
    GROUP BY track_id
)
SELECT
    split,
    user_id,
    user_idx,
    list(track_idx ORDER BY track_idx) AS true_items,
    count(DISTINCT track_idx) AS n_distinct
FROM held_out
JOIN users USING (user_id)
JOIN tracks USING (track_id)
GROUP BY ALL
