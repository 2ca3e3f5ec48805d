-- The plays whose user and track the training split has numbered, with both numbers.
WITH plays AS (
    SELECT 'train' AS split, user_id, track_id, count FROM plays_train
    UNION ALL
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
SELECT split, user_id, track_id, count, user_idx, track_idx
FROM plays
JOIN users USING (user_id)
JOIN tracks USING (track_id)
