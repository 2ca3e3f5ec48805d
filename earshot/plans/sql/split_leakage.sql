-- Held-out pairs that the training split also holds.
WITH held_out AS (
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
),
trained AS (
    SELECT user_id, track_id, count(*) AS train_rows FROM plays_train GROUP BY ALL
),
tested AS (
    SELECT split, user_id, track_id, count(*) AS heldout_rows FROM held_out GROUP BY ALL
)
SELECT split, user_id, track_id, train_rows, heldout_rows
FROM tested
JOIN trained USING (user_id, track_id)
