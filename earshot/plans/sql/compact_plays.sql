-- The training rows that have both ids, with the numbers that stand for these.
WITH plays AS (
    SELECT * FROM plays_train WHERE user_id IS NOT NULL AND track_id IS NOT NULL
),
users AS (
    SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS user_idx
    FROM plays
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
tracks AS (
    SELECT track_id, row_number() OVER (ORDER BY count(*) DESC, track_id) - 1 AS track_idx
    FROM plays
    WHERE track_id IS NOT NULL
    GROUP BY track_id
)
SELECT user_id, track_id, count, user_idx, track_idx
FROM plays
JOIN users USING (user_id)
JOIN tracks USING (track_id)
