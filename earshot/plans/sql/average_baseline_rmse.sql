-- The error of predicting the mean count of all rows, of the user or of the track.
WITH train AS (
    SELECT * FROM plays_train WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count >= 1
),
held_out AS (
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
),
scored AS (
    SELECT *, (SELECT avg(count) FROM train) AS global_mean
    FROM held_out
    JOIN (SELECT user_id, avg(count) AS user_mean FROM train GROUP BY ALL) USING (user_id)
    JOIN (SELECT track_id, avg(count) AS track_mean FROM train GROUP BY ALL) USING (track_id)
    WHERE count >= 1
),
errors AS (
    SELECT
        split,
        unnest(['global', 'user', 'track']) AS method,
        unnest([global_mean, user_mean, track_mean]) - count AS error
    FROM (VALUES ('validation'), ('test')) AS splits (split)
    LEFT JOIN scored USING (split)
)
SELECT split, method, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse
FROM errors
GROUP BY ALL
