-- Rows, users, tracks and the range of counts in each split.
WITH plays AS (
    SELECT 'train' AS split, user_id, track_id, count FROM plays_train
    UNION ALL
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
)
SELECT
    splits.split,
    count(plays.split) AS n_rows,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT track_id) AS n_tracks,
    min(count) AS min_count,
    max(count) AS max_count
FROM (VALUES ('train'), ('validation'), ('test')) AS splits (split)
LEFT JOIN plays ON plays.split = splits.split
GROUP BY splits.split
