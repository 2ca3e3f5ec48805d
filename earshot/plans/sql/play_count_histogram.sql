-- Rows and users per split and count, with the share of rows up to that count.
WITH plays AS (
    SELECT 'train' AS split, user_id, track_id, count FROM plays_train
    UNION ALL
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
)
SELECT
    split,
    count,
    count(*) AS n_rows,
    count(DISTINCT user_id) AS n_users,
    sum(count(*)) OVER (PARTITION BY split ORDER BY count)
        / sum(count(*)) OVER (PARTITION BY split) AS share_at_most
FROM plays
WHERE count IS NOT NULL
GROUP BY split, count
