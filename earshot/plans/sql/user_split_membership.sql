-- The splits in which each user occurs.
WITH plays AS (
    SELECT 'train' AS split, user_id, track_id, count FROM plays_train
    UNION ALL
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
)
SELECT
    user_id,
    bool_or(split = 'train') AS in_train,
    bool_or(split = 'validation') AS in_validation,
    bool_or(split = 'test') AS in_test,
    in_train AND NOT in_validation AS train_not_validation
FROM plays
WHERE user_id IS NOT NULL
GROUP BY user_id
