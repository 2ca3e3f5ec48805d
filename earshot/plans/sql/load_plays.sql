-- Every play with the first reason, if any, why no model can use it.
WITH plays AS (
    SELECT 'train' AS split, user_id, track_id, count FROM plays_train
    UNION ALL
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
)
SELECT
    *,
    CASE
        WHEN user_id IS NULL THEN 'no_user'
        WHEN track_id IS NULL THEN 'no_track'
        WHEN count >= 1 THEN 'ok'
        ELSE 'bad_count'
    END AS status
FROM plays
