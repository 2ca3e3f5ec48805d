-- The explicit model's error on each split, without cold starts.
WITH plays AS (
    SELECT 'train' AS split, user_id, track_id, count FROM plays_train
    UNION ALL
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
),
users AS (
    SELECT user_id, count_features::DOUBLE[] AS vector
    FROM user_factors
    WHERE len(count_features) = 10 AND len([x FOR x IN count_features IF isfinite(x)]) = 10
),
tracks AS (
    SELECT track_id, count_features::DOUBLE[] AS vector
    FROM track_factors
    WHERE len(count_features) = 10 AND len([x FOR x IN count_features IF isfinite(x)]) = 10
),
scored AS (
    SELECT
        split,
        count,
        CASE WHEN count >= 1 THEN list_dot_product(users.vector, tracks.vector) END AS score
    FROM plays
    LEFT JOIN users USING (user_id)
    LEFT JOIN tracks USING (track_id)
)
SELECT
    splits.split,
    count(scored.split) AS n_rows,
    count(score) AS n_scored,
    sqrt(avg(pow(abs(round(score)) - count, 2))) AS rmse,
    sqrt(avg(pow(score - count, 2))) AS raw_rmse
FROM (VALUES ('train'), ('validation'), ('test')) AS splits (split)
LEFT JOIN scored ON scored.split = splits.split
GROUP BY splits.split
