-- The explicit model's score and predicted count for every held-out row.
WITH held_out AS (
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
)
SELECT
    split,
    user_id,
    track_id,
    count::DOUBLE AS count,
    list_dot_product(users.vector, tracks.vector) AS score,
    abs(round(score)) AS prediction
FROM held_out
LEFT JOIN users USING (user_id)
LEFT JOIN tracks USING (track_id)
