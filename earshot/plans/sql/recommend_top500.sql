-- Each test user's 500 best tracks, by scoring all of them.
WITH users AS (
    SELECT user_id, features::DOUBLE[] AS vector
    FROM user_factors
    WHERE len(features) = 20 AND len([x FOR x IN features IF isfinite(x)]) = 20
),
tracks AS (
    SELECT track_id, features::DOUBLE[] AS vector
    FROM track_factors
    WHERE len(features) = 20 AND len([x FOR x IN features IF isfinite(x)]) = 20
),
scores AS (
    SELECT user_id, track_id, list_dot_product(users.vector, tracks.vector) AS score
    FROM users, tracks
    WHERE user_id IN (SELECT user_id FROM plays_test)
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id)::INTEGER AS pos,
    track_id,
    score
FROM scores
QUALIFY pos <= 500
