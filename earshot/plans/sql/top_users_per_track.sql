-- Each track's ten best users, by scoring all of them.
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
scores AS NOT MATERIALIZED (
    SELECT user_id, track_id, list_dot_product(users.vector, tracks.vector) AS score
    FROM users, tracks
),
bars AS (
    SELECT track_id, list_last(max(score, 10)) AS bar FROM scores GROUP BY track_id
)
SELECT
    track_id,
    row_number() OVER (PARTITION BY track_id ORDER BY score DESC, user_id)::INTEGER AS pos,
    user_id,
    score
FROM scores
JOIN bars USING (track_id)
WHERE score >= bar
QUALIFY pos <= 10
