-- Each user's ten best unheard tracks, by scoring all of them.
WITH users AS (
    SELECT user_id, count_features::DOUBLE[] AS vector
    FROM user_factors
    WHERE len(count_features) = 10 AND len([x FOR x IN count_features IF isfinite(x)]) = 10
),
tracks AS (
    SELECT track_id, count_features::DOUBLE[] AS vector
    FROM track_factors
    WHERE len(count_features) = 10 AND len([x FOR x IN count_features IF isfinite(x)]) = 10
),
scores AS NOT MATERIALIZED (
    SELECT *
    FROM (
        SELECT user_id, track_id, list_dot_product(users.vector, tracks.vector) AS score
        FROM users, tracks
    )
    ANTI JOIN plays_train USING (user_id, track_id)
),
bars AS (
    SELECT user_id, list_last(max(score, 10)) AS bar FROM scores GROUP BY user_id
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id)::INTEGER AS pos,
    track_id,
    score
FROM scores
JOIN bars USING (user_id)
WHERE score >= bar
QUALIFY pos <= 10
