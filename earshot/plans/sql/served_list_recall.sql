-- The share of each served list that is among the implicit model's 500 best tracks.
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
    WHERE user_id IN (SELECT user_id FROM served_lists)
),
best AS (
    SELECT
        user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id)::INTEGER AS pos,
        track_id,
        score
    FROM scores
    QUALIFY pos <= 500
),
listed AS (
    SELECT DISTINCT user_id, unnest([entry.track_id FOR entry IN recommendations]) AS track_id
    FROM served_lists
)
SELECT
    user_id,
    count(track_id) AS n_predicted,
    count(pos) AS n_common,
    n_common / nullif(n_predicted, 0) AS recall
FROM served_lists
SEMI JOIN users USING (user_id)
LEFT JOIN listed USING (user_id)
LEFT JOIN best USING (user_id, track_id)
GROUP BY user_id
