-- Ranking measures of the implicit model's 500 best tracks per held-out user.
WITH held_out AS (
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
),
users AS (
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
    WHERE user_id IN (SELECT user_id FROM held_out)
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
placed AS (
    SELECT DISTINCT split, user_id, track_id, pos
    FROM held_out
    SEMI JOIN users USING (user_id)
    SEMI JOIN tracks USING (track_id)
    LEFT JOIN best USING (user_id, track_id)
),
running AS (
    SELECT *, count(pos) OVER (PARTITION BY split, user_id ORDER BY pos) AS hits_so_far
    FROM placed
),
judged AS (
    SELECT
        split,
        user_id,
        count(*) FILTER (pos <= 500) / 500 AS precision_at_500,
        coalesce(sum(hits_so_far / pos), 0) / count(*) AS average_precision
    FROM running
    GROUP BY ALL
)
SELECT
    split,
    count(user_id) AS n_users,
    avg(precision_at_500) AS precision_at_500,
    avg(average_precision) AS mean_ap
FROM (VALUES ('validation'), ('test')) AS splits (split)
LEFT JOIN judged USING (split)
GROUP BY split
