-- The explicit model's error on each day of the feed.
WITH events AS (
    SELECT DISTINCT *
    FROM play_feed
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count >= 1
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
    SELECT played_at, count, list_dot_product(users.vector, tracks.vector) AS score
    FROM events
    LEFT JOIN users USING (user_id)
    LEFT JOIN tracks USING (track_id)
)
SELECT
    played_at::DATE AS play_date,
    count(*) AS n_events,
    count(score) AS n_scored,
    sqrt(avg(pow(abs(round(score)) - count, 2))) AS rmse
FROM scored
WHERE played_at IS NOT NULL
GROUP BY play_date
