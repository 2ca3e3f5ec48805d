WITH users AS (
    SELECT user_id, features::DOUBLE[] AS vector
    FROM user_factors
    WHERE len(features) = 20 AND len(list_filter(features, lambda x: isfinite(x))) = 20
),
played AS (
    SELECT DISTINCT user_id, track_id
    FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count >= 1
),
truth AS (
    SELECT DISTINCT user_id, track_id
    FROM plays_test SEMI JOIN played USING (track_id) SEMI JOIN users USING (user_id)
    WHERE count >= 1
),
judged AS (
    SELECT user_id, count(*) AS n_true FROM truth GROUP BY user_id
),
closest AS (
    SELECT own.user_id, other.user_id AS neighbor
    FROM judged JOIN users own USING (user_id) JOIN users other ON own.user_id <> other.user_id
    QUALIFY row_number() OVER (
        PARTITION BY own.user_id
        ORDER BY list_dot_product(own.vector, other.vector) DESC, other.user_id
    ) <= 500
),
voted AS (
    SELECT
        closest.user_id,
        track_id,
        count(*)::INTEGER AS n_votes,
        row_number() OVER (PARTITION BY closest.user_id ORDER BY count(*) DESC, track_id) AS pos
    FROM closest JOIN played ON neighbor = played.user_id
    GROUP BY closest.user_id, track_id
    QUALIFY pos <= 500
),
lists AS (
    SELECT user_id, list(track_id ORDER BY pos) AS tracks, list(n_votes ORDER BY pos) AS counts
    FROM voted
    GROUP BY user_id
),
hits AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY pos) / pos AS share
    FROM voted JOIN truth USING (user_id, track_id)
),
totals AS (
    SELECT user_id, sum(share) AS total FROM hits GROUP BY user_id
)
SELECT
    user_id,
    coalesce(tracks, []) AS recommended,
    coalesce(counts, []) AS votes,
    coalesce(total, 0) / n_true AS average_precision
FROM judged LEFT JOIN lists USING (user_id) LEFT JOIN totals USING (user_id)
