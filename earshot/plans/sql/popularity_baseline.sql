-- Ranking measures of giving everyone the 500 tracks with most listeners.
WITH train AS (
    SELECT * FROM plays_train WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count >= 1
),
held_out AS (
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
),
chart AS (
    SELECT track_id, row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, track_id) AS pos
    FROM train
    GROUP BY track_id
    QUALIFY pos <= 500
),
placed AS (
    SELECT DISTINCT split, user_id, track_id, pos
    FROM held_out
    LEFT JOIN chart USING (track_id)
    WHERE count >= 1
        AND user_id IN (SELECT user_id FROM train)
        AND track_id IN (SELECT track_id FROM train)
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
