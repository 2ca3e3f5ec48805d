-- Ranking measures of the served lists on both held-out splits.
WITH held_out AS (
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
),
entries AS (
    SELECT
        user_id,
        generate_subscripts(recommendations, 1)::INTEGER AS pos,
        unnest([entry.track_id FOR entry IN recommendations]) AS track_id
    FROM served_lists
),
placed AS (
    SELECT split, user_id, track_id, min(pos) AS pos
    FROM (SELECT DISTINCT split, user_id, track_id FROM held_out WHERE track_id IS NOT NULL)
    SEMI JOIN served_lists USING (user_id)
    LEFT JOIN entries USING (user_id, track_id)
    GROUP BY ALL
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
