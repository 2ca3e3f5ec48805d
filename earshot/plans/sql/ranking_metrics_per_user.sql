-- Each test user's hits in their served list, and their own measures.
WITH entries AS (
    SELECT
        user_id,
        generate_subscripts(recommendations, 1)::INTEGER AS pos,
        unnest([entry.track_id FOR entry IN recommendations]) AS track_id
    FROM served_lists
),
placed AS (
    SELECT user_id, track_id, min(pos) AS pos
    FROM (SELECT DISTINCT user_id, track_id FROM plays_test WHERE track_id IS NOT NULL)
    SEMI JOIN served_lists USING (user_id)
    LEFT JOIN entries USING (user_id, track_id)
    GROUP BY ALL
),
running AS (
    SELECT *, count(pos) OVER (PARTITION BY user_id ORDER BY pos) AS hits_so_far
    FROM placed
),
lengths AS (
    SELECT user_id, coalesce(len(recommendations), 0) AS n_listed FROM served_lists
)
SELECT
    user_id,
    n_listed,
    count(*) AS n_true,
    coalesce(list(pos ORDER BY pos) FILTER (pos IS NOT NULL), []) AS hit_positions,
    count(*) FILTER (pos <= 500) / 500 AS precision_at_500,
    coalesce(sum(hits_so_far / pos), 0) / count(*) AS average_precision
FROM running
JOIN lengths USING (user_id)
GROUP BY user_id, n_listed
