-- Precision, recall and hit rate of the served lists for each list length.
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
cutoffs AS (
    SELECT unnest([1, 5, 10, 20, 50, 100, 200, 500]) AS k
),
judged AS (
    SELECT k, user_id, count(*) FILTER (pos <= k) AS hits, count(*) AS n_true
    FROM placed, cutoffs
    GROUP BY k, user_id
)
SELECT
    k,
    count(user_id) AS n_users,
    avg(hits / k) AS mean_precision,
    avg(hits / n_true) AS mean_recall,
    avg((hits > 0)::INTEGER) AS hit_rate
FROM cutoffs
LEFT JOIN judged USING (k)
GROUP BY k
