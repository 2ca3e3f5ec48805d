-- Ranking measures of the served lists by the size of the training history.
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
judged AS (
    SELECT
        user_id,
        count(*) FILTER (pos <= 500) / 500 AS precision_at_500,
        coalesce(sum(hits_so_far / pos), 0) / count(*) AS average_precision
    FROM running
    GROUP BY ALL
),
bands AS (
    SELECT user_id, 1::BIGINT << floor(log2(count(DISTINCT track_id)))::INTEGER AS band
    FROM plays_train
    WHERE track_id IS NOT NULL
    GROUP BY user_id
)
SELECT
    coalesce(band, 0) AS band,
    count(*) AS n_users,
    avg(precision_at_500) AS precision_at_500,
    avg(average_precision) AS mean_ap
FROM judged
LEFT JOIN bands USING (user_id)
GROUP BY ALL
