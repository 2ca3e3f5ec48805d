-- How often and how high each track is listed, and how many users listen to it.
WITH entries AS (
    SELECT
        user_id,
        generate_subscripts(recommendations, 1)::INTEGER AS pos,
        unnest([entry.track_id FOR entry IN recommendations]) AS track_id
    FROM served_lists
),
listed AS (
    SELECT track_id, count(DISTINCT user_id) AS n_lists, min(pos) AS best_pos
    FROM entries
    GROUP BY track_id
),
played AS (
    SELECT track_id, count(DISTINCT user_id) AS listeners FROM plays_train GROUP BY track_id
)
SELECT track_id, coalesce(n_lists, 0) AS n_lists, best_pos, coalesce(listeners, 0) AS listeners
FROM listed
FULL JOIN played USING (track_id)
WHERE track_id IS NOT NULL
