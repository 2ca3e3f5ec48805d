-- The served lists without nulls, repeats and heard tracks.
WITH entries AS (
    SELECT
        user_id,
        generate_subscripts(recommendations, 1)::INTEGER AS pos,
        unnest([entry.track_id FOR entry IN recommendations]) AS track_id
    FROM served_lists
),
firsts AS (
    SELECT user_id, track_id, min(pos) AS pos, count(heard) > 0 AS is_heard
    FROM entries
    LEFT JOIN (SELECT DISTINCT user_id, track_id, true AS heard FROM plays_train)
        USING (user_id, track_id)
    WHERE track_id IS NOT NULL
    GROUP BY user_id, track_id
)
SELECT
    user_id,
    coalesce(list(track_id ORDER BY pos) FILTER (NOT is_heard), []) AS tracks,
    count(*) FILTER (is_heard) AS n_heard
FROM served_lists
LEFT JOIN firsts USING (user_id)
GROUP BY user_id
