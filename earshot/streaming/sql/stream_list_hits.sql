-- The daily share of plays that were in the first 500 places of the user's list.
WITH events AS (
    SELECT DISTINCT *
    FROM play_feed
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count >= 1
),
lists AS (
    SELECT user_id, [entry.track_id FOR entry IN recommendations[1:500]] AS tracks
    FROM served_lists
)
SELECT
    played_at::DATE AS play_date,
    count(*) AS n_events,
    count(*) FILTER (list_contains(tracks, track_id)) AS n_hits,
    n_hits / n_events AS hit_rate
FROM events
JOIN lists USING (user_id)
WHERE played_at IS NOT NULL
GROUP BY play_date
