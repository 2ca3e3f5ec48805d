-- Play totals per pair, with each event counted once.
WITH events AS (
    SELECT DISTINCT *
    FROM play_feed
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count >= 1
)
SELECT
    user_id,
    track_id,
    sum(count)::BIGINT AS count,
    count(*) AS n_events,
    max(played_at) AS last_played
FROM events
GROUP BY user_id, track_id
