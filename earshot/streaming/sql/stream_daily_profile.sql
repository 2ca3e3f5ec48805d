-- Events, users, tracks and the range of counts for each day of the feed.
SELECT
    played_at::DATE AS play_date,
    count(*) AS n_events,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT track_id) AS n_tracks,
    min(count) AS min_count,
    max(count) AS max_count
FROM (SELECT DISTINCT * FROM play_feed WHERE played_at IS NOT NULL)
GROUP BY play_date
