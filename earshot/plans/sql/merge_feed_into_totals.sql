-- Play totals per pair after each event of the feed was added once.
WITH train AS (
    SELECT * FROM plays_train WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count >= 1
),
events AS (
    SELECT DISTINCT *
    FROM play_feed
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count >= 1
),
stored AS (
    SELECT user_id, track_id, sum(count)::BIGINT AS earlier FROM train GROUP BY ALL
),
delivered AS (
    SELECT user_id, track_id, sum(count)::BIGINT AS fed FROM events GROUP BY ALL
)
SELECT
    user_id,
    track_id,
    coalesce(earlier, 0) + coalesce(fed, 0) AS count,
    coalesce(fed, 0) AS added,
    CASE
        WHEN earlier IS NULL THEN 'inserted'
        WHEN fed IS NULL THEN 'kept'
        ELSE 'updated'
    END AS action
FROM stored
FULL JOIN delivered USING (user_id, track_id)
