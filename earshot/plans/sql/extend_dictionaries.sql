-- The stored dictionaries, and the feed's new ids numbered on from them.
WITH stored AS (
    SELECT 'user' AS kind, user_id AS label, id AS idx FROM user_factors
    UNION ALL
    SELECT 'track', track_id, id FROM track_factors
),
seen AS (
    SELECT 'user' AS kind, user_id AS label, event_id FROM play_feed
    UNION
    SELECT 'track', track_id, event_id FROM play_feed
),
unknown AS (
    SELECT kind, label, row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, label) AS pos
    FROM seen
    ANTI JOIN stored USING (kind, label)
    WHERE label IS NOT NULL
    GROUP BY kind, label
)
SELECT kind, label, idx, false AS is_new
FROM stored
UNION ALL
SELECT kind, label, coalesce(largest, -1) + pos, true
FROM unknown
LEFT JOIN (SELECT kind, max(idx) AS largest FROM stored GROUP BY kind) USING (kind)
