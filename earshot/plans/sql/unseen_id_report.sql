-- Held-out users and tracks that the training split lacks.
WITH plays AS (
    SELECT 'train' AS split, user_id, track_id, count FROM plays_train
    UNION ALL
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
),
labels AS (
    SELECT split, 'user' AS kind, user_id AS label FROM plays
    UNION ALL
    SELECT split, 'track', track_id FROM plays
)
SELECT split, kind, label, count(*) AS n_rows
FROM labels
ANTI JOIN (SELECT kind, label FROM labels WHERE split = 'train') USING (kind, label)
WHERE label IS NOT NULL
GROUP BY ALL
