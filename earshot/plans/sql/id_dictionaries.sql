-- Training users and tracks numbered from 0, most frequent first.
WITH labels AS (
    SELECT 'user' AS kind, user_id AS label FROM plays_train
    UNION ALL
    SELECT 'track', track_id FROM plays_train
)
SELECT
    kind,
    label,
    row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, label) - 1 AS idx,
    count(*) AS n_rows
FROM labels
WHERE label IS NOT NULL
GROUP BY kind, label
