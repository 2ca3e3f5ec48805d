-- Stored vectors by size: how many are broken or all zero, and how long the others are.
WITH vectors AS (
    SELECT 'user' AS kind, 'features' AS column_name, features AS vector FROM user_factors
    UNION ALL
    SELECT 'user', 'count_features', count_features FROM user_factors
    UNION ALL
    SELECT 'track', 'features', features FROM track_factors
    UNION ALL
    SELECT 'track', 'count_features', count_features FROM track_factors
),
measured AS (
    SELECT
        kind,
        column_name,
        coalesce(len(vector), -1)::INTEGER AS dims,
        CASE
            WHEN len(vector) > 0 AND len([x FOR x IN vector IF isfinite(x)]) = len(vector)
                THEN sqrt(list_sum([x::DOUBLE * x::DOUBLE FOR x IN vector]))
        END AS norm
    FROM vectors
)
SELECT
    kind,
    column_name,
    dims,
    count(*) AS n_vectors,
    count(*) FILTER (norm IS NULL) AS n_broken,
    count(*) FILTER (norm = 0) AS n_zero,
    min(norm) AS min_norm,
    avg(norm) AS mean_norm,
    max(norm) AS max_norm
FROM measured
GROUP BY ALL
