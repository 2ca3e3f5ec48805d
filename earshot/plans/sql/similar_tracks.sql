-- Each track's ten closest other tracks, by scoring all of them.
WITH tracks AS (
    SELECT track_id, features::DOUBLE[] AS vector
    FROM track_factors
    WHERE len(features) = 20 AND len([x FOR x IN features IF isfinite(x)]) = 20
),
scores AS NOT MATERIALIZED (
    SELECT
        tracks.track_id,
        neighbors.track_id AS neighbor_id,
        CASE
            WHEN neighbors.track_id <> tracks.track_id
                THEN list_dot_product(tracks.vector, neighbors.vector)
        END AS score
    FROM tracks, tracks AS neighbors
),
bars AS (
    SELECT track_id, list_last(max(score, 10)) AS bar FROM scores GROUP BY track_id
)
SELECT
    track_id,
    row_number() OVER (PARTITION BY track_id ORDER BY score DESC, neighbor_id)::INTEGER AS pos,
    neighbor_id,
    score
FROM scores
JOIN bars USING (track_id)
WHERE score >= bar
QUALIFY pos <= 10
