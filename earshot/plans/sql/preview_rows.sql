-- The first ten plays in the order of the original export.
SELECT
    row_number() OVER (
        ORDER BY __index_level_0__, user_id NULLS LAST, track_id NULLS LAST, count NULLS LAST
    )::INTEGER AS pos,
    user_id,
    track_id,
    count,
    __index_level_0__ AS source_row
FROM plays_train
QUALIFY pos <= 10
