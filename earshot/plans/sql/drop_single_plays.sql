-- The training rows that were played more than once.
SELECT user_id, track_id, count, __index_level_0__ AS source_row
FROM plays_train
WHERE count > 1
