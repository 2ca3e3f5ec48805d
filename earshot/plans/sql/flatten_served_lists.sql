-- One row per place in a served list.
SELECT
    user_id,
    generate_subscripts(recommendations, 1)::INTEGER AS pos,
    unnest([entry.track_id FOR entry IN recommendations]) AS track_id,
    unnest([entry.rating FOR entry IN recommendations]) AS rating
FROM served_lists
