-- Events in, converted (JSON-object payload), failed, deletes and late reads
-- (read more than an hour after commit) per source table.
SELECT
    object,
    count(*) AS events_in,
    count(*) FILTER (WHERE coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false)) AS converted,
    count(*) FILTER (WHERE NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false)) AS failed,
    count(*) FILTER (WHERE source_metadata.is_deleted) AS deletes,
    count(*) FILTER (WHERE epoch_us(read_timestamp) - epoch_us(source_timestamp) > 3600000000) AS late
FROM change_events
GROUP BY object
