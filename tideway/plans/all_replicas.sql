-- Every replica, one row for each key and field that holds a value: the newest
-- change of each key, unless it is a delete.
WITH events AS (
    SELECT object, uuid, CAST(payload AS JSON) AS doc, floor(epoch(source_timestamp)) AS seconds,
           source_metadata.primary_keys AS key_names, coalesce(source_metadata.is_deleted, false) AS deleted,
           CASE WHEN read_method LIKE 'mysql%' THEN source_metadata.log_file END AS log_file,
           CASE WHEN read_method LIKE 'mysql%' THEN source_metadata.log_position END AS log_position,
           CASE WHEN read_method NOT LIKE 'mysql%' THEN source_metadata.scn END AS scn
    FROM change_events
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND len(source_metadata.primary_keys) > 0
), ranked AS (
    SELECT object, doc, deleted, array_to_string(list_transform(key_names, lambda k: coalesce(doc ->> ('$."' || k || '"'), '')), '#') AS row_key,
           row_number() OVER (PARTITION BY object, row_key ORDER BY seconds DESC NULLS LAST, log_file DESC NULLS LAST,
                              log_position DESC NULLS LAST, scn DESC NULLS LAST, deleted, uuid) AS place
    FROM events
), fields AS (
    SELECT object, row_key, doc, unnest(json_keys(doc)) AS column_name FROM ranked WHERE place = 1 AND NOT deleted
)
SELECT object, row_key, column_name, doc ->> ('$."' || column_name || '"') AS value
FROM fields
WHERE doc ->> ('$."' || column_name || '"') IS NOT NULL
