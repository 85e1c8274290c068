-- Versions of every keyed row: of the changes of one key and second the newest
-- counts; a version ends with the key's next change, and deletes are no versions.
WITH once AS (
    SELECT DISTINCT ON (uuid) *, CASE WHEN json_valid(payload) THEN payload END AS document
    FROM change_events ORDER BY uuid
),
keyed AS (
    SELECT
        object, uuid, payload,
        array_to_string(
            list_transform(source_metadata.primary_keys,
                           lambda k: coalesce(json_extract_string(document, '$."' || k || '"'), '')),
            '#') AS row_key,
        date_trunc('second', source_timestamp) AS valid_from,
        coalesce(source_metadata.is_deleted, false) AS deleted,
        CASE WHEN split_part(read_method, '-', 1) = 'mysql' THEN source_metadata.log_file END AS log_file,
        CASE WHEN split_part(read_method, '-', 1) = 'mysql' THEN source_metadata.log_position END AS log_position,
        CASE WHEN split_part(read_method, '-', 1) <> 'mysql' THEN source_metadata.scn END AS scn
    FROM once
    WHERE coalesce(json_type(document) = 'OBJECT', false) AND len(source_metadata.primary_keys) > 0
),
winners AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (
        PARTITION BY object, row_key, valid_from
        ORDER BY log_file DESC NULLS LAST, log_position DESC NULLS LAST, scn DESC NULLS LAST, deleted, uuid) = 1
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY object, row_key ORDER BY valid_from) AS valid_to FROM winners
)
SELECT object, row_key, valid_from, valid_to, uuid, payload FROM periods WHERE NOT deleted
