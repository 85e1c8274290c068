-- Newest change per (source table, primary-key text): commit second, then
-- log file and position (MySQL) or SCN (Oracle), NULL lowest; a live change
-- beats a delete on a full tie; the smallest uuid breaks what is left.
WITH once AS (
    SELECT DISTINCT ON (uuid) * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload)
    FROM change_events ORDER BY uuid
),
keyed AS (
    SELECT
        object,
        uuid,
        array_to_string(
            list_transform(source_metadata.primary_keys,
                           lambda k: coalesce(json_extract_string(payload, '$."' || k || '"'), '')),
            '#') AS row_key,
        CAST(floor(epoch_us(source_timestamp) / 1000000) AS BIGINT) AS source_seconds,
        coalesce(source_metadata.is_deleted, false) AS deleted,
        CASE WHEN split_part(read_method, '-', 1) = 'mysql' THEN source_metadata.log_file END AS log_file,
        CASE WHEN split_part(read_method, '-', 1) = 'mysql' THEN source_metadata.log_position END AS log_position,
        CASE WHEN split_part(read_method, '-', 1) <> 'mysql' THEN source_metadata.scn END AS scn
    FROM once
    WHERE coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false)
      AND len(source_metadata.primary_keys) > 0
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY object, row_key
        ORDER BY source_seconds DESC NULLS LAST, log_file DESC NULLS LAST, log_position DESC NULLS LAST,
                 scn DESC NULLS LAST, deleted ASC, uuid ASC) AS rn
    FROM keyed
)
SELECT object, row_key, uuid, source_seconds, deleted FROM ranked WHERE rn = 1
