-- The shop.accounts replica after every change event is merged in: the
-- newest account change per key applies when the replica row is not newer
-- than it; an applied delete removes the row.
WITH once AS (
    SELECT DISTINCT ON (uuid) * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload)
    FROM change_events ORDER BY uuid
),
acct AS (
    SELECT
        uuid,
        TRY_CAST(json_extract_string(payload, '$.account_id') AS BIGINT) AS account_id,
        json_extract_string(payload, '$.email') AS email,
        json_extract_string(payload, '$.display_name') AS display_name,
        CAST(round(TRY_CAST(json_extract_string(payload, '$.balance') AS DECIMAL(38, 18)), 9) AS DECIMAL(38, 9)) AS balance,
        json_extract_string(payload, '$.tier') AS tier,
        TRY_CAST(json_extract_string(payload, '$.updated_at') AS TIMESTAMPTZ) AS updated_at,
        TRY_CAST(json_extract_string(payload, '$.is_active') AS BOOLEAN) AS is_active,
        to_timestamp(floor(epoch_us(source_timestamp) / 1000000)) AS change_time,
        source_metadata.log_file AS log_file,
        source_metadata.log_position AS log_position,
        coalesce(source_metadata.is_deleted, false) AS deleted
    FROM once
    WHERE object = 'shop_accounts' AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false)
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY account_id
            ORDER BY change_time DESC NULLS LAST, log_file DESC NULLS LAST, log_position DESC NULLS LAST,
                     deleted ASC, uuid ASC) AS rn
        FROM acct WHERE account_id IS NOT NULL
    ) WHERE rn = 1
),
joined AS (
    SELECT r.account_id AS r_id, w.account_id AS w_id, r._metadata_timestamp AS r_ts,
           w.change_time, w.deleted, r, w
    FROM replica_accounts r FULL OUTER JOIN winners w ON r.account_id = w.account_id
)
SELECT
    coalesce(r_id, w_id) AS account_id,
    CASE WHEN applies THEN (w).email ELSE (r).email END AS email,
    CASE WHEN applies THEN (w).display_name ELSE (r).display_name END AS display_name,
    CASE WHEN applies THEN (w).balance ELSE (r).balance END AS balance,
    CASE WHEN applies THEN (w).tier ELSE (r).tier END AS tier,
    CASE WHEN applies THEN (w).updated_at ELSE (r).updated_at END AS updated_at,
    CASE WHEN applies THEN (w).is_active ELSE (r).is_active END AS is_active,
    CASE WHEN applies THEN (w).change_time ELSE (r)._metadata_timestamp END AS _metadata_timestamp,
    CASE WHEN applies THEN (w).log_file ELSE (r)._metadata_log_file END AS _metadata_log_file,
    CASE WHEN applies THEN (w).log_position ELSE (r)._metadata_log_position END AS _metadata_log_position
FROM (
    SELECT *, (w_id IS NOT NULL AND (r_id IS NULL OR r_ts <= change_time)) AS applies FROM joined
)
WHERE (applies AND NOT deleted) OR (NOT applies AND r_id IS NOT NULL)
