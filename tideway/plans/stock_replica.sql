-- Stock replicas after the whole changelog: per (table, store, sku) the
-- latest change by time, then higher log sequence; deleted keys are absent.
WITH log AS (
    SELECT
        CASE op WHEN 'c' THEN 'INSERT' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' WHEN 'r' THEN 'READ' END AS operation,
        source."table" AS table_name, "key".store_id AS store_id, "key".sku AS sku,
        "after".qty AS qty, "after".unit_price AS unit_price, "after"."label" AS "label",
        "after".updated_ms AS updated_ms, ts_ms AS timestamp_ms, source.lsn AS lsn
    FROM stock_changes
    WHERE op IN ('c', 'u', 'd', 'r')
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, store_id, sku
        ORDER BY timestamp_ms DESC NULLS LAST, lsn DESC NULLS LAST, (operation <> 'DELETE') DESC) AS rn
    FROM log
)
SELECT table_name, store_id, sku, qty, unit_price, "label", updated_ms
FROM ranked WHERE rn = 1 AND operation <> 'DELETE'
