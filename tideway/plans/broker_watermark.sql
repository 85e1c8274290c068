-- Bounded-delay watermark per broker record: the largest record time of its
-- partition up to this offset, minus 60 seconds, never past the clock.
WITH once AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" AS event_time FROM broker_records
)
SELECT topic, "partition", "offset", event_time,
       least(max(event_time) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - INTERVAL 60 SECOND,
             TIMESTAMPTZ '2026-09-09 00:00:00+00') AS watermark
FROM once
