-- Every tick of every schedule.
WITH offsets AS (
    SELECT *, unnest(range(0, duration_ms, interval_ms)) AS offset_ms
    FROM tick_schedules
    WHERE start_ts IS NOT NULL AND interval_ms > 0 AND duration_ms > 0
)
SELECT schedule_id,
    offset_ms // interval_ms AS seq,
    start_ts + to_microseconds(offset_ms * 1000) AS tick_ts
FROM offsets
