-- The link edits that came on time, with their time in microseconds.
SELECT *, epoch_us(changed_at) AS micros FROM stream_change_log WHERE status = 'on_time'
