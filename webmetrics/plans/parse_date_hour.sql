-- Valid 12-digit date-hour-minute values split into date and time of day.
WITH v AS (SELECT DISTINCT dateHourMinute AS value FROM traffic_hits WHERE regexp_full_match(dateHourMinute, '[0-9]{12}')),
t AS (SELECT value, try_strptime(value, '%Y%m%d%H%M') AS ts FROM v)
SELECT value, CAST(ts AS DATE) AS record_date, strftime(ts, '%H:%M:%S') AS record_time FROM t WHERE ts IS NOT NULL
