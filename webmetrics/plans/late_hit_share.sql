-- Per site and month, hits that landed more than a day after they happened.
WITH h AS (SELECT DISTINCT hit_id, site_id, dateHourMinute, loaded_at FROM traffic_hits WHERE regexp_full_match(dateHourMinute, '[0-9]{12}')),
t AS (SELECT site_id, try_strptime(dateHourMinute, '%Y%m%d%H%M') AS hit_time, loaded_at FROM h),
d AS (SELECT site_id, CAST(date_trunc('month', hit_time) AS DATE) AS month,
             epoch_us(loaded_at) - epoch_us(hit_time) AS delay_us FROM t WHERE hit_time IS NOT NULL)
SELECT site_id, month, count(*) AS hits, count(*) FILTER (WHERE delay_us > 86400000000) AS late_hits,
       count(*) FILTER (WHERE delay_us > 86400000000) / count(*) AS late_share,
       max(delay_us) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY ALL
