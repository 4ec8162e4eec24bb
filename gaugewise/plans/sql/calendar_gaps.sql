-- Runs of missing days between each site's first and last delivered day.
WITH d AS (SELECT DISTINCT site_id, date FROM gauge_records),
n AS (SELECT site_id, date, lead(date) OVER (PARTITION BY site_id ORDER BY date) AS nxt FROM d)
SELECT site_id, date + 1 AS gap_start, nxt - 1 AS gap_end, (nxt - date - 1)::INT AS n_days
FROM n WHERE nxt - date > 1
