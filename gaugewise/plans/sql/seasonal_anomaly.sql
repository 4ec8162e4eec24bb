-- Seasonal flood flag for every current row: flow strictly above the seasonal p99.
WITH c AS (SELECT site_id, date, streamflow_cfs, approval_status, qualifier, last_modified, precip_mm, tmax_c, tmin_c FROM (SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY last_modified DESC NULLS LAST, streamflow_cfs DESC NULLS LAST, precip_mm DESC NULLS LAST, tmax_c DESC NULLS LAST, tmin_c DESC NULLS LAST, approval_status DESC NULLS LAST, qualifier DESC NULLS LAST) AS rn FROM (SELECT site_id, date, CASE WHEN isnan(streamflow_cfs) THEN NULL ELSE streamflow_cfs END AS streamflow_cfs, approval_status, qualifier, last_modified, CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END AS precip_mm, CASE WHEN isnan(tmax_c) THEN NULL ELSE tmax_c END AS tmax_c, CASE WHEN isnan(tmin_c) THEN NULL ELSE tmin_c END AS tmin_c FROM gauge_records)) WHERE rn = 1),
d AS (SELECT site_id, date, streamflow_cfs AS flow, dayofyear(date) AS doy FROM c),
k AS (SELECT unnest(range(-7, 8)) AS k),
win AS (SELECT d.site_id, d.date, d.flow, ((d.doy - 1 + k.k) % 365 + 365) % 365 + 1 AS rdoy FROM d, k),
j AS (SELECT w.site_id, w.date, w.flow, r.flow AS rflow
      FROM (SELECT DISTINCT * FROM win) w JOIN d r ON r.site_id = w.site_id AND r.doy = w.rdoy
       AND r.date < w.date AND r.date >= w.date - INTERVAL 10 YEAR),
a AS (SELECT site_id, date, count(*) AS n_reference, quantile_cont(rflow, 0.99) AS p FROM j GROUP BY site_id, date)
SELECT d.site_id, d.date, d.flow, coalesce(a.n_reference, 0) AS n_reference,
       CASE WHEN coalesce(a.n_reference, 0) >= 30 THEN a.p END AS seasonal_p99,
       coalesce(d.flow > CASE WHEN coalesce(a.n_reference, 0) >= 30 THEN a.p END, false) AS is_anomaly,
       CASE WHEN coalesce(a.n_reference, 0) >= 30 AND a.p <> 0 AND d.flow IS NOT NULL THEN round(d.flow / a.p, 2) END AS times_p99
FROM d LEFT JOIN a USING (site_id, date)
