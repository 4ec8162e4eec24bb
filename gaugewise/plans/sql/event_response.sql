-- Flow relative to the day before heavy rain, by offset from the event.
WITH c AS (SELECT site_id, date, streamflow_cfs, approval_status, qualifier, last_modified, precip_mm, tmax_c, tmin_c FROM (SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY last_modified DESC NULLS LAST, streamflow_cfs DESC NULLS LAST, precip_mm DESC NULLS LAST, tmax_c DESC NULLS LAST, tmin_c DESC NULLS LAST, approval_status DESC NULLS LAST, qualifier DESC NULLS LAST) AS rn FROM (SELECT site_id, date, CASE WHEN isnan(streamflow_cfs) THEN NULL ELSE streamflow_cfs END AS streamflow_cfs, approval_status, qualifier, last_modified, CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END AS precip_mm, CASE WHEN isnan(tmax_c) THEN NULL ELSE tmax_c END AS tmax_c, CASE WHEN isnan(tmin_c) THEN NULL ELSE tmin_c END AS tmin_c FROM gauge_records)) WHERE rn = 1),
r AS (SELECT site_id, date, streamflow_cfs AS f, precip_mm AS p,
             row_number() OVER (PARTITION BY site_id ORDER BY date) - 1 AS i,
             count(*) OVER (PARTITION BY site_id) AS n
      FROM c WHERE streamflow_cfs IS NOT NULL AND precip_mm IS NOT NULL),
q AS (SELECT site_id, quantile_cont(p, 0.99) AS pq FROM r GROUP BY site_id),
ev AS (SELECT r.site_id, r.i FROM r JOIN q USING (site_id) JOIN r b ON b.site_id = r.site_id AND b.i = r.i - 1
       WHERE r.p > q.pq AND r.i > 2 AND r.i < r.n - 8 AND b.f > 0),
k AS (SELECT unnest(range(-2, 8)) AS k),
x AS (SELECT ev.site_id, k.k AS "offset", a.f / b.f AS ratio FROM ev CROSS JOIN k
      JOIN r a ON a.site_id = ev.site_id AND a.i = ev.i + k.k JOIN r b ON b.site_id = ev.site_id AND b.i = ev.i - 1)
SELECT site_id, "offset"::INT AS "offset", count(*) AS n_events, quantile_cont(ratio, 0.25) AS p25,
       quantile_cont(ratio, 0.5) AS median, quantile_cont(ratio, 0.75) AS p75
FROM x GROUP BY site_id, "offset"
