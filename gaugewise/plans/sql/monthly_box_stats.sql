-- Flow quartiles and whiskers per site and calendar month.
WITH c AS (SELECT site_id, date, streamflow_cfs, approval_status, qualifier, last_modified, precip_mm, tmax_c, tmin_c FROM (SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY last_modified DESC NULLS LAST, streamflow_cfs DESC NULLS LAST, precip_mm DESC NULLS LAST, tmax_c DESC NULLS LAST, tmin_c DESC NULLS LAST, approval_status DESC NULLS LAST, qualifier DESC NULLS LAST) AS rn FROM (SELECT site_id, date, CASE WHEN isnan(streamflow_cfs) THEN NULL ELSE streamflow_cfs END AS streamflow_cfs, approval_status, qualifier, last_modified, CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END AS precip_mm, CASE WHEN isnan(tmax_c) THEN NULL ELSE tmax_c END AS tmax_c, CASE WHEN isnan(tmin_c) THEN NULL ELSE tmin_c END AS tmin_c FROM gauge_records)) WHERE rn = 1),
v AS (SELECT site_id, month(date)::INT AS month, streamflow_cfs AS v FROM c WHERE streamflow_cfs IS NOT NULL),
q AS (SELECT site_id, month, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT q.site_id, q.month, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
FROM q JOIN v USING (site_id, month) GROUP BY q.site_id, q.month, q.n, q.q1, q.median, q.q3
