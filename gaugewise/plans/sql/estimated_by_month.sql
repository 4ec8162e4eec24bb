-- Estimated or ice-affected days per site and month.
WITH c AS (SELECT site_id, date, streamflow_cfs, approval_status, qualifier, last_modified, precip_mm, tmax_c, tmin_c FROM (SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY last_modified DESC NULLS LAST, streamflow_cfs DESC NULLS LAST, precip_mm DESC NULLS LAST, tmax_c DESC NULLS LAST, tmin_c DESC NULLS LAST, approval_status DESC NULLS LAST, qualifier DESC NULLS LAST) AS rn FROM (SELECT site_id, date, CASE WHEN isnan(streamflow_cfs) THEN NULL ELSE streamflow_cfs END AS streamflow_cfs, approval_status, qualifier, last_modified, CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END AS precip_mm, CASE WHEN isnan(tmax_c) THEN NULL ELSE tmax_c END AS tmax_c, CASE WHEN isnan(tmin_c) THEN NULL ELSE tmin_c END AS tmin_c FROM gauge_records)) WHERE rn = 1)
SELECT site_id, month(date)::INT AS month, count(*) AS n FROM c
WHERE qualifier IS NOT NULL AND (strpos(qualifier, 'ESTIMATED') > 0 OR strpos(qualifier, 'ICE') > 0)
GROUP BY site_id, month(date)
