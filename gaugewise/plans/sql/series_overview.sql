-- Per site and column: span, rows, provisional rows and NULL count, ranked.
WITH c AS (SELECT site_id, date, streamflow_cfs, approval_status, qualifier, last_modified, precip_mm, tmax_c, tmin_c FROM (SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY last_modified DESC NULLS LAST, streamflow_cfs DESC NULLS LAST, precip_mm DESC NULLS LAST, tmax_c DESC NULLS LAST, tmin_c DESC NULLS LAST, approval_status DESC NULLS LAST, qualifier DESC NULLS LAST) AS rn FROM (SELECT site_id, date, CASE WHEN isnan(streamflow_cfs) THEN NULL ELSE streamflow_cfs END AS streamflow_cfs, approval_status, qualifier, last_modified, CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END AS precip_mm, CASE WHEN isnan(tmax_c) THEN NULL ELSE tmax_c END AS tmax_c, CASE WHEN isnan(tmin_c) THEN NULL ELSE tmin_c END AS tmin_c FROM gauge_records)) WHERE rn = 1),
s AS (SELECT site_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
             count(*) FILTER (WHERE approval_status = 'Provisional') AS n_provisional,
             count(*) FILTER (WHERE streamflow_cfs IS NULL) AS streamflow_cfs,
             count(*) FILTER (WHERE approval_status IS NULL) AS approval_status,
             count(*) FILTER (WHERE qualifier IS NULL) AS qualifier,
             count(*) FILTER (WHERE last_modified IS NULL) AS last_modified,
             count(*) FILTER (WHERE precip_mm IS NULL) AS precip_mm,
             count(*) FILTER (WHERE tmax_c IS NULL) AS tmax_c,
             count(*) FILTER (WHERE tmin_c IS NULL) AS tmin_c
      FROM c GROUP BY site_id),
l AS (UNPIVOT s ON streamflow_cfs, approval_status, qualifier, last_modified, precip_mm, tmax_c, tmin_c
      INTO NAME "column" VALUE n_null)
SELECT site_id, "column", first_date, last_date, n_rows, n_provisional, n_null,
       row_number() OVER (PARTITION BY site_id ORDER BY n_null DESC, "column")::INT AS null_rank
FROM l
