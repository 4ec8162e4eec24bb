-- Flow counts in 60 equal-width bins per site, raw and log1p.
WITH c AS (SELECT site_id, date, streamflow_cfs, approval_status, qualifier, last_modified, precip_mm, tmax_c, tmin_c FROM (SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY last_modified DESC NULLS LAST, streamflow_cfs DESC NULLS LAST, precip_mm DESC NULLS LAST, tmax_c DESC NULLS LAST, tmin_c DESC NULLS LAST, approval_status DESC NULLS LAST, qualifier DESC NULLS LAST) AS rn FROM (SELECT site_id, date, CASE WHEN isnan(streamflow_cfs) THEN NULL ELSE streamflow_cfs END AS streamflow_cfs, approval_status, qualifier, last_modified, CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END AS precip_mm, CASE WHEN isnan(tmax_c) THEN NULL ELSE tmax_c END AS tmax_c, CASE WHEN isnan(tmin_c) THEN NULL ELSE tmin_c END AS tmin_c FROM gauge_records)) WHERE rn = 1),
v AS (SELECT site_id, 'raw' AS scale, streamflow_cfs AS v FROM c WHERE streamflow_cfs IS NOT NULL
      UNION ALL
      SELECT site_id, 'log1p', ln(1 + streamflow_cfs) FROM c WHERE streamflow_cfs > -1),
r AS (SELECT site_id, scale, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v GROUP BY ALL),
b AS (SELECT r.*, (hi - lo) / 60 AS w, unnest(range(1, 61)) AS bin FROM r),
e AS (SELECT site_id, scale, bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper FROM b),
cnt AS (SELECT e.site_id, e.scale, e.bin, count(v.v) AS n FROM e LEFT JOIN v ON v.site_id = e.site_id AND v.scale = e.scale
          AND v.v >= e.lower AND (v.v < e.upper OR (e.bin = 60)) AND (e.bin = 1 OR v.v >= e.lower)
        GROUP BY ALL)
SELECT e.site_id, e.scale, e.bin::INT AS bin, e.lower, e.upper, cnt.n FROM e JOIN cnt USING (site_id, scale, bin)
