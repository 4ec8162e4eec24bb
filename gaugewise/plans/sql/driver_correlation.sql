-- Seven drivers ranked per site by absolute correlation with next-day log flow.
WITH fm AS (WITH c AS (SELECT site_id, date, streamflow_cfs, approval_status, qualifier, last_modified, precip_mm, tmax_c, tmin_c FROM (SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY last_modified DESC NULLS LAST, streamflow_cfs DESC NULLS LAST, precip_mm DESC NULLS LAST, tmax_c DESC NULLS LAST, tmin_c DESC NULLS LAST, approval_status DESC NULLS LAST, qualifier DESC NULLS LAST) AS rn FROM (SELECT site_id, date, CASE WHEN isnan(streamflow_cfs) THEN NULL ELSE streamflow_cfs END AS streamflow_cfs, approval_status, qualifier, last_modified, CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END AS precip_mm, CASE WHEN isnan(tmax_c) THEN NULL ELSE tmax_c END AS tmax_c, CASE WHEN isnan(tmin_c) THEN NULL ELSE tmin_c END AS tmin_c FROM gauge_records)) WHERE rn = 1),
p AS (SELECT site_id, quantile_cont(streamflow_cfs, 0.99) AS p99 FROM c GROUP BY site_id),
f AS (SELECT c.*, lead(streamflow_cfs, 1) OVER w AS target_streamflow_next_day, CASE WHEN lead(streamflow_cfs, 1) OVER w > -1 THEN ln(1 + lead(streamflow_cfs, 1) OVER w) END AS target_log_streamflow_next_day, streamflow_cfs AS streamflow_t, CASE WHEN streamflow_cfs > -1 THEN ln(1 + streamflow_cfs) END AS log_streamflow_t, lag(streamflow_cfs, 1) OVER w AS streamflow_lag_1, CASE WHEN lag(streamflow_cfs, 1) OVER w > -1 THEN ln(1 + lag(streamflow_cfs, 1) OVER w) END AS log_streamflow_lag_1, lag(streamflow_cfs, 2) OVER w AS streamflow_lag_2, CASE WHEN lag(streamflow_cfs, 2) OVER w > -1 THEN ln(1 + lag(streamflow_cfs, 2) OVER w) END AS log_streamflow_lag_2, lag(streamflow_cfs, 3) OVER w AS streamflow_lag_3, CASE WHEN lag(streamflow_cfs, 3) OVER w > -1 THEN ln(1 + lag(streamflow_cfs, 3) OVER w) END AS log_streamflow_lag_3, lag(streamflow_cfs, 7) OVER w AS streamflow_lag_7, CASE WHEN lag(streamflow_cfs, 7) OVER w > -1 THEN ln(1 + lag(streamflow_cfs, 7) OVER w) END AS log_streamflow_lag_7, lag(streamflow_cfs, 14) OVER w AS streamflow_lag_14, CASE WHEN lag(streamflow_cfs, 14) OVER w > -1 THEN ln(1 + lag(streamflow_cfs, 14) OVER w) END AS log_streamflow_lag_14, lag(streamflow_cfs, 30) OVER w AS streamflow_lag_30, CASE WHEN lag(streamflow_cfs, 30) OVER w > -1 THEN ln(1 + lag(streamflow_cfs, 30) OVER w) END AS log_streamflow_lag_30, CASE WHEN count(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS streamflow_roll_mean_3d, CASE WHEN count(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS streamflow_roll_std_3d, CASE WHEN count(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN min(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS streamflow_roll_min_3d, CASE WHEN count(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN max(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS streamflow_roll_max_3d, CASE WHEN count(precip_mm) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN sum(precip_mm) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS precip_sum_3d, CASE WHEN count(precip_mm) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(precip_mm) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS precip_mean_3d, CASE WHEN count(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS streamflow_roll_mean_7d, CASE WHEN count(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN stddev_samp(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS streamflow_roll_std_7d, CASE WHEN count(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN min(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS streamflow_roll_min_7d, CASE WHEN count(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN max(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS streamflow_roll_max_7d, CASE WHEN count(precip_mm) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN sum(precip_mm) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS precip_sum_7d, CASE WHEN count(precip_mm) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(precip_mm) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS precip_mean_7d, CASE WHEN count(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN avg(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS streamflow_roll_mean_14d, CASE WHEN count(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN stddev_samp(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS streamflow_roll_std_14d, CASE WHEN count(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN min(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS streamflow_roll_min_14d, CASE WHEN count(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN max(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS streamflow_roll_max_14d, CASE WHEN count(precip_mm) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN sum(precip_mm) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS precip_sum_14d, CASE WHEN count(precip_mm) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14 THEN avg(precip_mm) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS precip_mean_14d, CASE WHEN count(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS streamflow_roll_mean_30d, CASE WHEN count(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS streamflow_roll_std_30d, CASE WHEN count(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN min(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS streamflow_roll_min_30d, CASE WHEN count(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN max(streamflow_cfs) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS streamflow_roll_max_30d, CASE WHEN count(precip_mm) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN sum(precip_mm) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS precip_sum_30d, CASE WHEN count(precip_mm) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg(precip_mm) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS precip_mean_30d, (tmax_c + tmin_c) / 2 AS temp_mean_c, tmax_c - tmin_c AS temp_range_c, CASE WHEN count((tmax_c + tmin_c) / 2) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg((tmax_c + tmin_c) / 2) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS temp_mean_roll_7d, CASE WHEN count((tmax_c + tmin_c) / 2) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg((tmax_c + tmin_c) / 2) OVER (PARTITION BY site_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS temp_mean_roll_30d, sin(2 * pi() * dayofyear(date) / 365.25) AS day_of_year_sin, cos(2 * pi() * dayofyear(date) / 365.25) AS day_of_year_cos, month(date)::INT AS month
      FROM c WINDOW w AS (PARTITION BY site_id ORDER BY date))
SELECT f.site_id, f.date, f.streamflow_cfs, f.precip_mm, f.tmax_c, f.tmin_c, f.approval_status, f.qualifier, f.last_modified, f.target_streamflow_next_day, f.target_log_streamflow_next_day, f.streamflow_t, f.log_streamflow_t, f.streamflow_lag_1, f.log_streamflow_lag_1, f.streamflow_lag_2, f.log_streamflow_lag_2, f.streamflow_lag_3, f.log_streamflow_lag_3, f.streamflow_lag_7, f.log_streamflow_lag_7, f.streamflow_lag_14, f.log_streamflow_lag_14, f.streamflow_lag_30, f.log_streamflow_lag_30, f.streamflow_roll_mean_3d, f.streamflow_roll_std_3d, f.streamflow_roll_min_3d, f.streamflow_roll_max_3d, f.precip_sum_3d, f.precip_mean_3d, f.streamflow_roll_mean_7d, f.streamflow_roll_std_7d, f.streamflow_roll_min_7d, f.streamflow_roll_max_7d, f.precip_sum_7d, f.precip_mean_7d, f.streamflow_roll_mean_14d, f.streamflow_roll_std_14d, f.streamflow_roll_min_14d, f.streamflow_roll_max_14d, f.precip_sum_14d, f.precip_mean_14d, f.streamflow_roll_mean_30d, f.streamflow_roll_std_30d, f.streamflow_roll_min_30d, f.streamflow_roll_max_30d, f.precip_sum_30d, f.precip_mean_30d, f.temp_mean_c, f.temp_range_c, f.temp_mean_roll_7d, f.temp_mean_roll_30d, f.day_of_year_sin, f.day_of_year_cos, f.month, (CASE WHEN f.streamflow_cfs >= p.p99 THEN 1 ELSE 0 END)::INT AS is_high_flow_anomaly
FROM f JOIN p USING (site_id)
WHERE f.target_streamflow_next_day IS NOT NULL AND target_log_streamflow_next_day IS NOT NULL AND precip_mm IS NOT NULL AND tmax_c IS NOT NULL AND tmin_c IS NOT NULL AND streamflow_t IS NOT NULL AND log_streamflow_t IS NOT NULL AND streamflow_lag_1 IS NOT NULL AND log_streamflow_lag_1 IS NOT NULL AND streamflow_lag_2 IS NOT NULL AND log_streamflow_lag_2 IS NOT NULL AND streamflow_lag_3 IS NOT NULL AND log_streamflow_lag_3 IS NOT NULL AND streamflow_lag_7 IS NOT NULL AND log_streamflow_lag_7 IS NOT NULL AND streamflow_lag_14 IS NOT NULL AND log_streamflow_lag_14 IS NOT NULL AND streamflow_lag_30 IS NOT NULL AND log_streamflow_lag_30 IS NOT NULL AND streamflow_roll_mean_3d IS NOT NULL AND streamflow_roll_std_3d IS NOT NULL AND streamflow_roll_min_3d IS NOT NULL AND streamflow_roll_max_3d IS NOT NULL AND precip_sum_3d IS NOT NULL AND precip_mean_3d IS NOT NULL AND streamflow_roll_mean_7d IS NOT NULL AND streamflow_roll_std_7d IS NOT NULL AND streamflow_roll_min_7d IS NOT NULL AND streamflow_roll_max_7d IS NOT NULL AND precip_sum_7d IS NOT NULL AND precip_mean_7d IS NOT NULL AND streamflow_roll_mean_14d IS NOT NULL AND streamflow_roll_std_14d IS NOT NULL AND streamflow_roll_min_14d IS NOT NULL AND streamflow_roll_max_14d IS NOT NULL AND precip_sum_14d IS NOT NULL AND precip_mean_14d IS NOT NULL AND streamflow_roll_mean_30d IS NOT NULL AND streamflow_roll_std_30d IS NOT NULL AND streamflow_roll_min_30d IS NOT NULL AND streamflow_roll_max_30d IS NOT NULL AND precip_sum_30d IS NOT NULL AND precip_mean_30d IS NOT NULL AND temp_mean_c IS NOT NULL AND temp_range_c IS NOT NULL AND temp_mean_roll_7d IS NOT NULL AND temp_mean_roll_30d IS NOT NULL AND day_of_year_sin IS NOT NULL AND day_of_year_cos IS NOT NULL AND month IS NOT NULL
),
u AS (SELECT site_id, 'log_streamflow_t' AS feature, 0 AS ord,
  CASE WHEN count(*) FILTER (WHERE log_streamflow_t IS NOT NULL AND target_log_streamflow_next_day IS NOT NULL) >= 2
        AND var_pop(CASE WHEN target_log_streamflow_next_day IS NOT NULL THEN log_streamflow_t END) > 0
        AND var_pop(CASE WHEN log_streamflow_t IS NOT NULL THEN target_log_streamflow_next_day END) > 0
       THEN abs(corr(log_streamflow_t, target_log_streamflow_next_day)) END AS abs_corr FROM fm GROUP BY site_id UNION ALL SELECT site_id, 'streamflow_t' AS feature, 1 AS ord,
  CASE WHEN count(*) FILTER (WHERE streamflow_t IS NOT NULL AND target_log_streamflow_next_day IS NOT NULL) >= 2
        AND var_pop(CASE WHEN target_log_streamflow_next_day IS NOT NULL THEN streamflow_t END) > 0
        AND var_pop(CASE WHEN streamflow_t IS NOT NULL THEN target_log_streamflow_next_day END) > 0
       THEN abs(corr(streamflow_t, target_log_streamflow_next_day)) END AS abs_corr FROM fm GROUP BY site_id UNION ALL SELECT site_id, 'precip_sum_7d' AS feature, 2 AS ord,
  CASE WHEN count(*) FILTER (WHERE precip_sum_7d IS NOT NULL AND target_log_streamflow_next_day IS NOT NULL) >= 2
        AND var_pop(CASE WHEN target_log_streamflow_next_day IS NOT NULL THEN precip_sum_7d END) > 0
        AND var_pop(CASE WHEN precip_sum_7d IS NOT NULL THEN target_log_streamflow_next_day END) > 0
       THEN abs(corr(precip_sum_7d, target_log_streamflow_next_day)) END AS abs_corr FROM fm GROUP BY site_id UNION ALL SELECT site_id, 'precip_sum_3d' AS feature, 3 AS ord,
  CASE WHEN count(*) FILTER (WHERE precip_sum_3d IS NOT NULL AND target_log_streamflow_next_day IS NOT NULL) >= 2
        AND var_pop(CASE WHEN target_log_streamflow_next_day IS NOT NULL THEN precip_sum_3d END) > 0
        AND var_pop(CASE WHEN precip_sum_3d IS NOT NULL THEN target_log_streamflow_next_day END) > 0
       THEN abs(corr(precip_sum_3d, target_log_streamflow_next_day)) END AS abs_corr FROM fm GROUP BY site_id UNION ALL SELECT site_id, 'precip_mm' AS feature, 4 AS ord,
  CASE WHEN count(*) FILTER (WHERE precip_mm IS NOT NULL AND target_log_streamflow_next_day IS NOT NULL) >= 2
        AND var_pop(CASE WHEN target_log_streamflow_next_day IS NOT NULL THEN precip_mm END) > 0
        AND var_pop(CASE WHEN precip_mm IS NOT NULL THEN target_log_streamflow_next_day END) > 0
       THEN abs(corr(precip_mm, target_log_streamflow_next_day)) END AS abs_corr FROM fm GROUP BY site_id UNION ALL SELECT site_id, 'tmax_c' AS feature, 5 AS ord,
  CASE WHEN count(*) FILTER (WHERE tmax_c IS NOT NULL AND target_log_streamflow_next_day IS NOT NULL) >= 2
        AND var_pop(CASE WHEN target_log_streamflow_next_day IS NOT NULL THEN tmax_c END) > 0
        AND var_pop(CASE WHEN tmax_c IS NOT NULL THEN target_log_streamflow_next_day END) > 0
       THEN abs(corr(tmax_c, target_log_streamflow_next_day)) END AS abs_corr FROM fm GROUP BY site_id UNION ALL SELECT site_id, 'tmin_c' AS feature, 6 AS ord,
  CASE WHEN count(*) FILTER (WHERE tmin_c IS NOT NULL AND target_log_streamflow_next_day IS NOT NULL) >= 2
        AND var_pop(CASE WHEN target_log_streamflow_next_day IS NOT NULL THEN tmin_c END) > 0
        AND var_pop(CASE WHEN tmin_c IS NOT NULL THEN target_log_streamflow_next_day END) > 0
       THEN abs(corr(tmin_c, target_log_streamflow_next_day)) END AS abs_corr FROM fm GROUP BY site_id)
SELECT site_id, feature, abs_corr,
       row_number() OVER (PARTITION BY site_id ORDER BY abs_corr DESC NULLS LAST, ord)::INT AS rank FROM u
