-- One row per requested day of each weather payload.
SELECT request_id, site_id, requested_at, CAST(daily.time[i] AS DATE) AS date,
       daily.precipitation_sum[i] AS precip_mm, daily.temperature_2m_max[i] AS tmax_c,
       daily.temperature_2m_min[i] AS tmin_c
FROM (SELECT *, unnest(range(1, len(daily.time) + 1)) AS i FROM weather_payloads)
