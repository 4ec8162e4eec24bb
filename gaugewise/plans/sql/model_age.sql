-- Age in days of each site's serving model at 2027-01-01 06:00 UTC.
WITH c AS (SELECT site_id, arg_max(version, ("at", event_id)) AS version FROM alias_events WHERE alias = 'champion' GROUP BY site_id),
v AS (SELECT DISTINCT site_id, version, run_id FROM model_versions)
SELECT c.site_id, c.version, v.run_id,
  (epoch_us(TIMESTAMPTZ '2027-01-01 06:00:00+00') - epoch_us(r.started_at)) / 86400000000.0 AS model_age_days
FROM c LEFT JOIN v USING (site_id, version) LEFT JOIN model_runs r ON r.run_id = v.run_id
