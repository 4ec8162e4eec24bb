-- The version the champion alias points at, per site.
WITH c AS (SELECT site_id, arg_max(version, ("at", event_id)) AS version FROM alias_events WHERE alias = 'champion' GROUP BY site_id),
v AS (SELECT DISTINCT site_id, version, run_id, registered_at FROM model_versions),
nw AS (SELECT site_id, max(version) AS newest FROM model_versions GROUP BY site_id)
SELECT c.site_id, c.version, v.run_id, v.registered_at, coalesce(c.version = nw.newest, false) AS is_newest
FROM c LEFT JOIN v USING (site_id, version) LEFT JOIN nw USING (site_id)
