-- Intervals during which each version held a site's champion alias.
WITH e AS (SELECT *, lead("at") OVER (PARTITION BY site_id ORDER BY "at", event_id) AS valid_to
           FROM alias_events WHERE alias = 'champion'),
v AS (SELECT DISTINCT site_id, version, run_id FROM model_versions)
SELECT e.site_id, e.event_id, e."at" AS valid_from, e.valid_to, e.version, e.action, v.run_id
FROM e LEFT JOIN v USING (site_id, version)
