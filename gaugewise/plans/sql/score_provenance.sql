-- Champion version at each merged score's scoring time, and whether it scored it.
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY scored_at DESC NULLS LAST,
             model_run_id DESC NULLS LAST, prediction DESC NULLS LAST, actual DESC NULLS LAST) AS rn FROM scored_days)
           WHERE rn = 1),
e AS (SELECT * FROM alias_events WHERE alias = 'champion'),
pick AS (SELECT m.site_id, m.date, arg_max(e.version, (e."at", e.event_id)) AS champion_version
         FROM m JOIN e ON e.site_id = m.site_id AND e."at" <= m.scored_at GROUP BY m.site_id, m.date),
v AS (SELECT DISTINCT site_id, version, run_id FROM model_versions)
SELECT m.site_id, m.date, m.scored_at, m.model_run_id, pick.champion_version, v.run_id AS champion_run_id,
       coalesce(m.model_run_id = v.run_id, false) AS by_champion
FROM m LEFT JOIN pick USING (site_id, date) LEFT JOIN v ON v.site_id = m.site_id AND v.version = pick.champion_version
