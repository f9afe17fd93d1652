-- Share of platform form leads found in the CRM, per platform and UTC day (DuckDB, session zone UTC).
WITH f AS (SELECT DISTINCT fb_lead_id, platform, submitted_at FROM form_leads),
     hit AS (SELECT DISTINCT fb_lead_id FROM crm_leads WHERE fb_lead_id IS NOT NULL)
SELECT platform, CAST(submitted_at AS DATE) AS day, count(*) AS platform_leads,
       count(hit.fb_lead_id) AS matched, count(hit.fb_lead_id) / count(*) AS sync_rate
FROM f LEFT JOIN hit USING (fb_lead_id)
GROUP BY platform, CAST(submitted_at AS DATE)
