-- Platform form leads against CRM leads, per platform lead id (DuckDB).
WITH f AS (
    SELECT fb_lead_id, any_value(platform) AS platform, any_value(campaign_id) AS campaign_id,
           any_value(submitted_at) AS submitted_at
    FROM form_leads GROUP BY fb_lead_id
), c AS (
    SELECT fb_lead_id, min(lead_id) AS lead_id FROM crm_leads WHERE fb_lead_id IS NOT NULL GROUP BY fb_lead_id
)
SELECT coalesce(f.fb_lead_id, c.fb_lead_id) AS fb_lead_id,
       CASE WHEN f.fb_lead_id IS NOT NULL AND c.fb_lead_id IS NOT NULL THEN 'matched'
            WHEN f.fb_lead_id IS NOT NULL THEN 'platform_only' ELSE 'crm_only' END AS status,
       c.lead_id, f.platform, f.campaign_id, f.submitted_at
FROM f FULL OUTER JOIN c ON f.fb_lead_id = c.fb_lead_id
