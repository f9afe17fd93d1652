-- Monthly created, contacted and signed lead counts by UTC month of creation (DuckDB).
WITH fc AS (
    SELECT DISTINCT l.lead_id FROM crm_leads l JOIN contacts c ON c.lead_id = l.lead_id AND c.contacted_at >= l.created_at
), signed AS (SELECT DISTINCT lead_id FROM contracts WHERE lead_id IS NOT NULL)
SELECT CAST(date_trunc('month', CAST(l.created_at AS DATE)) AS DATE) AS month, count(*) AS created,
       count(fc.lead_id) AS contacted, count(signed.lead_id) AS signed
FROM crm_leads l LEFT JOIN fc USING (lead_id) LEFT JOIN signed USING (lead_id)
GROUP BY 1
