-- Converted share of each counselor's leads by office at lead creation (DuckDB).
WITH r AS (SELECT DISTINCT counselor_id, office, effective_at FROM counselor_changes),
o AS (SELECT *, lag(office) OVER (PARTITION BY counselor_id ORDER BY effective_at) AS prev FROM r),
k AS (SELECT counselor_id, office, effective_at FROM o WHERE prev IS NULL OR prev <> office),
dim AS (SELECT counselor_id, office, effective_at AS valid_from,
               lead(effective_at) OVER (PARTITION BY counselor_id ORDER BY effective_at) AS valid_to FROM k),
first_contact AS (
    SELECT l.lead_id, min(c.contacted_at) AS first_at
    FROM crm_leads l JOIN contacts c ON c.lead_id = l.lead_id AND c.contacted_at >= l.created_at
    GROUP BY l.lead_id
),
placed AS (
    SELECT l.lead_id, l.counselor_id, l.created_at, d.office
    FROM crm_leads l LEFT JOIN dim d
      ON d.counselor_id = l.counselor_id AND d.valid_from <= l.created_at
     AND (d.valid_to IS NULL OR l.created_at < d.valid_to)
)
SELECT p.counselor_id, coalesce(p.office, 'UNKNOWN') AS office, count(*) AS leads,
       count(*) FILTER (WHERE p.lead_id IN (SELECT lead_id FROM contracts WHERE lead_id IS NOT NULL)) AS converted,
       converted / leads AS conversion_rate
FROM placed p WHERE p.counselor_id IS NOT NULL
GROUP BY 1, 2
