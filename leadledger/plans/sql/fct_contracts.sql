-- Contracts with the counselor's office at signing (DuckDB).
WITH r AS (SELECT DISTINCT counselor_id, office, effective_at FROM counselor_changes),
o AS (SELECT *, lag(office) OVER (PARTITION BY counselor_id ORDER BY effective_at) AS prev FROM r),
k AS (SELECT counselor_id, office, effective_at FROM o WHERE prev IS NULL OR prev <> office),
dim AS (SELECT counselor_id, office, effective_at AS valid_from,
               lead(effective_at) OVER (PARTITION BY counselor_id ORDER BY effective_at) AS valid_to FROM k),
c AS (SELECT k.*, l.counselor_id FROM contracts k LEFT JOIN crm_leads l ON l.lead_id = k.lead_id)
SELECT c.contract_id, c.lead_id, c.contract_value, c.signed_at, c.counselor_id, d.office AS office_at_signing
FROM c LEFT JOIN dim d
  ON d.counselor_id = c.counselor_id AND d.valid_from <= c.signed_at
 AND (d.valid_to IS NULL OR c.signed_at < d.valid_to)
