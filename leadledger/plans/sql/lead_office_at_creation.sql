-- Office of each lead's counselor when the lead was created (DuckDB).
WITH r AS (SELECT DISTINCT counselor_id, office, effective_at FROM counselor_changes),
o AS (SELECT *, lag(office) OVER (PARTITION BY counselor_id ORDER BY effective_at) AS prev FROM r),
k AS (SELECT counselor_id, office, effective_at FROM o WHERE prev IS NULL OR prev <> office),
dim AS (SELECT counselor_id, office, effective_at AS valid_from,
               lead(effective_at) OVER (PARTITION BY counselor_id ORDER BY effective_at) AS valid_to FROM k),
placed AS (
    SELECT l.lead_id, l.counselor_id, l.created_at, d.office
    FROM crm_leads l LEFT JOIN dim d
      ON d.counselor_id = l.counselor_id AND d.valid_from <= l.created_at
     AND (d.valid_to IS NULL OR l.created_at < d.valid_to)
)
SELECT * FROM placed
