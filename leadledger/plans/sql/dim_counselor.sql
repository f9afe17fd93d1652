-- Counselor office history: one version per real office change (DuckDB).
WITH r AS (SELECT DISTINCT counselor_id, office, effective_at FROM counselor_changes),
o AS (SELECT *, lag(office) OVER (PARTITION BY counselor_id ORDER BY effective_at) AS prev FROM r),
k AS (SELECT counselor_id, office, effective_at FROM o WHERE prev IS NULL OR prev <> office),
v AS (SELECT counselor_id, office, effective_at AS valid_from,
             lead(effective_at) OVER (PARTITION BY counselor_id ORDER BY effective_at) AS valid_to FROM k)
SELECT counselor_id, office, valid_from, valid_to, valid_to IS NULL AS is_current FROM v
