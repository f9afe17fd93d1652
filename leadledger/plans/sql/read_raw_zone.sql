-- Landed lines with the run date of their object key, untyped (DuckDB).
SELECT DISTINCT raw_key, line_no, platform,
       TRY_CAST(regexp_extract(raw_key, 'year=(\d{4})/month=(\d{2})/day=(\d{2})', 1) || '-' ||
                regexp_extract(raw_key, 'year=(\d{4})/month=(\d{2})/day=(\d{2})', 2) || '-' ||
                regexp_extract(raw_key, 'year=(\d{4})/month=(\d{2})/day=(\d{2})', 3) AS DATE) AS run_date,
       landed_at, run_id, payload
FROM ad_insights
