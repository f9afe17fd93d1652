-- Batches in which the API returned a byte-identical row more than once (DuckDB).
WITH d AS (SELECT DISTINCT raw_key, line_no, payload FROM ad_insights)
SELECT raw_key, count(*) AS lines, count(*) - count(DISTINCT payload) AS repeated
FROM d GROUP BY raw_key HAVING count(*) - count(DISTINCT payload) > 0
