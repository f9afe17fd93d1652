-- Monthly run statistics per pull job from the pull attempts (DuckDB).
WITH r AS (
    SELECT dag_id, run_date, status, finished_at,
           CAST(round(CAST(epoch_us(finished_at) - epoch_us(started_at) AS DECIMAL(20, 0)) / 1000000, 0) AS INTEGER)
               AS secs
    FROM pull_runs
)
SELECT dag_id, CAST(date_trunc('month', run_date) AS DATE) AS month, count(*) AS runs,
       count(finished_at) AS finished, count(*) FILTER (WHERE status = 'failed') AS failed,
       avg(secs) FILTER (WHERE finished_at IS NOT NULL) AS mean_secs,
       max(secs) FILTER (WHERE finished_at IS NOT NULL) AS max_secs
FROM r GROUP BY 1, 2
