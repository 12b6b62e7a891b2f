-- The lag between play and arrival, per arrival date.
WITH lagged AS (
    SELECT arrived_at::DATE AS arrival_day, file_no,
           floor((epoch_us(arrived_at) - epoch_us(listen_time))::DECIMAL(30, 0) * 0.000001)::BIGINT
               AS lag
    FROM listens
)
SELECT arrival_day, count(*) AS row_count, count(DISTINCT file_no) AS file_count,
       count(*) FILTER (lag IS NULL) AS untimed_rows,
       count(*) FILTER (lag < 0) AS early_rows,
       count(*) FILTER (lag >= 86400) AS late_rows,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS p50_lag_s,
       list(lag ORDER BY lag NULLS LAST)[(95 * count(lag) + 99) // 100] AS p95_lag_s,
       max(lag) AS max_lag_s
FROM lagged GROUP BY arrival_day
