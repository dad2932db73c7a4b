-- uses: keyed_copies
WITH deliveries AS (
    SELECT
        run_id,
        count(*) AS delivered,
        started_at::DATE - min(txn_date) AS lag_days,
        row_number() OVER (PARTITION BY canonical_dedup_key ORDER BY started_at, run_id) = 1
            AS is_new
    FROM keyed_copies
    JOIN ingest_runs USING (run_id)
    GROUP BY canonical_dedup_key, run_id, started_at
)
SELECT
    run_id,
    coalesce(sum(delivered), 0)::BIGINT AS delivered_rows,
    count(*) FILTER (is_new) AS new_keys,
    count(*) FILTER (is_new AND lag_days > 31) AS late_keys,
    (max(lag_days) FILTER (is_new))::INTEGER AS max_lag_days
FROM ingest_runs
LEFT JOIN deliveries USING (run_id)
GROUP BY run_id
