-- uses: judged_copies
-- Every copy with the number of the load in which it arrives.
SELECT c.*, if(started_at < '2026-01-01', 1, if(started_at < '2026-04-01', 2, 3)) AS load_no
FROM judged_copies c
LEFT JOIN ingest_runs USING (run_id)
