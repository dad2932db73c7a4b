-- uses: keyed_copies, canonical_deduped
WITH newest AS (
    SELECT DISTINCT ON (canonical_dedup_key) canonical_dedup_key, run_id, started_at
    FROM keyed_copies
    JOIN ingest_runs USING (run_id)
    ORDER BY canonical_dedup_key, started_at DESC, run_id DESC
)
SELECT
    canonical_dedup_key, source_name, txn_date,
    kept.run_id AS kept_run_id,
    newest.run_id AS newest_run_id,
    (newest.started_at::DATE - its_run.started_at::DATE)::INTEGER AS days_behind
FROM canonical_deduped kept
JOIN ingest_runs its_run ON its_run.run_id = kept.run_id
JOIN newest USING (canonical_dedup_key)
WHERE its_run.started_at < newest.started_at
