-- uses: judged_copies
WITH copies AS (
    SELECT
        canonical_dedup_key, place, run_id, year_month, new_kind,
        if(new_spend, ifnull(amount_abs, 0), 0) AS spend,
        status IS NOT DISTINCT FROM 'failed' AS withdrawn
    FROM judged_copies
    LEFT JOIN ingest_runs USING (run_id)
), successors AS (
    FROM copies
    WHERE NOT withdrawn
    QUALIFY place = min(place) OVER (PARTITION BY canonical_dedup_key)
)
SELECT
    canonical_dedup_key,
    if(s.place IS NULL, 'removed', 'restored') AS action,
    k.run_id AS old_run_id, k.year_month AS old_month, k.new_kind AS old_kind, k.spend AS old_spend,
    s.run_id AS new_run_id, s.year_month AS new_month, s.new_kind, s.spend AS new_spend
FROM copies k
LEFT JOIN successors s USING (canonical_dedup_key)
WHERE k.place = 1 AND k.withdrawn
