-- uses: valid_decisions, canonical_reclassified
WITH resolved AS (
    SELECT canonical_dedup_key
    FROM valid_decisions
    WHERE decided_at < '2026-05-01'
    GROUP BY canonical_dedup_key
    HAVING last(decided_kind ORDER BY decided_at, decision_id) <> 'unknown'
)
SELECT
    ifnull(review_reason, 'unspecified') AS review_reason,
    if(DATE '2026-05-01' - txn_date > 90, '91+', if(txn_date < '2026-04-01', '31-90', '1-30'))
        AS age_band,
    count(*) AS open_count,
    ifnull(sum(amount_abs), 0) AS open_amount,
    count(DISTINCT source_name) AS source_count,
    min(txn_date) AS oldest_date
FROM canonical_reclassified
ANTI JOIN resolved USING (canonical_dedup_key)
WHERE needs_review_flag AND txn_date < '2026-05-01'
GROUP BY 1, 2
