-- uses: keyed_copies
SELECT
    canonical_dedup_key,
    count(*) AS row_count,
    count(*) FILTER (length(trim(txn_id, ' ')) > 0) AS rows_with_id,
    count(DISTINCT run_id) AS run_count
FROM keyed_copies
GROUP BY ALL
