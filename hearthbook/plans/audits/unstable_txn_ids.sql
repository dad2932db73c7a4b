-- uses: keyed_copies
SELECT
    canonical_dedup_key AS txn_id,
    count(DISTINCT [source_name, merchant_raw, description_raw]) AS identity_count,
    count(*) AS row_count,
    count(DISTINCT source_name) AS source_count,
    if(source_count >= 3, 'placeholder', if(source_count = 2, 'shared', 'reused')) AS problem,
    min(txn_date) AS first_date,
    max(txn_date) AS last_date
FROM keyed_copies k
WHERE length(trim(k.txn_id, ' ')) > 0
GROUP BY canonical_dedup_key
HAVING identity_count >= 2
