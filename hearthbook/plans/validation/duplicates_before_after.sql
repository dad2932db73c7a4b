-- uses: keyed_copies, canonical_deduped
SELECT stage, copies, count(*) AS key_count, copies * count(*) AS row_count
FROM (
    SELECT 'before' AS stage, count(*) AS copies FROM keyed_copies GROUP BY canonical_dedup_key
    UNION ALL
    SELECT 'after', count(*) FROM canonical_deduped GROUP BY canonical_dedup_key
)
GROUP BY stage, copies
