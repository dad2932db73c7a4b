-- uses: ranked_copies, canonical_deduped
SELECT
    canonical_dedup_key, source_name, txn_date, amount_abs, merchant_raw, description_raw,
    transaction_kind, run_id
FROM (
    FROM ranked_copies
    WHERE length(trim(txn_id, ' ')) > 0
    QUALIFY place = min(place) OVER (
        PARTITION BY canonical_dedup_key, source_name, merchant_raw, description_raw,
            if(regexp_matches(canonical_dedup_key, '[\pL1-9]'), NULL, {'d': txn_date, 'a': amount_abs})
    )
) best
WHERE NOT EXISTS (
    FROM canonical_deduped kept
    WHERE kept.txn_date = best.txn_date
        AND kept.source_name IS NOT DISTINCT FROM best.source_name
        AND kept.amount_abs IS NOT DISTINCT FROM best.amount_abs
        AND kept.merchant_raw IS NOT DISTINCT FROM best.merchant_raw
        AND kept.description_raw IS NOT DISTINCT FROM best.description_raw
)
