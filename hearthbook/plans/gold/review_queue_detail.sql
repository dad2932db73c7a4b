-- uses: canonical_reclassified
SELECT
    year_month, txn_date, source_name, source_type, owner_scope, direction, transaction_kind,
    amount_abs, merchant_raw, description_raw, review_reason, run_id
FROM canonical_reclassified
WHERE needs_review_flag
