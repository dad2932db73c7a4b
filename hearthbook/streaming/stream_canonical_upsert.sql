-- uses: canonical_reclassified
SELECT
    canonical_dedup_key, run_id, source_name, txn_date, year_month, amount_signed, transaction_kind,
    category_lv1, category_lv2, is_spend_target, needs_review_flag, review_reason
FROM canonical_reclassified
