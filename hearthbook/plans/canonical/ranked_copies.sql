-- uses: keyed_copies
-- Every copy with its place among the copies of its key, the best being 1.
SELECT *, row_number() OVER (
    PARTITION BY canonical_dedup_key
    ORDER BY
        run_id DESC NULLS LAST, txn_date DESC,
        txn_id, source_name, source_type, merchant_raw, description_raw, transaction_kind,
        direction, owner_scope, category_lv1, category_lv2, data_completeness_status,
        statement_month, funding_account, payment_due_date, needs_review_flag, review_reason,
        is_spend_target, matched_group_id, amount_raw
) AS place
FROM keyed_copies
