-- uses: judged_transactions
SELECT
    txn_id, source_name, source_type, merchant_raw, description_raw, direction, owner_scope,
    new_lv1 AS category_lv1, new_lv2 AS category_lv2,
    data_completeness_status, statement_month, funding_account, payment_due_date, matched_group_id,
    run_id, txn_date, year_month, amount_raw, amount_abs, amount_signed, canonical_dedup_key,
    new_kind AS transaction_kind, new_spend AS is_spend_target,
    new_flag AS needs_review_flag, new_reason AS review_reason
FROM judged_transactions
