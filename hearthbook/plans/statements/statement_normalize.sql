-- uses: statement_csv_ingest
SELECT
    file_id, line_no, source_name, layout[1:4] AS source_type, owner_scope, funding_account,
    txn_date, amount, if(amount > 0, 'inflow', 'outflow') AS direction,
    merchant_raw, description_raw,
    CASE
        WHEN layout LIKE 'card%' THEN if(amount > 0, 'refund', 'expense')
        WHEN description_raw LIKE '%カード引落%' THEN 'card_payment'
        WHEN description_raw LIKE '%振替%' THEN 'internal_transfer'
        WHEN description_raw LIKE '%証券%' THEN 'investment'
        WHEN description_raw LIKE '%チャージ%' THEN 'emoney_transfer'
        WHEN description_raw LIKE '%手数料%' THEN 'fee'
        ELSE if(amount > 0, 'income', 'expense')
    END AS transaction_kind,
    transaction_kind = 'expense' AS is_spend_target,
    transaction_kind = 'emoney_transfer' AS needs_review_flag,
    if(needs_review_flag, 'emoney_ambiguous', NULL) AS review_reason
FROM statement_csv_ingest
LEFT JOIN source_accounts USING (source_name)
