-- uses: canonical_reclassified
SELECT DISTINCT ON (refund.canonical_dedup_key)
    refund.canonical_dedup_key AS refund_key,
    refund.source_name, refund.txn_date, refund.amount_abs,
    bought.canonical_dedup_key AS purchase_key,
    bought.year_month AS purchase_month,
    (refund.txn_date - bought.txn_date)::INTEGER AS days_since_purchase
FROM (FROM canonical_reclassified WHERE transaction_kind = 'refund') refund
LEFT JOIN (FROM canonical_reclassified WHERE is_spend_target) bought
    ON bought.source_name = refund.source_name
    AND bought.merchant_raw = refund.merchant_raw
    AND bought.amount_abs = refund.amount_abs
    AND bought.txn_date BETWEEN refund.txn_date - 90 AND refund.txn_date
ORDER BY refund_key, days_since_purchase, purchase_key
