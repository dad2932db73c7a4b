-- uses: canonical_reclassified, monthly_cashflow
SELECT
    year_month,
    ['card_payment', 'internal_transfer', 'investment', 'emoney_transfer', 'fee'][list_position(
        [contains(description_raw, word) FOR word IN ['カード引落', '振替', '証券', 'チャージ', '手数料']],
        true
    )] AS suspected_kind,
    count(*) AS row_count,
    ifnull(sum(amount_abs), 0) AS amount,
    ifnull(amount / nullif(any_value(real_spend_amount), 0), 0) AS spend_share
FROM canonical_reclassified
JOIN monthly_cashflow USING (year_month)
WHERE is_spend_target
GROUP BY 1, 2
HAVING suspected_kind IS NOT NULL
