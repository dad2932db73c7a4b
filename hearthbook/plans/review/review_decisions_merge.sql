-- uses: valid_decisions, canonical_reclassified
SELECT DISTINCT ON (canonical_dedup_key)
    canonical_dedup_key, decision_id, year_month, amount_abs,
    l.transaction_kind AS kind_before,
    decided_kind AS transaction_kind,
    if(decided_category <> '', decided_category, l.category_lv1) AS category_lv1,
    decided_kind = 'expense' AS is_spend_target,
    decided_kind = 'unknown' AS needs_review_flag
FROM canonical_reclassified l
JOIN valid_decisions USING (canonical_dedup_key)
ORDER BY decided_at DESC, decision_id DESC
