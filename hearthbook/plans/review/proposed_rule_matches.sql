-- uses: judged_transactions
-- Each expense that only a fallback rule placed, with every active proposed rule that matches it.
SELECT
    rule_id, year_month, amount_abs, new_lv1 AS category_lv1, r.category_lv1 AS new_category,
    row_number() OVER (PARTITION BY canonical_dedup_key ORDER BY priority, rule_id) = 1 AS wins
FROM judged_transactions
JOIN proposed_rules r
    ON (match_field IN ('merchant', 'both') AND instr(merchant_raw, keyword) > 0)
    OR (match_field IN ('description', 'both') AND instr(description_raw, keyword) > 0)
WHERE new_spend AND rule_no >= 6 AND enabled AND length(keyword) > 0
