-- uses: household_ledger, review_decisions_merge
SELECT
    household_id,
    l.year_month,
    ifnull(sum(l.amount_abs) FILTER (l.transaction_kind = 'income'), 0) AS income_by_rules,
    ifnull(sum(l.amount_abs) FILTER (l.is_spend_target), 0) AS spend_by_rules,
    ifnull(sum(l.amount_abs) FILTER (ifnull(d.transaction_kind, l.transaction_kind) = 'income'), 0)
        AS income_amount,
    ifnull(sum(l.amount_abs) FILTER (ifnull(d.is_spend_target, l.is_spend_target)), 0)
        AS real_spend_amount,
    count(decision_id) AS decided_count,
    count(*) FILTER (ifnull(d.needs_review_flag, l.needs_review_flag)) AS open_count,
    ifnull(sum(l.amount_abs) FILTER (ifnull(d.needs_review_flag, l.needs_review_flag)), 0)
        AS open_amount
FROM household_ledger l
LEFT JOIN review_decisions_merge d USING (canonical_dedup_key)
GROUP BY 1, 2
