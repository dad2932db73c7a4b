-- uses: judged_transactions
SELECT
    matched_group_id,
    count(*) AS member_count,
    count(DISTINCT source_name) AS source_count,
    ifnull(sum(amount_abs) FILTER (new_spend AND account_type = 'card'), 0) AS card_spend,
    ifnull(sum(amount_abs) FILTER (new_spend AND account_type = 'bank'), 0) AS bank_spend,
    least(card_spend, bank_spend) > 0 AS double_counted,
    ifnull(sum(amount_signed * MAP {'bank': 1, 'card': -1}[account_type]), 0) AS imbalance
FROM judged_transactions
WHERE length(matched_group_id) > 0
GROUP BY matched_group_id
