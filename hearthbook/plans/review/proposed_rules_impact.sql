-- uses: proposed_rule_matches
SELECT
    rule_id,
    count(wins) AS matched_count,
    count(*) FILTER (wins) AS won_count,
    ifnull(sum(amount_abs) FILTER (wins), 0) AS won_amount,
    count(*) FILTER (wins AND m.category_lv1 <> new_category) AS changed_count
FROM proposed_rules
LEFT JOIN proposed_rule_matches m USING (rule_id)
GROUP BY rule_id
