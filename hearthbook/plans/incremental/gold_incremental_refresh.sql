-- uses: loaded_copies, household_monthly_report
WITH earlier AS (
    SELECT
        household_id,
        year_month,
        ifnull(sum(amount_abs) FILTER (new_kind = 'income'), 0) AS old_income,
        ifnull(sum(amount_abs) FILTER (new_spend), 0) AS old_spend
    FROM (
        FROM loaded_copies
        WHERE load_no < 3
        QUALIFY place = min(place) OVER (PARTITION BY canonical_dedup_key)
    )
    JOIN source_accounts USING (source_name)
    GROUP BY ALL
)
SELECT
    household_id,
    year_month,
    if(old_income IS NULL, 'insert', if(income_amount IS NULL, 'delete', 'update')) AS action,
    old_income, old_spend, income_amount AS new_income, real_spend_amount AS new_spend
FROM earlier
FULL JOIN household_monthly_report USING (household_id, year_month)
WHERE (abs(income_amount - old_income) < 0.01 AND abs(real_spend_amount - old_spend) < 0.01)
    IS NOT TRUE
