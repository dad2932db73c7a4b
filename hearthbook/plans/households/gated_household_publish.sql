-- uses: household_acceptance_gate, household_monthly_report
WITH judged AS (
    SELECT
        household_id, string_agg(check_id, ',' ORDER BY check_id) FILTER (status = 'FAIL') AS failed
    FROM household_acceptance_gate
    GROUP BY household_id
)
SELECT
    household_id,
    if(failed IS NULL, 'published', 'held') AS decision,
    ifnull(failed, '') AS failed_checks,
    if(failed IS NULL, count(year_month), 0) AS published_months,
    if(failed IS NULL, sum(real_spend_amount), 0) AS published_spend
FROM judged
LEFT JOIN household_monthly_report USING (household_id)
GROUP BY household_id, failed
