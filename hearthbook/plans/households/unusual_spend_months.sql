-- uses: household_monthly_report, household_ledger
WITH usual AS (
    SELECT
        household_id, median(real_spend_amount) AS median_spend, mad(real_spend_amount) AS deviation
    FROM household_monthly_report
    GROUP BY household_id
    HAVING count(*) >= 5 AND deviation > 0
), largest AS (
    SELECT DISTINCT ON (household_id, year_month)
        household_id, year_month, canonical_dedup_key AS largest_key, amount_abs AS largest_amount
    FROM household_ledger
    WHERE is_spend_target AND amount_abs IS NOT NULL
    ORDER BY amount_abs DESC, canonical_dedup_key
)
SELECT
    household_id, year_month, real_spend_amount, median_spend, deviation,
    (real_spend_amount - median_spend) / deviation AS score, largest_key, largest_amount
FROM household_monthly_report
JOIN usual USING (household_id)
JOIN largest USING (household_id, year_month)
WHERE real_spend_amount - median_spend > 5 * deviation
