-- uses: household_monthly_report
SELECT
    household_id, year_month, income_amount, real_spend_amount, estimated_savings AS net_cashflow,
    txn_count
FROM household_monthly_report
